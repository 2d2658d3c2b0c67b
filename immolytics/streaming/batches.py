"""Shared pieces of the streaming jobs.

``BatchLog`` is a committed table with one unit per micro-batch.  When
Spark replays a batch after a failure, the replay writes a new attempt and
readers still see the batch's rows once.  A log of running totals can be
folded: the latest values up to some batch are stored as a snapshot, from
which readers start, and the files of older batches are no longer needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from immolytics.storage import CommittedTable


class BatchLog:
    """Per-batch rows, committed per micro-batch (``batch`` column)."""

    def __init__(self, path: str):
        self.table = CommittedTable(path, "batch", T.LongType())
        self.snapshots = CommittedTable(path.rstrip("/") + "/snapshots", "batch", T.LongType())

    def write(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        units = spark.createDataFrame([(batch_id,)], "batch bigint")
        self.table.write(rows.withColumn("batch", F.lit(batch_id).cast("bigint")), units, partition_by=["batch"])

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All committed rows with their ``batch``; empty before the first batch."""
        fields = [f for f in schema.fields if f.name != "batch"]
        return self.table.read(spark, T.StructType([*fields, T.StructField("batch", T.LongType())]))

    def latest(self, spark: SparkSession, schema: T.StructType, key: str) -> DataFrame:
        """The values of each ``key`` in its most recent batch, and that
        ``batch``."""
        folded = self.snapshots.committed_units(spark).agg(F.max("batch")).first()[0]
        rows = self.read(spark, schema)
        if folded is not None:
            # A snapshot's rows keep the batch they came from as "since".
            stored = T.StructType([*schema.fields, T.StructField("since", T.LongType()), T.StructField("batch", T.LongType())])
            snapshot = self.snapshots.read(spark, stored).where(F.col("batch") == folded)
            rows = rows.where(F.col("batch") > folded).unionByName(snapshot.withColumn("batch", F.col("since")).drop("since"))
        values = [f.name for f in schema.fields if f.name != key]
        picked = rows.groupBy(key).agg(F.max_by(F.struct(*values, "batch"), "batch").alias("__v"))
        return picked.select(key, *[F.col("__v")[v].alias(v) for v in (*values, "batch")])

    def fold(self, spark: SparkSession, schema: T.StructType, key: str) -> None:
        """Store the latest values of all batches so far as a snapshot.  The
        stream may go on meanwhile: later batches stay in the log."""
        upto = self.table.committed_units(spark).agg(F.max("batch")).first()[0]
        if upto is None:
            return
        values = self.latest(spark, schema, key).where(F.col("batch") <= upto).withColumnRenamed("batch", "since")
        units = spark.createDataFrame([(upto,)], "batch bigint")
        self.snapshots.write(values.withColumn("batch", F.lit(upto).cast("bigint")), units)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now and stop; progress is kept in
    ``checkpoint``, so the next run continues with new input only."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
