"""Locations for tables the jobs write.

Written tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  Only when that setting
is absent and Spark runs in local mode is a private folder created and set
as the session's checkpoint folder; on a cluster the setting is required,
because a machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="immolytics-"))
    return sc.getCheckpointDir()


def tables_dir(spark: SparkSession) -> str:
    """Where jobs keep tables that a later application continues: the setting
    ``spark.immolytics.tables.dir``, else the folder that
    ``spark.checkpoint.dir`` names.  Spark itself checkpoints to a new folder
    below the latter in every application, which is only used here when
    neither is set."""
    conf = spark.sparkContext.getConf()
    return conf.get("spark.immolytics.tables.dir") or conf.get("spark.checkpoint.dir") or shared_dir(spark)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over ``inputs``: the same inputs give the
    same folder, so a rerun, also by another application, finds the state of
    an earlier run."""
    digest = hashlib.sha256("\n".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{tables_dir(spark).rstrip('/')}/immolytics/{job}/{digest}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty table when none exists."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def fresh_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of ``job`` under its stable job folder."""
    return f"{job_dir(spark, job, *inputs)}/run-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back, so
    that later steps neither recompute it nor depend on the executors that made
    it.  The folder's retention removes the files."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_version(table: DataFrame) -> str:
    """Identifies the stored files that ``table`` reads, without reading rows."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])


class CommittedTable:
    """A Parquet table written in attempts, without overwriting anything.

    Rows are written per unit of work (a delivered file, a micro-batch, a part
    of a table): each write appends the rows under a new ``attempt`` partition
    and then records (unit, attempt) in a commit table.  Readers see, for every
    unit, the rows of its latest committed attempt only.  An attempt that
    stopped before its commit is never visible, and a unit written again, after
    a restart or because its input changed, replaces what it held, so writes are
    exactly-once for readers.  A commit can keep the ``version`` of the input
    that it stands for.
    """

    def __init__(self, root: str, unit: str, unit_type: T.DataType):
        self.root = root.rstrip("/")
        self.unit = unit
        self.unit_type = unit_type
        self.data = self.root + "/data"
        self.commits = self.root + "/commits"

    def _commit_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(self.unit, self.unit_type),
                T.StructField("version", T.StringType()),
                T.StructField("attempt", T.StringType()),
                T.StructField("committedAt", T.TimestampType()),
            ]
        )

    def write(self, rows: DataFrame, units: DataFrame, partition_by: list[str] | None = None) -> None:
        """Append ``rows`` (which carry the unit column) as a new attempt and
        commit the distinct ``units`` (the unit and, if kept, its version), in one
        small file, as every read goes through all commits."""
        attempt = uuid.uuid4().hex
        parts = ["attempt", *(partition_by or [])]
        rows.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(*parts).parquet(self.data)
        version = F.col("version") if "version" in units.columns else F.lit(None)
        units.select(
            F.col(self.unit).cast(self.unit_type).alias(self.unit),
            version.cast("string").alias("version"),
            F.lit(attempt).alias("attempt"),
            F.current_timestamp().alias("committedAt"),
        ).repartition(1).write.mode("append").parquet(self.commits)

    def committed_units(self, spark: SparkSession) -> DataFrame:
        """One row per committed unit with its latest ``attempt`` and the
        ``version`` of that."""
        commits = read_or_empty(spark, self.commits, self._commit_schema())
        latest = commits.groupBy(self.unit).agg(
            F.max_by(F.struct("attempt", "version"), F.struct("committedAt", "attempt")).alias("__latest")
        )
        return latest.select(self.unit, "__latest.*")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The visible rows: ``schema`` columns (partition columns included)."""
        full = T.StructType([*[f for f in schema.fields if f.name != "attempt"], T.StructField("attempt", T.StringType())])
        data = read_or_empty(spark, self.data, full)
        visible = data.join(self.committed_units(spark), [self.unit, "attempt"], "left_semi")
        return visible.select(*[f.name for f in schema.fields])
