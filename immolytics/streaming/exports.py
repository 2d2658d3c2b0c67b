"""Continuous ingest of delivered export files and merge into the offers.

Each delivered file lands as its own Parquet file (its lines, header
included) under a landing folder.  The ingest stream runs the batch ingest
on every micro-batch, and the merge stream merges every micro-batch into an
offer table like that of the batch merge, rewriting the scrapes it touches.  Both
commit whole delivered files, so a replayed batch or a restart neither loses nor
repeats any.

However its files are divided into batches, the result is the same.  Each batch
has a fixed cost, so without a limit all files available make one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from immolytics.plans.ingest import IngestTables, OfferTable, delivered_files, ingest_files, read_ingested
from immolytics.sources.export_csv import parse_records
from immolytics.sources.schemas import WOHNUNG_NAMES
from immolytics.streaming.batches import file_stream, run_available

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("lineId", T.LongType()),
        T.StructField("fileName", T.StringType()),
        T.StructField("lineNo", T.LongType()),
        T.StructField("receivedAt", T.TimestampType()),
        T.StructField("record", T.StringType()),
    ]
)


def stream_export_ingest(
    spark: SparkSession, landing: str, tables: IngestTables, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest all export files available under ``landing`` into ``tables``
    and return the ingested offer rows."""
    source = file_stream(spark, landing, EXPORT_SCHEMA, files_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_files(parse_records(batch), delivered_files(batch), tables)

    run_available(source.writeStream.foreachBatch(each_batch), checkpoint)
    return read_ingested(spark, tables)


def stream_offer_upsert(
    spark: SparkSession, offers: DataFrame, landing: str, table_path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge every export file available under ``landing`` into the offer table
    at ``table_path``, which starts with ``offers``, and return the table."""
    table = OfferTable(table_path)
    if table.files.committed_units(spark).isEmpty():
        table.start(offers)
    source = file_stream(spark, landing, EXPORT_SCHEMA, files_per_batch)
    run_available(source.writeStream.foreachBatch(lambda batch, _: table.merge(batch)), checkpoint)
    return table.read(spark).select(*WOHNUNG_NAMES)
