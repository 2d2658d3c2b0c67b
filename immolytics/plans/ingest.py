"""Ingestion of delivered CSV exports of apartment offers.

``run_export_ingest`` turns export records into typed offer rows and a
quarantine of rejected records, written in one pass as a Parquet table
partitioned by status, so many small deliveries make few files.  Each
write is an attempt that becomes visible when its files are committed; a
rerun skips committed files.  It writes a new attempt for any file whose earlier
attempt stopped before its commit, and for any that has grown or changed since,
so every record is seen exactly once and none is missed.

Nothing is overwritten: see ``immolytics.storage.CommittedTable``.

The merge (``upsert_offers``) keeps one row per (scoutId, scrape): the
export record with the latest arrival (then larger file name, then larger
line) replaces the stored offer.  Merged rows keep the delivery they came
from, so merging files one by one, in any order, or all at once gives the
same table, and applying the same input twice changes nothing.

``OfferTable`` is the lasting offer table.  It holds the merged rows, one part
per scrape, and a merge rewrites only the scrapes that its deliveries touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immolytics.functions.scrapes import scrape_month
from immolytics.operators.parallel import spread
from immolytics.operators.sizing import fits_broadcast, maybe_broadcast
from immolytics.sources.csv_files import read_csv_records
from immolytics.sources.export_csv import MAX_BROADCAST_FILES, parse_records, rejected_records, valid_offers
from immolytics.sources.schemas import WOHNUNG_NAMES, wohnung_struct
from immolytics.sources.tables import (
    dataset_path,
    read_offer_export,
    read_wohnung,
    require_columns,
)
from immolytics.storage import CommittedTable, fresh_dir, job_dir, staged, stored_version

EXPORT_COLUMNS = ["lineId", "fileName", "lineNo", "receivedAt", "record"]


def delivered_files(export: DataFrame) -> DataFrame:
    """(fileName, version) of every delivered file.  The version changes with
    the file's arrival, its number of records or any record, but not with the
    order in which they are read."""
    checksum = F.sum(F.xxhash64("lineNo", "receivedAt", "record").cast("decimal(38,0)"))
    arrival = F.max("receivedAt").cast("string")
    return export.groupBy("fileName").agg(F.concat_ws("/", arrival, F.count("*").cast("string"), checksum.cast("string")).alias("version"))


class IngestTables:
    """The ingest's output under one folder: a committed table of all
    records, partitioned by ``status`` and committed per delivered file.
    ``status='valid'`` rows form the typed offer table and
    ``status='rejected'`` rows the quarantine; both come from one pass."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.table = CommittedTable(self.root + "/ingested", "fileName", T.StringType())


def ingest_files(parsed: DataFrame, files: DataFrame, tables: IngestTables) -> None:
    """Write the parsed records of ``files`` (their names and versions) as a new
    attempt and commit those files."""
    valid = F.col("valid")
    rows = parsed.select(
        "lineId",
        *[F.when(valid, F.col(c)).alias(c) for c in WOHNUNG_NAMES],
        F.when(~valid, F.col("record")).alias("record"),
        "reason",
        "badColumn",
        "lineNo",
        "receivedAt",
        "fileName",
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )
    tables.table.write(rows, files, partition_by=["status"])


def of_files(export: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the named ``files``, spread over all cores.  The names are
    broadcast when few enough, so lines are not shuffled to select them."""
    return spread(export).join(maybe_broadcast(files.select("fileName"), MAX_BROADCAST_FILES), "fileName", "left_semi")


def run_export_ingest(spark: SparkSession, export: DataFrame, tables: IngestTables) -> None:
    """Ingest every file of ``export`` that is not committed under ``tables``
    as it is now."""
    require_columns(export, EXPORT_COLUMNS, "offer_export")
    committed = tables.table.committed_units(spark)
    pending = delivered_files(export).join(committed, ["fileName", "version"], "left_anti").persist()
    if not pending.isEmpty():
        ingest_files(parse_records(of_files(export, pending), spread_rows=False), pending, tables)
    pending.unpersist()


def ingested_schema() -> T.StructType:
    """Schema of the typed offer rows with their file metadata."""
    return T.StructType(
        [
            *wohnung_struct().fields,
            T.StructField("fileName", T.StringType()),
            T.StructField("lineNo", T.LongType()),
            T.StructField("receivedAt", T.TimestampType()),
        ]
    )


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("lineId", T.LongType()),
        T.StructField("fileName", T.StringType()),
        T.StructField("lineNo", T.LongType()),
        T.StructField("receivedAt", T.TimestampType()),
        T.StructField("record", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("badColumn", T.StringType()),
    ]
)


def _records_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("lineId", T.LongType()),
            *wohnung_struct().fields,
            T.StructField("record", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("badColumn", T.StringType()),
            T.StructField("lineNo", T.LongType()),
            T.StructField("receivedAt", T.TimestampType()),
            T.StructField("fileName", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    )


def read_ingested(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The typed offer rows written by the ingest, in offer-schema order."""
    rows = tables.table.read(spark, _records_schema()).where(F.col("status") == "valid")
    return rows.select(*[f.name for f in ingested_schema().fields])


def read_quarantined(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The rejected records written by the ingest."""
    rows = tables.table.read(spark, _records_schema()).where(F.col("status") == "rejected")
    return rows.select(*[f.name for f in QUARANTINE_SCHEMA.fields])


def default_tables(spark: SparkSession, data_dir: str) -> IngestTables:
    return IngestTables(job_dir(spark, "export_ingest", dataset_path(data_dir, "offer_export")))


DELIVERY = {"receivedAt": "timestamp", "fileName": "string", "lineNo": "bigint"}


def merge_deliveries(offers: DataFrame, ingested: DataFrame) -> DataFrame:
    """One row per (scoutId, date) of either input, with the delivery it came
    from: the latest delivery wins, and any wins over an offer that has none.
    ``offers`` may carry the delivery columns of an earlier merge.  Ingest
    rows with NULL scoutId or date are ignored."""
    known = [F.col(c) if c in offers.columns else F.lit(None).cast(kind).alias(c) for c, kind in DELIVERY.items()]
    incoming = ingested.where(F.col("scoutId").isNotNull() & F.col("date").isNotNull())
    columns = [*WOHNUNG_NAMES, *DELIVERY]
    both = offers.select(*WOHNUNG_NAMES, *known).unionByName(incoming.select(*columns))
    latest = lambda rows: rows.groupBy("scoutId", "date").agg(F.max_by(F.struct(*columns), F.struct(*DELIVERY)).alias("__row")).select("__row.*")
    # Most offers have one row.  Only the others are moved, if few enough to be told apart by broadcast.
    several = both.groupBy("scoutId", "date").agg(F.count("*").alias("n")).where("n > 1")
    # Both inputs are joined with these keys twice, which would each time look for them in all offers.
    several = staged(several.select(F.col("scoutId").alias("__scoutId"), F.col("date").alias("__date")), "merged_keys")
    if not fits_broadcast(several):
        return latest(both)
    same = F.col("scoutId").eqNullSafe(F.col("__scoutId")) & F.col("date").eqNullSafe(F.col("__date"))
    of = lambda kind: both.join(F.broadcast(several), same, kind)
    return of("left_anti").unionByName(latest(of("left_semi")))


def upsert_offers(offers: DataFrame, ingested: DataFrame) -> DataFrame:
    """The merged offers without their deliveries."""
    return merge_deliveries(offers, ingested).select(*WOHNUNG_NAMES)


# Stands for the starting table among the merged files.
STARTING_TABLE = ""


class OfferTable:
    """The merged offers, stored under one folder in a part per scrape.

    A merge reads the parts that its deliveries touch, writes them anew and
    commits them together; the other parts stay as they are.  Then it commits
    the delivered files, so repeated merges skip them; one that stopped in
    between is repeated, which changes nothing.
    """

    def __init__(self, root: str):
        self.parts = CommittedTable(root.rstrip("/") + "/parts", "scrape", T.StringType())
        self.files = CommittedTable(root.rstrip("/") + "/files", "fileName", T.StringType())

    def _rows(self, spark: SparkSession, scrapes: list[str] | None = None) -> DataFrame:
        """The merged offers of ``scrapes``, or of all.  Parts that a merge has
        replaced stay in the folder; naming the latest ones, which are as few as
        the scrapes, keeps Spark from reading the others."""
        parts = self.parts.committed_units(spark)
        parts = parts if scrapes is None else parts.where(F.col("scrape").isin(scrapes))
        latest = [f"{part.attempt}/{part.scrape}" for part in parts.collect()]
        schema = T.StructType([*ingested_schema().fields, T.StructField("scrape", T.StringType()), T.StructField("attempt", T.StringType())])
        rows = self.parts.read(spark, schema)
        return rows.where(F.concat("attempt", F.lit("/"), "scrape").isin(latest)).drop("attempt")

    def _store(self, rows: DataFrame, scrapes: DataFrame, files: DataFrame) -> None:
        scrape = F.coalesce("date", F.lit("")).alias("scrape")
        self.parts.write(rows.select("*", scrape), scrapes.select(scrape).distinct(), partition_by=["scrape"])
        self.files.write(files, files)

    def start(self, offers: DataFrame, export: DataFrame | None = None) -> None:
        """Begin anew with ``offers`` and all deliveries of ``export``."""
        spark = offers.sparkSession
        none = spark.createDataFrame([], "fileName string, version string")
        incoming = valid_offers(parse_records(export)) if export is not None else spark.createDataFrame([], ingested_schema())
        incoming = incoming.persist()
        before = self.parts.committed_units(spark).select(F.col("scrape").alias("date"))
        scrapes = offers.select("date").union(incoming.select("date")).union(before)
        start = spark.createDataFrame([(STARTING_TABLE, stored_version(offers))], none.schema)
        self._store(merge_deliveries(offers, incoming), scrapes, start.union(delivered_files(export) if export is not None else none))
        incoming.unpersist()

    def merge(self, export: DataFrame) -> None:
        """Merge all files of ``export`` that have not been merged as they are."""
        spark = export.sparkSession
        files = delivered_files(export).join(self.files.committed_units(spark), ["fileName", "version"], "left_anti").persist()
        if not files.isEmpty():
            incoming = valid_offers(parse_records(of_files(export, files), spread_rows=False)).persist()
            touched = incoming.select("date").where("scoutId is not null and date is not null").distinct()
            scrapes = [r.date for r in touched.collect()]
            self._store(merge_deliveries(self._rows(spark, scrapes), incoming), touched, files)
            incoming.unpersist()
        files.unpersist()

    def follows(self, offers: DataFrame, export: DataFrame) -> bool:
        """Whether all that was merged so far is still there unchanged."""
        spark = offers.sparkSession
        start = spark.createDataFrame([(STARTING_TABLE, stored_version(offers))], "fileName string, version string")
        merged = self.files.committed_units(spark).select("fileName", "version").persist()
        gone = merged.join(start.union(delivered_files(export)), ["fileName", "version"], "left_anti")
        unchanged = not merged.isEmpty() and gone.isEmpty()
        merged.unpersist()
        return unchanged

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged offers with the delivery each came from."""
        return self._rows(spark).drop("scrape")


# -------------------------------------------------------------------- jobs


def apartment_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered exports into typed offer rows (written as a
    Parquet table, rejected records to a quarantine table) and return the
    offer rows of all files that are there.  Reruns resume, never repeat a record
    and read files again that have changed."""
    tables, export = default_tables(spark, data_dir), read_offer_export(spark, data_dir)
    run_export_ingest(spark, export, tables)
    there = maybe_broadcast(export.select("fileName").distinct(), MAX_BROADCAST_FILES)
    return read_ingested(spark, tables).join(there, "fileName", "left_semi").select(*[f.name for f in ingested_schema().fields])


def convert_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Convert downloaded CSV files of apartment offers into typed rows,
    written as a Parquet dataset with the invalid records set aside, and
    return the valid rows with ``fileName`` and ``recordNo``."""
    root = fresh_dir(spark, "csv_conversion", folder)
    read_csv_records(spark, folder).write.parquet(root + "/lines")
    records, tables = spark.read.parquet(root + "/lines"), IngestTables(root)
    ingest_files(parse_records(records), delivered_files(records), tables)
    return read_ingested(spark, tables).select(*WOHNUNG_NAMES, "fileName", F.col("lineNo").alias("recordNo"))


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records the ingest rejects, with the reason and first failing
    column."""
    return rejected_records(parse_records(read_offer_export(spark, data_dir)))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: records, valid and rejected counts, and valid
    records updating a known offer versus adding a new one."""
    export = read_offer_export(spark, data_dir)
    parsed = parse_records(export).select("fileName", "valid", "scoutId")
    known = read_wohnung(spark, data_dir).select(F.col("scoutId").alias("__known")).distinct()
    flagged = parsed.join(known, F.col("scoutId") == F.col("__known"), "left").select(
        "fileName", "valid", F.col("__known").isNotNull().alias("__update")
    )
    counts = flagged.groupBy("fileName").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("valid"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("quarantined"),
        F.count(F.when(F.col("valid") & F.col("__update"), F.lit(1))).alias("updates"),
        F.count(F.when(F.col("valid") & ~F.col("__update"), F.lit(1))).alias("newOffers"),
    )
    files = export.groupBy("fileName").agg(F.max("receivedAt").alias("receivedAt"))
    zero = F.lit(0).cast("bigint")
    return files.join(counts, "fileName", "left").select(
        "fileName",
        "receivedAt",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("records", "valid", "quarantined", "updates", "newOffers")],
    )


def late_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested records whose scrape is older than the latest scrape seen
    in files that arrived strictly earlier (out-of-order deliveries).

    The latest earlier scrape of an arrival time is the latest label whose
    first arrival precedes it, so one small aggregate (the first arrival of
    each scrape label, a scalar subquery) answers it for every record without
    a join or a global ordering.
    """
    rows = valid_offers(parse_records(read_offer_export(spark, data_dir))).select(
        "fileName", "lineNo", "receivedAt", "scoutId", "date", scrape_month(F.col("date")).alias("__month")
    )
    labels = rows.where("__month is not null").groupBy("__month", "date").agg(F.min("receivedAt").alias("first"))
    first_seen = labels.select(F.collect_list(F.struct("__month", "date", "first"))).scalar()
    # The subquery is attached through a one-row generator so that it is
    # referenced, and executed, once.
    with_firsts = rows.select(*rows.columns, F.inline_outer(F.array(F.struct(first_seen.alias("__firsts")))))
    before = F.array_max(F.filter("__firsts", lambda label: label["first"] < F.col("receivedAt")))
    return (
        with_firsts.withColumn("__before", before)
        .where(F.col("__month") < F.col("__before.__month"))
        .select("fileName", "lineNo", "receivedAt", "scoutId", "date", F.col("__before.date").alias("latestEarlierDate"))
    )


def apartment_offer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries not merged yet into the lasting offer table and return
    it.  Rerunning with the same input writes nothing; when the starting table or
    a merged delivery has changed since, the table is built anew."""
    offers, export = read_wohnung(spark, data_dir), read_offer_export(spark, data_dir)
    table = OfferTable(job_dir(spark, "offers", dataset_path(data_dir, "wohnung"), dataset_path(data_dir, "offer_export")))
    if table.follows(offers, export):
        table.merge(export)
    else:
        table.start(offers, export)
    return table.read(spark).select(*WOHNUNG_NAMES)


# Jobs of this module, each a function of (spark, data_dir).
JOBS = [
    "apartment_export_ingest",
    "export_quarantine",
    "export_file_summary",
    "late_export_records",
    "apartment_offer_upsert",
]
