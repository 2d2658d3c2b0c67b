"""CSV files whose quoted fields may hold line breaks, read in parallel.

A record ends at a line feed outside double quotes, and quotes open only at a
field's start.  Whether a line starts inside quotes depends on all lines
before it, but each line only passes that state on in one of four ways: it
ends inside, ends outside, keeps the state or flips it.

So Spark reads a large file in blocks.  Each block is worked through for both
states it may start in, which leaves one small summary: the state it ends in and
the records that start in it.  The summaries of a file, put in order, tell how
each block really starts, and no task has to see more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolytics.operators.sizing import maybe_broadcast
from immolytics.storage import fresh_dir

# A line that ends inside quotes, if it starts outside: whole fields, then one
# whose quotes don't close.
_ENDS_INSIDE = r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'


def _copied_hidden_files(spark: SparkSession, folder: str) -> str | None:
    """A folder with copies of the CSV files that Spark takes for hidden ones,
    those with names that begin with ``_`` or ``.``; their names there have one
    more letter in front.  None if there are none."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    path = hadoop.Path(folder)
    files = [f.getPath() for f in path.getFileSystem(conf).listStatus(path) if f.isFile()]
    hidden = [f for f in files if f.getName()[0] in "_." and f.getName().lower().endswith(".csv")]
    if not hidden:
        return None
    copies = fresh_dir(spark, "csv_copies", folder)
    for file in hidden:
        copy = hadoop.Path(f"{copies}/x{file.getName()}")
        hadoop.FileUtil.copy(file.getFileSystem(conf), file, copy.getFileSystem(conf), copy, False, conf)
    return copies


def _lines(spark: SparkSession, folder: str, extra: int) -> DataFrame:
    """Every line with its file, block and place; ``extra`` letters in front of
    file names are dropped."""
    # Names come encoded as in addresses, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(folder, lineSep="\n").select(
        F.substr(name, F.lit(extra + 1)).alias("fileName"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )


def _block_starts(blocks: DataFrame) -> DataFrame:
    """(fileName, block, inside, record) from the summaries of all blocks:
    whether a block starts inside quotes, and the records started before it."""
    ordered = blocks.groupBy("fileName").agg(F.array_sort(F.collect_list(F.struct("block", "ends", "starts"))).alias("blocks"))

    def follow(done: Column, block: Column) -> Column:
        at = F.struct(block["block"].alias("block"), done["inside"].alias("inside"), done["record"].alias("record"))
        return F.struct(
            F.get(block["ends"], done["inside"]).alias("inside"),
            (done["record"] + F.get(block["starts"], done["inside"])).alias("record"),
            F.concat(done["blocks"], F.array(at)).alias("blocks"),
        )

    none = F.from_json(F.lit("[]"), "array<struct<block: bigint, inside: int, record: bigint>>")
    begin = F.struct(F.lit(0).alias("inside"), F.lit(0).cast("bigint").alias("record"), none.alias("blocks"))
    return ordered.select("fileName", F.inline(F.aggregate("blocks", begin, follow, lambda done: done["blocks"])))


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files in ``folder`` in the shape of delivered
    export records: ``fileName`` without folder, ``lineNo`` the record's
    position in its file (0 is the header) and ``record`` its text.  Empty
    lines count as records."""
    lines, copies = _lines(spark, folder, 0), _copied_hidden_files(spark, folder)
    if copies:
        lines = lines.union(_lines(spark, copies, 1))
    # The state a line ends in, by the one it starts in: 0 outside quotes, 1 inside.
    outside, inside = F.col("text").rlike(_ENDS_INSIDE), F.concat(F.lit('"'), "text").rlike(_ENDS_INSIDE)
    lines = lines.withColumns({"from0": outside.cast("int"), "from1": inside.cast("int")})

    block = Window.partitionBy("fileName", "block").orderBy("line")
    before = block.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.sum((F.col("from0") > F.col("from1")).cast("int"))
    lines = lines.withColumns({"flips": flips.over(block), "flipsBefore": F.coalesce(flips.over(before), F.lit(0))})
    # The last line before that ends in the same state however it starts.
    fixed = F.when(F.col("from0") == F.col("from1"), F.struct("from0", "flips"))
    lines = lines.withColumn("fixed", F.last(fixed, ignorenulls=True).over(before))
    state = lambda start: (F.coalesce("fixed.from0", F.lit(start)) + F.col("flipsBefore") - F.coalesce("fixed.flips", F.lit(0))) % 2
    lines = lines.withColumn("states", F.array(state(0), state(1)))
    started = lambda start: F.sum((F.get("states", F.lit(start)) == 0).cast("bigint")).over(block)
    lines = lines.withColumn("records", F.array(started(0), started(1)))

    end = lambda start: F.when(F.get("states", F.lit(start)) == 0, F.col("from0")).otherwise(F.col("from1"))
    last = F.max_by(F.struct(F.array(end(0), end(1)).alias("ends"), F.col("records").alias("starts")), "line")
    starts = _block_starts(lines.groupBy("fileName", "block").agg(last.alias("last")).select("fileName", "block", "last.*"))
    numbered = lines.join(maybe_broadcast(starts), ["fileName", "block"])
    number = F.col("record") + F.get("records", F.col("inside")) - 1
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    records = numbered.groupBy("fileName", number.alias("lineNo")).agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("record"))
    return records.select(
        F.lit(None).cast("bigint").alias("lineId"), "fileName", "lineNo", F.lit(None).cast("timestamp").alias("receivedAt"), "record"
    )
