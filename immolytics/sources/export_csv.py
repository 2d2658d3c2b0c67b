"""Parsing of raw CSV export records of apartment offers.

An export table holds one CSV record per row: ``fileName`` names the
delivered file, ``lineNo`` orders its records (0 is the header with the 49
offer column names), ``receivedAt`` is the file's arrival and ``record``
the CSV text.  Fields are separated by commas; a field in double quotes may
hold commas, line breaks and doubled quotes.  ``NA`` means NULL, an empty
field is the empty text, and nothing is trimmed.

Records are parsed independently with Spark's CSV parser (``from_csv``), so
the work is spread over all tasks; each record is bound to its file's
header by column name, whose positions are looked up once per file.  Only the field count is taken from a quote-aware
count of separators, because the parser reports both an empty field and a
missing trailing field as NULL.

A record is valid when it has exactly 49 fields and every non-NULL field
converts to its column type: a plain decimal number (digits with an
optional point and fraction) for double, an integer in range for int and
bigint, ``TRUE``/``FALSE`` in any letter case for boolean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolytics.operators.parallel import spread
from immolytics.operators.sizing import maybe_broadcast
from immolytics.sources.schemas import WOHNUNG_COLUMNS, WOHNUNG_NAMES

# Most delivered files whose headers are broadcast to the records.
MAX_BROADCAST_FILES = 100_000
NULL_TEXT = "NA"

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    # A marker that cannot occur in the data, so only empty or missing
    # fields come back as NULL; 'NA' is turned into NULL afterwards.
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Quoted sections, which open at a field's start and close or run to the end
# of the record; commas inside them are not separators.  The possessive loops
# take constant stack, however many doubled quotes a field holds.
_QUOTED = '(^|,)"(?:[^"]++|"")*+"?'
_DOUBLE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_INTEGER = r"^[+-]?[0-9]+\z"

META_COLUMNS = ["fileName", "lineNo", "receivedAt"]


def field_count(record: Column) -> Column:
    """Number of fields of a CSV record: unquoted separators plus one."""
    bare = F.regexp_replace(record, _QUOTED, "$1")
    return (F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1).cast("int")


def fields(record: Column, width: int) -> Column:
    """The record's first ``width`` fields as ``array<string>``; a NULL entry
    stands for an empty or a missing field.

    The parsed struct is read inside a lambda so that the record is parsed
    once; reading its fields directly would let the optimizer split it into
    one parse per field.
    """
    ddl = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(record, ddl, _CSV_OPTIONS)
    return F.transform(F.array(parsed), lambda p: F.array(*[p[f"f{i}"] for i in range(width)]))[0]


def bound_fields(places: Column, fields_: Column, count: Column) -> Column:
    """The 49 offer fields in schema order: empty fields are '', ``NA`` and
    fields that the file or the record lacks are NULL.

    ``places`` has the position of each offer column in the file (from 1; 0 if
    absent).  All three should be plain columns: they are referenced inside a
    per-field lambda.
    """

    def value(place: Column) -> Column:
        raw = F.coalesce(F.get(fields_, place - 1), F.lit(""))
        return F.when((place > 0) & (place <= count) & (raw != F.lit(NULL_TEXT)), raw)

    return F.transform(places, value)


def _converts(raw: Column, kind: Column) -> Column:
    """Whether a non-NULL field text converts to the column type ``kind``."""
    return (
        F.when(kind == "double", raw.rlike(_DOUBLE))
        .when(kind == "int", raw.rlike(_INTEGER) & raw.try_cast("int").isNotNull())
        .when(kind == "bigint", raw.rlike(_INTEGER) & raw.try_cast("bigint").isNotNull())
        .when(kind == "boolean", F.lower(raw).isin("true", "false"))
        .otherwise(F.lit(True))
    )


def first_bad_column(raw: Column, places: Column) -> Column:
    """Name of the first column, in header order, whose text does not
    convert to its type; NULL when all convert."""
    names = F.array(*[F.lit(c) for c, _ in WOHNUNG_COLUMNS])
    kinds = F.array(*[F.lit(k) for _, k in WOHNUNG_COLUMNS])
    failing = F.transform(
        F.sequence(F.lit(0), F.lit(len(WOHNUNG_COLUMNS) - 1)),
        lambda i: F.when(
            F.get(raw, i).isNotNull() & ~_converts(F.get(raw, i), F.get(kinds, i)),
            F.struct(F.get(places, i).alias("p"), F.get(names, i).alias("c")),
        ),
    )
    return F.array_min(failing)["c"]


def parse_records(export: DataFrame, spread_rows: bool = True) -> DataFrame:
    """Every data record (lineNo > 0) with its typed offer columns and its
    verdict: ``valid``, ``reason`` ('field_count' or 'bad_value', NULL when
    valid) and ``badColumn`` (first failing column in header order).

    Output: lineId, fileName, lineNo, receivedAt, record, the 49 offer
    columns, valid, reason, badColumn.  ``spread_rows`` puts the records of a
    small scan on all cores; callers that pass a join spread its input.
    """
    first_lines = export.where(F.col("lineNo") == 0)
    # Records are read as wide as the widest header.
    width = max(first_lines.agg(F.max(field_count(F.col("record")))).first()[0] or 0, len(WOHNUNG_NAMES))
    names = F.array(*[F.lit(n) for n in WOHNUNG_NAMES])
    headers = first_lines.select(F.col("fileName").alias("__file"), fields(F.col("record"), width).alias("__header")).select(
        "__file", F.transform(names, lambda n: F.array_position("__header", n).cast("int")).alias("__places")
    )
    data = export.where(F.col("lineNo") > 0)
    data = spread(data) if spread_rows else data
    # One short header row per delivered file: broadcast after a size check
    # so that records are not shuffled by file; beyond the limit the join
    # falls back to a shuffle.
    joined = data.join(
        maybe_broadcast(headers, MAX_BROADCAST_FILES), data["fileName"] == headers["__file"], "left"
    )
    # A file without a header has the offer columns in their usual order.
    places = F.coalesce(F.col("__places"), F.sequence(F.lit(1), F.lit(len(WOHNUNG_NAMES))))
    # Each step runs in a one-row generator and later steps reference its
    # output columns, so every value is computed once per record.  The
    # outer form keeps the optimizer from inferring a non-empty filter that
    # would evaluate the step a second time.
    step1 = joined.select(
        "lineId", "fileName", "lineNo", "receivedAt", "record",
        F.inline_outer(
            F.array(
                F.struct(
                    places.alias("__places"),
                    field_count(F.col("record")).alias("__count"),
                    fields(F.col("record"), width).alias("__raw"),
                )
            )
        ),
    )
    step2 = step1.select(
        "lineId", "fileName", "lineNo", "receivedAt", "record", "__places", "__count",
        F.inline_outer(
            F.array(
                F.struct(bound_fields(F.col("__places"), F.col("__raw"), F.col("__count")).alias("__fields"))
            )
        ),
    )
    checked = step2.select(
        "lineId", "fileName", "lineNo", "receivedAt", "record", "__count", "__fields",
        F.inline_outer(F.array(F.struct(first_bad_column(F.col("__fields"), F.col("__places")).alias("__bad")))),
    )
    reason = (
        F.when(F.col("__count") != len(WOHNUNG_COLUMNS), F.lit("field_count"))
        .when(F.col("__bad").isNotNull(), F.lit("bad_value"))
    )
    typed = [
        F.get(F.col("__fields"), i).try_cast(kind).alias(name)
        for i, (name, kind) in enumerate(WOHNUNG_COLUMNS)
    ]
    return checked.select(
        "lineId", "fileName", "lineNo", "receivedAt", "record",
        *typed,
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(F.col("__count") == len(WOHNUNG_COLUMNS), F.col("__bad")).alias("badColumn"),
    )


def valid_offers(parsed: DataFrame) -> DataFrame:
    """Valid records as typed offer rows with their file metadata."""
    return parsed.where(F.col("valid")).select(*WOHNUNG_NAMES, *META_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Invalid records, unchanged, with the reason and failing column."""
    return parsed.where(~F.col("valid")).select(
        "lineId", *META_COLUMNS, "record", "reason", "badColumn"
    )
