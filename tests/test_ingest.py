"""Export ingest against a brute-force reading with Python's csv module,
plus rerun and resume behaviour and the offer merge rule."""

from __future__ import annotations

import datetime as dt
import glob
import os
import pathlib
import re
import subprocess
import sys
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from immolytics.plans import ingest
from immolytics.sources.export_csv import parse_records
from immolytics.sources.schemas import WOHNUNG_NAMES
from tests.brute_force_csv import check_record, split_record
from tests.inputs import write_tables


def expected(path):
    table = pq.read_table(os.path.join(path, "offer_export.parquet")).to_pandas()
    headers = {r.fileName: split_record(r.record) for r in table.itertuples() if r.lineNo == 0}
    return {
        (r.fileName, r.lineNo): check_record(headers[r.fileName], r.record)
        for r in table.itertuples()
        if r.lineNo > 0
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = expected(path)
    got = {(r.fileName, r.lineNo): r for r in parse_records(ingest.read_offer_export(spark, path)).collect()}
    assert set(got) == set(want)
    for key, (valid, reason, column, typed) in want.items():
        row = got[key]
        assert (row.valid, row.reason, row.badColumn) == (valid, reason, column), key
        if valid:
            for name in WOHNUNG_NAMES:
                assert row[name] == typed[name], (key, name)


def _export_rows(spark, records):
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    header = ",".join(WOHNUNG_NAMES)
    rows = [(1, "f1.csv", 0, at, header)]
    rows += [(i + 2, "f1.csv", i + 1, at, rec) for i, rec in enumerate(records)]
    return spark.createDataFrame(rows, "lineId bigint, fileName string, lineNo bigint, receivedAt timestamp, record string")


def _record(**values):
    fields = {n: "NA" for n in WOHNUNG_NAMES}
    fields.update(values)
    return ",".join(fields[n] for n in WOHNUNG_NAMES)


def test_odd_records(spark):
    # Records made up for the test: quoting, empties, NA, bad values, short rows.
    good = _record(regio1="Berlin", scoutId="7", description='"a, ""b""\nc"', street="", garden="true", date="Feb20")
    comma_money = _record(serviceCharge='"1.234,50"', scoutId="8")
    words_for_money = _record(totalRent="k.A.", pictureCount="x", scoutId="9")
    short = ",".join(["NA"] * 48)
    overflow = _record(pictureCount="99999999999")
    parsed = {r.lineNo: r for r in parse_records(_export_rows(spark, [good, comma_money, words_for_money, short, overflow])).collect()}
    assert parsed[1].valid and parsed[1].description == 'a, "b"\nc' and parsed[1].street == ""
    assert parsed[1].garden is True and parsed[1].scoutId == 7 and parsed[1].heatingType is None
    assert (parsed[2].reason, parsed[2].badColumn) == ("bad_value", "serviceCharge")
    assert (parsed[3].reason, parsed[3].badColumn) == ("bad_value", "pictureCount")
    assert (parsed[4].reason, parsed[4].badColumn) == ("field_count", None)
    assert (parsed[5].reason, parsed[5].badColumn) == ("bad_value", "pictureCount")


def test_rerun_and_resume_write_each_record_once(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.1")
    export = ingest.read_offer_export(spark, path)
    tables = ingest.IngestTables(scratch + "/ingest")
    files = sorted(r.fileName for r in export.select("fileName").distinct().collect())
    # First run sees only part of the deliveries; the second sees all of them.
    ingest.run_export_ingest(spark, export.where(export.fileName.isin(files[:3])), tables)
    ingest.run_export_ingest(spark, export, tables)
    ingest.run_export_ingest(spark, export, tables)
    got = Counter((r.fileName, r.lineNo) for r in ingest.read_ingested(spark, tables).collect())
    want = {k for k, v in expected(path).items() if v[0]}
    assert set(got) == want and set(got.values()) == {1}
    rejected = Counter((r.fileName, r.lineNo) for r in ingest.read_quarantined(spark, tables).collect())
    assert set(rejected.values()) == {1}
    assert len(rejected) + len(got) == export.where("lineNo > 0").count()


def test_upsert_rule(spark):
    schema = ", ".join(f"`{n}` string" if n not in ("scoutId",) else "`scoutId` bigint" for n in WOHNUNG_NAMES)
    base = spark.createDataFrame(
        [tuple({"scoutId": 1, "date": "Sep18", "regio1": "old"}.get(n) for n in WOHNUNG_NAMES)] * 2, schema
    )
    t1 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)
    meta = "fileName string, lineNo bigint, receivedAt timestamp"

    def rec(sid, date, label, f, line, at):
        vals = {"scoutId": sid, "date": date, "regio1": label}
        return tuple(vals.get(n) for n in WOHNUNG_NAMES) + (f, line, at)

    incoming = spark.createDataFrame(
        [
            rec(1, "Sep18", "newer", "b.csv", 1, t2),
            rec(1, "Sep18", "older", "c.csv", 9, t1),
            rec(1, "Sep18", "same-time-smaller-file", "a.csv", 5, t2),
            rec(2, "May19", "new", "a.csv", 1, t1),
            rec(None, "May19", "no-id", "a.csv", 2, t1),
        ],
        schema + ", " + meta,
    )
    merged = {(r.scoutId, r.date): r.regio1 for r in ingest.upsert_offers(base, incoming).collect()}
    assert merged == {(1, "Sep18"): "newer", (2, "May19"): "new"}
    again = ingest.upsert_offers(ingest.upsert_offers(base, incoming), incoming)
    assert {(r.scoutId, r.date): r.regio1 for r in again.collect()} == merged


def test_file_summary_adds_up(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    want = expected(path)
    rows = ingest.export_file_summary(spark, path).collect()
    assert sum(r.records for r in rows) == len(want)
    assert sum(r.valid for r in rows) == sum(1 for v in want.values() if v[0])
    for r in rows:
        assert r.records == r.valid + r.quarantined and r.valid == r.updates + r.newOffers


SCRAPES = ["Sep18", "May19", "Oct19", "Feb20"]


def _valid_rows(path):
    table = pq.read_table(os.path.join(path, "offer_export.parquet")).to_pandas()
    headers = {r.fileName: split_record(r.record) for r in table.itertuples() if r.lineNo == 0}
    rows = []
    for r in table.itertuples():
        if r.lineNo > 0:
            valid, _, _, typed = check_record(headers[r.fileName], r.record)
            if valid:
                rows.append((r.fileName, r.lineNo, r.receivedAt, typed))
    return rows


def test_late_records_brute_force(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    rows = _valid_rows(path)
    want = set()
    for f, line, at, typed in rows:
        date = typed["date"]
        if date not in SCRAPES:
            continue
        earlier = [SCRAPES.index(t["date"]) for _, _, a, t in rows if a < at and t["date"] in SCRAPES]
        if earlier and SCRAPES.index(date) < max(earlier):
            want.add((f, line, SCRAPES[max(earlier)]))
    got = {(r.fileName, r.lineNo, r.latestEarlierDate) for r in ingest.late_export_records(spark, path).collect()}
    assert got == want and want


def test_upsert_brute_force(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    winners = {}
    for f, line, at, typed in _valid_rows(path):
        if typed["scoutId"] is None or typed["date"] is None:
            continue
        key = (typed["scoutId"], typed["date"])
        rank = (at, f, line)
        if key not in winners or rank > winners[key][0]:
            winners[key] = (rank, typed)
    offers = pq.read_table(os.path.join(path, "wohnung.parquet")).to_pandas()
    stored = {(r.scoutId, r.date): r for r in offers.itertuples()}
    got = {(r.scoutId, r.date): r for r in ingest.upsert_offers(
        ingest.read_wohnung(spark, path), ingest.valid_offers(ingest.parse_records(ingest.read_offer_export(spark, path)))
    ).collect()}
    assert set(got) == set(stored) | set(winners)
    for key, (_, typed) in winners.items():
        assert got[key].totalRent == typed["totalRent"] and got[key].pictureCount == typed["pictureCount"]
    for key in set(stored) - set(winners):
        assert got[key].pictureCount == stored[key].pictureCount


def test_awkward_quotes_and_numbers(spark):
    """Records made up for the test: very many doubled quotes, a number with
    a line break, and a quote inside a bare field."""
    many = _record(description='"' + '""' * 200_000 + '"', scoutId="1")
    broken_line = _record(pictureCount='"12\n"')
    stray = _record(facilities='5" rohr', street='"a,b"', scoutId="2")
    rows = {r.lineNo: r for r in parse_records(_export_rows(spark, [many, broken_line, stray])).collect()}
    assert rows[1].valid and rows[1].description == '"' * 200_000
    assert (rows[2].reason, rows[2].badColumn) == ("bad_value", "pictureCount")
    assert rows[3].valid and (rows[3].facilities, rows[3].street, rows[3].scoutId) == ('5" rohr', "a,b", 2)


def test_wide_header_is_read_whole(spark):
    """A header whose last offer column comes after 30 unknown ones: the
    record is too long to be valid, but its columns are found."""
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    header = ",".join([*WOHNUNG_NAMES[:-1], *[f"x{i}" for i in range(30)], WOHNUNG_NAMES[-1]])
    record = ",".join(["NA"] * 78 + ["Feb20"])
    lines = spark.createDataFrame(
        [(1, "w.csv", 0, at, header), (2, "w.csv", 1, at, record)],
        "lineId bigint, fileName string, lineNo bigint, receivedAt timestamp, record string",
    )
    row = parse_records(lines).first()
    assert (row.date, row.reason) == ("Feb20", "field_count")


EXPORT = "lineId bigint, fileName string, lineNo bigint, receivedAt timestamp, record string"


def _delivery(name, month, *records):
    at = dt.datetime(2020, month, 1, tzinfo=dt.timezone.utc)
    return [(i, name, i, at, record) for i, record in enumerate([",".join(WOHNUNG_NAMES), *records])]


def test_merging_file_by_file_equals_one_merge(spark, scratch):
    """Three deliveries of one offer, merged in every order."""
    names = ["a.csv", "b.csv", "c.csv"]
    lines = [_delivery(name, 1 + i, _record(scoutId="1", date="Sep18", regio1=name)) for i, name in enumerate(names)]
    none = spark.createDataFrame(sum(lines, []), EXPORT)
    ingest.valid_offers(parse_records(none)).select(*WOHNUNG_NAMES).limit(0).write.parquet(f"{scratch}/none")
    for run, order in enumerate([(0, 1, 2), (2, 0, 1), (1, 2, 0)]):
        table = ingest.OfferTable(f"{scratch}/{run}")
        table.start(spark.read.parquet(f"{scratch}/none"))
        for i in order:
            table.merge(spark.createDataFrame(lines[i], EXPORT))
        assert [r.regio1 for r in table.read(spark).collect()] == ["c.csv"]


def test_a_merge_rewrites_only_the_scrapes_it_touches(spark, scratch):
    records = [_record(scoutId=str(i), date=date, regio1="a") for i, date in enumerate(["Sep18", "May19", "Oct19"])]
    export = spark.createDataFrame(_delivery("a.csv", 1, *records), EXPORT)
    ingest.valid_offers(parse_records(export)).select(*WOHNUNG_NAMES).write.parquet(f"{scratch}/start")
    table = ingest.OfferTable(f"{scratch}/table")
    table.start(spark.read.parquet(f"{scratch}/start"))

    def stored():
        return {(r.scrape, r.attempt) for r in table.parts.committed_units(spark).collect()}

    before = stored()
    update = spark.createDataFrame(_delivery("b.csv", 2, _record(scoutId="1", date="May19", regio1="b"), _record(date="Oct19")), EXPORT)
    table.merge(update)
    assert {scrape for scrape, _ in stored() - before} == {"May19"}
    again = stored()
    table.merge(update)
    assert stored() == again
    assert sorted((r.scoutId, r.regio1) for r in table.read(spark).collect()) == [(0, "a"), (1, "b"), (2, "a")]


def test_a_merge_leaves_other_offers_and_few_files(spark, scratch):
    """Offers made up for the test: copies, one without an id, and one that a
    delivery replaces."""
    rows = [_record(scoutId=i, date="Sep18", regio1="a") for i in ("1", "2", "2", "3")]
    export = spark.createDataFrame(_delivery("a.csv", 1, *rows), EXPORT)
    start = ingest.valid_offers(parse_records(export)).select(*WOHNUNG_NAMES)
    start = start.unionByName(start.limit(1).withColumn("scoutId", F.lit(None).cast("bigint")))
    start.write.parquet(f"{scratch}/start")
    table = ingest.OfferTable(f"{scratch}/table")
    table.start(spark.read.parquet(f"{scratch}/start"))
    table.merge(spark.createDataFrame(_delivery("b.csv", 2, *[_record(scoutId=i, date="Sep18", regio1="b") for i in ("3", "4")]), EXPORT))
    got = [(r.scoutId, r.regio1) for r in table.read(spark).collect()]
    assert sorted(got, key=str) == [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (None, "a")]
    # One file of commits for the start and one for the merge, in both tables.
    assert [len(spark.read.parquet(t.commits).inputFiles()) for t in (table.parts, table.files)] == [2, 2]


def test_a_merge_reads_no_replaced_parts(spark, scratch):
    """Replaced parts are overwritten with text made up for the test, so that
    reading one fails."""
    spark.createDataFrame([], ingest.ingested_schema()).select(*WOHNUNG_NAMES).write.parquet(f"{scratch}/start")
    table = ingest.OfferTable(f"{scratch}/table")
    table.start(spark.read.parquet(f"{scratch}/start"))
    for i, scrapes in enumerate([("Sep18", "May19"), ("Sep18",), ("Sep18", "May19")]):
        rows = [_record(scoutId=str(n), date=date, regio1=f"state {i}") for n, date in enumerate(scrapes)]
        table.merge(spark.createDataFrame(_delivery(f"{i}.csv", i + 1, *rows), EXPORT))
        latest = {(r.attempt, r.scrape) for r in table.parts.committed_units(spark).collect()}
        for path in glob.glob(f"{table.parts.data}/*/*/*.parquet"):
            attempt, scrape = (part.partition("=")[2] for part in path.split("/")[-3:-1])
            if (attempt, scrape) not in latest:
                pathlib.Path(path).write_text("not a Parquet file")
                pathlib.Path(path).with_name(f".{os.path.basename(path)}.crc").unlink(missing_ok=True)
    assert sorted((r.scoutId, r.date, r.regio1) for r in table.read(spark).collect()) == [(0, "Sep18", "state 2"), (1, "May19", "state 2")]


def test_merged_offers_are_looked_through_once_for_repeated_keys(spark, scratch):
    """What is left are the offers that stay and those that are merged."""
    spark.createDataFrame([(1, "Sep18"), (1, "Sep18"), (2, "Sep18"), (None, "Sep18")], "scoutId long, date string").join(
        spark.createDataFrame([], ingest.ingested_schema()).select(*WOHNUNG_NAMES), ["scoutId", "date"], "left"
    ).write.parquet(f"{scratch}/offers")
    merged = ingest.merge_deliveries(spark.read.parquet(f"{scratch}/offers"), spark.createDataFrame([], ingest.ingested_schema()))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(rf"Location: .*{re.escape(scratch)}/offers", plan)) == 2
    assert sorted((r.scoutId or 0, r.date) for r in merged.collect()) == [(0, "Sep18"), (1, "Sep18"), (2, "Sep18")]


def test_second_merge_writes_nothing(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    first = ingest.apartment_offer_upsert(spark, path).inputFiles()
    assert sorted(ingest.apartment_offer_upsert(spark, path).inputFiles()) == sorted(first)


def test_grown_changed_and_withdrawn_deliveries(spark, data_root, scratch):
    """Files that are delivered again under a known name: one longer, one with
    another record, one unchanged, one no longer there, and a new one."""
    template = os.path.join(data_root, "sf0.01")
    record = lambda i, label: _record(scoutId=str(i), date="Sep18", regio1=label)
    first = [("grown", 1, [1]), ("changed", 1, [2]), ("same", 1, [3]), ("withdrawn", 1, [4])]
    second = [("grown", 1, [1, 5, 6]), ("changed", 1, [7]), ("same", 1, [3]), ("new", 2, [8, 3])]
    offers = [{"scoutId": i, "date": "Sep18", "regio1": "start"} for i in (2, 4, 9)]
    for files in (first, second):
        lines = sum((_delivery(name, month, *[record(i, name) for i in ids]) for name, month, ids in files), [])
        for old in os.listdir(scratch):
            os.rename(f"{scratch}/{old}", tempfile.mkdtemp(prefix="immolytics-test-") + "/old")
        rows = [dict(zip(("lineId", "fileName", "lineNo", "receivedAt", "record"), line)) for line in lines]
        write_tables(spark, template, scratch, {"offer_export": rows, "wohnung": offers})
        for _ in range(2):
            got = sorted((r.fileName, r.scoutId) for r in ingest.apartment_export_ingest(spark, scratch).collect())
            assert got == sorted((name, i) for name, _, ids in files for i in ids)
            merged = {r.scoutId: r.regio1 for r in ingest.apartment_offer_upsert(spark, scratch).collect()}
            want = {o["scoutId"]: o["regio1"] for o in offers}
            want.update({i: name for name, _, ids in sorted(files, key=lambda f: f[1]) for i in ids})
            assert merged == want


CONTINUED = """
import sys
from pyspark.sql import SparkSession
from immolytics.plans import ingest
shared, data, count = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", shared).getOrCreate()
export = ingest.read_offer_export(spark, data)
files = sorted(r[0] for r in export.select("fileName").distinct().collect())
tables = ingest.default_tables(spark, data)
before = tables.table.committed_units(spark).count()
ingest.run_export_ingest(spark, export.where(export.fileName.isin(files[: int(count)])), tables)
print("files", before, tables.table.committed_units(spark).count(), len(files))
"""


def test_another_application_continues(data_root, scratch):
    data = os.path.join(data_root, "sf0.01")
    seen = []
    for count in ("1", "1000"):
        run = subprocess.run([sys.executable, "-c", CONTINUED, scratch, data, count], capture_output=True, text=True, timeout=200)
        seen.append([int(x) for x in run.stdout.split("files ")[1].split()])
    total = seen[0][2]
    assert seen == [[0, 1, total], [1, total, total]]
