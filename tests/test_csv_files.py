"""CSV files are cut into records where their quotes say, whatever their names
and however many blocks they are read in."""

from __future__ import annotations

import random

import pytest

from immolytics.sources.csv_files import read_csv_records


def write(folder: str, files: dict[str, list[str]]) -> dict:
    for name, records in files.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.writelines(r + "\n" for r in records)
    return {(name, i): r for name, records in files.items() for i, r in enumerate(records)}


def test_csv_records(spark, scratch):
    """Made-up files: line breaks and doubled quotes in quotes, a quote inside
    a bare field, an empty line and quotes that never close."""
    files = {
        "a.csv": ['h1,h2', '1,"two\nlines, ""quoted""\n\nend"', '5" pipe,x', '', '"a\n","b\n"', '""""'],
        "b.csv": ["h", '"x"",\ny'],
        "_new export+50%.csv": ["h", '"p\nq"', "r"],
        ".c d.csv": ["h"],
    }
    want = write(scratch, files)
    got = {(r.fileName, r.lineNo): r.record for r in read_csv_records(spark, scratch).collect()}
    assert got == want


@pytest.mark.parametrize("block", [64, 1000])
def test_one_file_in_many_blocks(spark, scratch, block):
    """Blocks that begin inside quotes, outside, and in the middle of a line."""
    pick = random.Random(4)
    field = lambda: pick.choice(["7", "", 'a" b', '"x,\ny"', '"\n\n"', '"say ""hi""\n"', '"' + "long\n" * 40 + '"'])
    want = write(scratch, {"large.csv": [",".join(field() for _ in range(3)) for _ in range(300)], "small.csv": ["h"]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = {(r.fileName, r.lineNo): r.record for r in read_csv_records(spark, scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == want
