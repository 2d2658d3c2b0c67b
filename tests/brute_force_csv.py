"""Brute-force reading of export records with Python's csv module, as an
independent check of the Spark parser."""

from __future__ import annotations

import csv
import re

from immolytics.sources.schemas import WOHNUNG_COLUMNS

_DOUBLE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_INTEGER = re.compile(r"[+-]?[0-9]+")
_LIMITS = {"int": 2**31, "bigint": 2**63}


def split_record(record: str) -> list[str]:
    return next(csv.reader([record], delimiter=",", quotechar='"', doublequote=True, strict=False))


def convert(text, kind):
    """(ok, value) for a field text of a column type."""
    if text is None:
        return True, None
    if kind == "string":
        return True, text
    if kind == "double":
        return (True, float(text)) if _DOUBLE.fullmatch(text) else (False, None)
    if kind in _LIMITS:
        if not _INTEGER.fullmatch(text):
            return False, None
        v = int(text)
        return (-_LIMITS[kind] <= v < _LIMITS[kind]), v
    if kind == "boolean":
        low = text.lower()
        return (low in ("true", "false")), low == "true"
    raise ValueError(kind)


def check_record(header: list[str], record: str):
    """(valid, reason, badColumn, typed dict) of one data record."""
    fields = split_record(record)
    if len(fields) != len(WOHNUNG_COLUMNS):
        return False, "field_count", None, None
    by_name = dict(zip(header, fields))
    typed = {}
    bad = []
    for name, kind in WOHNUNG_COLUMNS:
        text = by_name.get(name)
        text = None if text == "NA" else text
        ok, value = convert(text, kind)
        if not ok:
            bad.append((header.index(name), name))
        typed[name] = value
    if bad:
        return False, "bad_value", min(bad)[1], None
    return True, None, None, typed
