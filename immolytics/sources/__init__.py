"""Readers for the input datasets and their column layouts."""

from immolytics.sources.schemas import (
    AREA_POSITIONS,
    HOUSE_RECORD_POSITIONS,
    HOUSE_REPORT_COLUMNS,
    WOHNUNG_COLUMNS,
)
from immolytics.sources.tables import (
    MissingColumnsError,
    column_at,
    dataset_path,
    read_dataset,
    read_geodata,
    read_houses,
    read_offer_export,
    read_wohnung,
    require_columns,
)

__all__ = [
    "AREA_POSITIONS",
    "HOUSE_RECORD_POSITIONS",
    "HOUSE_REPORT_COLUMNS",
    "WOHNUNG_COLUMNS",
    "MissingColumnsError",
    "column_at",
    "dataset_path",
    "read_dataset",
    "read_geodata",
    "read_houses",
    "read_offer_export",
    "read_wohnung",
    "require_columns",
]
