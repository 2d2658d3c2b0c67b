"""Column layouts of the three input datasets.

The report binds columns by name; the record extractors bind by position
(0-based) into fixed shapes.  Both views are kept here so that the schema
check and the readers agree.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 49 columns of the apartment offer export, in file order, with their
# Spark SQL types.
WOHNUNG_COLUMNS: list[tuple[str, str]] = [
    ("regio1", "string"),
    ("serviceCharge", "double"),
    ("heatingType", "string"),
    ("telekomTvOffer", "string"),
    ("telekomHybridUploadSpeed", "string"),
    ("newlyConst", "boolean"),
    ("balcony", "boolean"),
    ("pictureCount", "int"),
    ("pricetrend", "double"),
    ("telekomUploadSpeed", "string"),
    ("totalRent", "double"),
    ("yearConstructed", "string"),
    ("scoutId", "bigint"),
    ("noParkSpaces", "string"),
    ("firingTypes", "string"),
    ("hasKitchen", "boolean"),
    ("geo_bln", "string"),
    ("cellar", "boolean"),
    ("yearConstructedRange", "string"),
    ("baseRent", "double"),
    ("houseNumber", "string"),
    ("livingSpace", "double"),
    ("geo_krs", "string"),
    ("condition", "string"),
    ("interiorQual", "string"),
    ("petsAllowed", "string"),
    ("street", "string"),
    ("streetPlain", "string"),
    ("lift", "boolean"),
    ("baseRentRange", "int"),
    ("typeOfFlat", "string"),
    ("geo_plz", "int"),
    ("noRooms", "double"),
    ("thermalChar", "string"),
    ("floor", "string"),
    ("numberOfFloors", "string"),
    ("noRoomsRange", "int"),
    ("garden", "boolean"),
    ("livingSpaceRange", "int"),
    ("regio2", "string"),
    ("regio3", "string"),
    ("description", "string"),
    ("facilities", "string"),
    ("heatingCosts", "string"),
    ("energyEfficiencyClass", "string"),
    ("lastRefurbish", "string"),
    ("electricityBasePrice", "string"),
    ("electricityKwhPrice", "string"),
    ("date", "string"),
]

WOHNUNG_NAMES: list[str] = [name for name, _ in WOHNUNG_COLUMNS]

# The twelve offer columns the jobs bind to: name -> (position, type).
WOHNUNG_BOUND: dict[str, tuple[int, str]] = {
    name: (WOHNUNG_NAMES.index(name), kind)
    for name, kind in WOHNUNG_COLUMNS
    if name
    in {
        "regio1", "serviceCharge", "pricetrend", "totalRent", "scoutId", "baseRent",
        "geo_plz", "noRooms", "garden", "regio2", "regio3", "description",
    }
}

# Lookup columns read by position: name -> (position, type).
AREA_POSITIONS: dict[str, tuple[int, str]] = {
    "postalCode": (1, "bigint"),
    "state": (4, "string"),
}

# House columns read by position into a fixed record, in record order:
# record field -> (source position, source type).
HOUSE_RECORD_POSITIONS: dict[str, tuple[int, str]] = {
    "Zimmer": (4, "string"),
    "Warmmiete": (38, "double"),
    "plz": (6, "bigint"),
    "Preis": (12, "double"),
    "ExactPreis": (17, "double"),
    "Terrasse": (26, "string"),
    "Garten": (18, "string"),
    "Haustiere": (37, "string"),
}

# Source name of each house column the report keeps, in output order, with
# the output name (three are renamed) and the type.
HOUSE_REPORT_COLUMNS: list[tuple[str, str, str]] = [
    ("Haustyp", "Haustyp", "string"),
    ("Zimmer", "Zimmer", "string"),
    ("Wohnflaeche_m2", "Wohnflaeche", "double"),
    ("plz", "plz", "bigint"),
    ("Baujahr", "Baujahr", "bigint"),
    ("Preis", "Preis", "double"),
    ("Provision", "Provision", "string"),
    ("ExactPreis", "ExactPreis", "double"),
    ("Terrasse", "Terrasse", "string"),
    ("Garten_mitnutzung", "Garten", "string"),
    ("Aktuell_vermietet", "Aktuell_vermietet", "string"),
    ("Haustiere_erlaubt", "Haustiere_erlaubt", "string"),
    ("Warmmiete_eur", "Warmmiete", "double"),
]

# Positions of the house columns that are also read by name in the report.
HOUSE_POSITIONS_BY_NAME: dict[str, int] = {
    "Zimmer": 4,
    "plz": 6,
    "Preis": 12,
    "ExactPreis": 17,
    "Garten_mitnutzung": 18,
    "Terrasse": 26,
    "Haustiere_erlaubt": 37,
    "Warmmiete_eur": 38,
}


_SPARK_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
}


def wohnung_struct() -> T.StructType:
    """The offer schema as a ``StructType``."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[k]) for n, k in WOHNUNG_COLUMNS])
