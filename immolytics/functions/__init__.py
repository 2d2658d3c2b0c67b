"""Column expressions: flag parsing, NULL defaults, amounts and tokens.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from immolytics.functions.amounts import cleansed_rent, largest_amount
from immolytics.functions.defaults import or_empty, or_zero, or_zero_long
from immolytics.functions.flags import lenient_true, strict_true
from immolytics.functions.scrapes import scrape_month
from immolytics.functions.tokens import (
    has_token,
    split_all,
    split_dropping_trailing,
    word_map,
)

__all__ = [
    "cleansed_rent",
    "has_token",
    "largest_amount",
    "lenient_true",
    "or_empty",
    "or_zero",
    "or_zero_long",
    "scrape_month",
    "split_all",
    "split_dropping_trailing",
    "strict_true",
    "word_map",
]
