"""immolytics: Spark jobs over German housing listings.

The library loads a postal-code lookup, house-sale ads and apartment rental
offers, cleans them into one listing shape, and reports per-state price and
rent extremes, postal-code groupings, description word statistics, listing
history and ingestion of raw CSV offer exports.  Every job is a lazy
DataFrame built from native Spark expressions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
