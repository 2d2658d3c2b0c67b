"""Reusable DataFrame operators: lookups, group statistics, extremes,
latest-row selection, ordered collection and word statistics."""
