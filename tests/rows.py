"""Small tables built from a few of their columns."""

from __future__ import annotations

from shelfwise.sources.tables import SCHEMAS


def table(spark, name, columns, rows):
    """Rows of a table given by some of its columns; the others are null."""
    full = [tuple(dict(zip(columns, r, strict=True)).get(f) for f in SCHEMAS[name].names) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])
