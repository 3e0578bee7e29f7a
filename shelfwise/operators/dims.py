"""Joining dimensions to facts: broadcast only behind an exact size check.

A dimension (the SKU or store table, projected to its key and the attributes a
query needs) is broadcast to every task when its measured size is within the
bound; the fact is then joined where it lies, without a shuffle. The size is
measured, not estimated: one aggregate over the projected dimension counts its
rows and the bytes of its text values, and fixed-width values are counted at
their width. Above the bound the join is left to the planner: a sort-merge join,
in which adaptive execution splits the partition of a hot key such as a
best-selling SKU.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest projected dimension that may be broadcast, in bytes of data (hash
# tables built from it take a small multiple of this on each executor).
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
# Per-row overhead assumed on top of the values (row header, hash table entry).
ROW_OVERHEAD_BYTES = 32


# Width in bytes of fixed-width values.
FIXED_WIDTHS = ((T.BooleanType, 1), (T.ByteType, 1), (T.ShortType, 2), (T.IntegerType, 4), (T.DateType, 4),
                (T.FloatType, 4), (T.LongType, 8), (T.DoubleType, 8), (T.TimestampType, 8),
                (T.TimestampNTZType, 8), (T.DecimalType, 16))


def _value_bytes(field: T.StructField) -> Column:
    """Aggregate giving the bytes of one column's values: text measured, the rest by width."""
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.sum(F.octet_length(F.col(field.name))), F.lit(0))
    width = next((w for kind, w in FIXED_WIDTHS if isinstance(field.dataType, kind)), 16)
    return F.count(F.lit(1)) * F.lit(width)


def measured_bytes(dim: DataFrame) -> int:
    """Bytes of the frame's values plus a per-row overhead, measured in one aggregate."""
    row = dim.agg(F.count(F.lit(1)).alias("rows"),
                  *[_value_bytes(f).alias(f"b{i}") for i, f in enumerate(dim.schema.fields)]).first()
    return int(row["rows"]) * ROW_OVERHEAD_BYTES + sum(int(v or 0) for v in list(row)[1:])


def bounded_dimension(dim: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``dim`` marked for broadcast when its measured size is at most ``max_bytes``
    (default :data:`MAX_BROADCAST_BYTES`)."""
    bound = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    return F.broadcast(dim) if measured_bytes(dim) <= bound else dim


def attach(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str], how: str = "left",
           max_bytes: int | None = None) -> DataFrame:
    """Join the ``cols`` of ``dim`` to ``fact`` by ``key`` (exact match), broadcasting the
    projected dimension only when its measured size is within the bound."""
    return fact.join(bounded_dimension(dim.select(key, *cols), max_bytes), key, how)
