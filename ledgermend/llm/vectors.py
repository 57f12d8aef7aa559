"""Vectors as whole numbers, so that sums and products of components are exact in any order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
LARGEST = float(1 << 18)  # of a component: beyond it, sums of squares could leave 64 bits


def measurable(vector: Column) -> Column:
    """Whether a vector is not null and holds only numbers up to ``LARGEST`` in size."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) > LARGEST))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def scaled(vector: Column) -> Column:
    """Each component times ``SCALE``, rounded down."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * SCALE).cast("long"))
