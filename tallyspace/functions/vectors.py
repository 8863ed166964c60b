"""Vector expressions over ``array<double>`` columns.

Squared distances add the squared coordinate differences in coordinate order,
starting from 0.0.  The NumPy kernels in :mod:`tallyspace.operators.tiles` and the
driver-side selection steps use the same order, so a distance computed in the JVM
and one computed in a Python worker agree to the last bit and ties resolve the
same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sqdist(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance of two equally long arrays."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda s, t: s + t)


def distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance of two equally long arrays."""
    return F.sqrt(sqdist(a, b))


def normalized(v: Column | str) -> Column:
    """Coordinates with -0.0 turned into 0.0, so equal points compare equal."""
    return F.transform(_col(v), lambda x: x + F.lit(0.0))


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
