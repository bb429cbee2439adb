"""Helpers for Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it.

    Without it, the optimizer may copy an expression into the body of a function that runs
    for each element of an array, and so compute it anew for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
