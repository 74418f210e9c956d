"""Labelled tiers and bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_by_threshold(col: str | Column, cuts: Sequence, labels: Sequence[str]) -> Column:
    """Left-closed tiers: below cuts[0] -> labels[0], ..., else labels[-1].

    A NULL value falls through every test and gets the last label.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cuts")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for cut, label in zip(cuts, labels[:-1]):
        test = c < F.lit(cut)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(labels[-1])) if expr is not None else F.lit(labels[-1])


def bin_intervals(col: str | Column, edges: Sequence, labels: Sequence[str]) -> Column:
    """Right-closed bins (edges[i], edges[i+1]] -> labels[i]; anything else is NULL."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        test = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


SPEND_TIERS = ("Low", "Medium", "High")
DEFAULT_CUTS = (20, 40)

# Age bands used by the purchases-by-age report: right-closed intervals between these edges.
AGE_EDGES = (17, 25, 35, 45, 55, 70)
AGE_LABELS = ("18-25", "26-35", "36-45", "46-55", "56-70")


def spend_tier(col: str | Column, cuts: Sequence = DEFAULT_CUTS) -> Column:
    return label_by_threshold(col, cuts, SPEND_TIERS)
