"""Labelling expressions: value maps, patterns, numeric bands and top codes.

Every function returns a native Column expression (a CASE WHEN chain), so the
rules run inside whole-stage code generation. The first matching branch wins
and a NULL input never matches a branch, so it takes the default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(col: Column, mapping: dict, default=None, keep_unmatched: bool = False) -> Column:
    """Case-sensitive value map. Unmatched values (and NULL) become
    ``default``, or stay as they are when ``keep_unmatched``."""
    expr = None
    for value, label in mapping.items():
        cond = col == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = col if keep_unmatched else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def pattern_label(col: Column, pattern: str, hit: str, miss: str) -> Column:
    """``hit`` when ``col LIKE pattern`` (case-sensitive), else ``miss``."""
    return F.when(col.like(pattern), F.lit(hit)).otherwise(F.lit(miss))


@dataclass(frozen=True)
class Band:
    """A labelled numeric range; ``None`` leaves that end open."""

    label: str
    low: float | None = None
    high: float | None = None
    low_inclusive: bool = True
    high_inclusive: bool = True

    def condition(self, col: Column) -> Column:
        cond = F.lit(True)
        if self.low is not None:
            cond = cond & ((col >= self.low) if self.low_inclusive else (col > self.low))
        if self.high is not None:
            cond = cond & ((col <= self.high) if self.high_inclusive else (col < self.high))
        return cond


def band(col: Column, bands: list[Band], default: str) -> Column:
    """Label of the first band containing ``col``, else ``default``."""
    expr = None
    for b in bands:
        cond = b.condition(col)
        expr = F.when(cond, F.lit(b.label)) if expr is None else expr.when(cond, F.lit(b.label))
    return expr.otherwise(F.lit(default))


def top_code(col: Column, cap: float) -> Column:
    """The value as text up to ``cap``, else ``'>cap'``. A DOUBLE prints in
    its shortest form with at least one fraction digit (1 → '1.0')."""
    return F.when(col <= cap, col.cast("string")).otherwise(F.lit(f">{cap:g}"))


def equality_flag(a: Column, b: Column) -> Column:
    """True when equal; False otherwise, also when either side is NULL."""
    return F.coalesce(a == b, F.lit(False))
