"""Surrogate keys and name helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(name: str, *identity: Column) -> Column:
    """A STRING key for ``name`` derived from a row's identity columns.

    The key is a hash of the key name and the identity, so it is the same
    on every recomputation and on every executor, distinct per key name, and
    needs no coordination between tasks. The identity must tell rows apart,
    also identical ones (for files: path and row index).
    """
    parts = [F.lit(name)] + [c.cast("string") for c in identity]
    return F.sha2(F.concat_ws("\u001f", *parts), 256).substr(1, 32)


def random_key() -> Column:
    """A random UUID per row; use only when keys are stored before reuse."""
    return F.uuid()


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one blank; NULL if either is NULL."""
    return F.concat(first, F.lit(" "), last)
