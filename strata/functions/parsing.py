"""Parsers for numbers, percentages, months and timestamps held as text.

All parsers are total: a value that does not read becomes NULL instead of
failing the job, whatever the ANSI setting of the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing timestamps: a date, optionally followed by a time after a blank or
# 'T', optionally with up to six fraction digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"


# Numbers as people and exports write them, without the type letters of '12d'.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def number(col: Column) -> Column:
    """Text read as a DOUBLE; surrounding blanks are ignored."""
    return F.when(col.rlike(NUMBER_TEXT), col.try_cast("double"))


def drop_last_char(col: Column) -> Column:
    return col.substr(F.lit(1), F.length(col) - 1)


def _remove(col: Column, *needles: str) -> Column:
    for needle in needles:
        col = F.replace(col, F.lit(needle), F.lit(""))
    return col


def percent_points(col: Column) -> Column:
    """Interest-rate text such as ' 16.59%' read as 16.59: the last character
    is dropped, every 'f' and 'n/a' removed, the rest read as a number."""
    return number(_remove(drop_last_char(col), "f", "n/a"))


def utilisation_points(col: Column) -> Column:
    """Utilisation text such as '30.1%' read as 30.1: the last character is
    dropped and the rest read as a number."""
    return number(drop_last_char(col))


def scrub_number(col: Column) -> Column:
    """Amount text with every '%', then 'f', then 'n/a' removed, read as a
    number ('12.5%' → 12.5, 'f' → NULL)."""
    return number(_remove(col, "%", "f", "n/a"))


def truncate_whole(col: Column) -> Column:
    """A number truncated toward zero to a whole BIGINT (7.9 → 7, -7.9 → -7)."""
    return col.try_cast("double").try_cast("bigint")


def month_start(col: Column) -> Column:
    """'Aug-2017' (English month abbreviation, four-digit year) read as
    2017-08-01; anything else gives NULL."""
    return F.try_to_date(col, "MMM-yyyy")


def bigint_text(col: Column) -> Column:
    """Quoted id text read as BIGINT after trimming blanks."""
    return F.trim(col).try_cast("bigint")


def double_text(col: Column) -> Column:
    """Quoted number read as DOUBLE after trimming blanks."""
    return number(F.trim(col))


def timestamp_text(col: Column) -> Column:
    """Zone-less timestamp taken as written from 'yyyy-MM-dd' (midnight),
    'yyyy-MM-dd HH:mm:ss', or the same with 'T' and fraction digits.
    Impossible dates and other forms give NULL."""
    text = F.trim(col)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
