"""Spans of pattern matches in texts, as columns.

A span is (start, end, kind, match), counted in code points, the end exclusive.
Matches are the leftmost ones that don't overlap. What lies between them tells
where they are, so whole texts are searched without leaving the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:string,match:string>>"


def find_spans(text: Column, pattern: str, kind: str, signs: str = "") -> Column:
    """Spans of ``pattern``; an empty array without a match or for a null text.
    Where every match holds one of the characters ``signs``, texts without them are passed over quickly."""
    none = F.array().cast(SPANS)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), none.alias("out")).cast(f"struct<at:int,out:{SPANS}>")

    def add(state: Column, x: Column) -> Column:
        first = state["at"] + x["gap"]
        last = first + F.length(x["match"])
        span = F.struct(first.alias("start"), last.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("match"))
        return F.struct(last.alias("at"), F.array_append(state["out"], span).alias("out")).cast(f"struct<at:int,out:{SPANS}>")

    spans = F.aggregate(F.filter(found, lambda x: x["match"].isNotNull()), start, add, lambda state: state["out"])
    possible = reduce(or_, [text.contains(sign) for sign in signs]) & text.rlike(pattern) if signs else text.rlike(pattern)
    return F.when(possible, spans).otherwise(none)


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by kind in the order of ``kinds``."""
    ranked = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("place"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(ranked), lambda s: s["span"])


def written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart_from(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def replaced(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every span, in order of start, replaced by ``mark``; overlapping spans get one mark."""
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast("struct<at:int,out:string>")

    def cut(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        out = F.when(new, F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out")).cast("struct<at:int,out:string>")

    whole = F.aggregate(spans, first, cut, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
