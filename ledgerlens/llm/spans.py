"""Places of pattern matches in texts, by SQL functions alone.

A span is a struct (first, last, value): the code points from first up to,
not including, last. Spark returns matches without their places, so these are
summed from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<first: int, last: int, value: string, before: string>>"
ITEMS = "array<struct<match: string, value: string, gap: string>>"
WHITE = r"\x20\x09-\x0D"


def spans(text: Column, pattern: str, group: int = 0, where: Column | None = None, context: int = 0) -> Column:
    """All leftmost non-overlapping matches; value is the group's text, before the ``context`` characters ahead.

    Texts for which ``where`` doesn't hold aren't searched. Patterns must not
    repeat a group without a bound: Java's matcher recurses once per repeat.
    """
    whole, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.split(text, pattern, -1)

    def add(state: Column, item: Column) -> Column:
        first = state["at"] + F.length(item["gap"])
        last = first + F.length(item["match"])
        before = F.right(item["gap"], F.lit(context)) if context else F.lit("")
        span = F.struct(first.alias("first"), last.alias("last"), item["value"].alias("value"), before.alias("before"))
        after = F.struct(last.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))
        return F.when(item["match"].isNull(), state).otherwise(after)

    items = F.arrays_zip(whole, values, gaps)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))
    every = F.aggregate(items.cast(ITEMS), start, add, lambda state: state["out"])
    has = text.rlike(pattern)
    return F.when(has if where is None else where & has, every).otherwise(F.array().cast(SPAN))


def listed(found: list[tuple[str, Column]], by_place: bool) -> Column:
    """Spans of several kinds as ``kind:first:last``, joined by commas, in order of kind or of place."""
    def named(i: int, kind: str):
        return lambda s: F.struct(s["first"].alias("first"), F.lit(i).alias("kind"), F.concat_ws(":", F.lit(kind), s["first"], s["last"]).alias("name"))

    marked = [F.transform(c, named(i, kind)) for i, (kind, c) in enumerate(found)]
    every = F.concat(*marked)
    return F.array_join(F.transform(F.array_sort(every) if by_place else every, lambda s: s["name"]), ",")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
