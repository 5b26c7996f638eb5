"""Spans of pattern matches in texts, built from Spark SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def placed(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a pattern in order: ``start``, ``end`` (code points, exclusive) and ``value``.

    The pattern must not match an empty string.  Positions are running sums of
    lengths.  A list that grows by one match at a time is copied each time, so
    matches are placed in blocks of about the square root of their number.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The texts between matches and the matches take turns; the last gap has no match after it.
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    pairs = F.transform(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.length(p["value"]).alias("size"), p["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def blocks(pairs: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        return F.when(F.size(pairs) == 0, F.array().cast("array<array<struct<gap:int,size:int,value:string>>>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.size(pairs), F.greatest(step, F.lit(1))), lambda at: F.slice(pairs, at, step)))

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + pair["size"]
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(match)).alias("found"))

    def place_block(done: Column, block: Column) -> Column:
        placed_block = F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("found")), place)
        return _let(placed_block, lambda b: F.struct(b["at"].alias("at"), F.concat(done["found"], F.array(b["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,value:string>>>").alias("found"))
    return F.flatten(F.aggregate(_let(pairs, blocks), start, place_block)["found"])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside other functions of arrays."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column] | None = None,
            hint: Column | None = None) -> Column:
    """The ``placed`` matches of a pattern as spans of one kind.

    ``valid`` tests the matched text; matches that fail are dropped.  ``hint``
    is a cheap condition that every text with a match meets; it defaults to a
    search for the pattern.  A null text has no spans.
    """
    found = placed(text, pattern)
    if valid is not None:
        found = F.filter(found, lambda match: valid(match["value"]))
    found = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                                                  m["value"].alias("value")))
    return F.when(F.coalesce(text.rlike(pattern) if hint is None else hint, F.lit(False)), found).otherwise(no_spans())


def in_order(spans: Column, kinds: tuple[str, ...], by_kind: bool = False) -> Column:
    """Spans by start, then by the place of their kind in ``kinds``; with ``by_kind`` the other way round."""
    def key(s: Column) -> Column:
        parts = [s["start"].alias("start"), F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("place")]
        return F.struct(*(reversed(parts) if by_kind else parts), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, key)), lambda k: k["span"])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with ``label(span)`` in place of each span; of overlapping spans the first counts."""
    def step(done: Column, span: Column) -> Column:
        plain = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(
            span["end"].alias("at"), F.concat(done["out"], plain, label(span)).alias("out")))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("last"),
                                                                s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
