"""Positions of pattern matches in a text column, with Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind: string, start: bigint, end: bigint, match: string>"
#: Matches whose positions are added up together.
BLOCK = 128


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(values: Column) -> Column:
    """Running sums of an array of numbers.

    An array that grows by one element is copied each time, so sums are formed in
    blocks, and each block is then raised by the total of those before it.
    """
    def summed(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<bigint>"), lambda sums, x: F.concat(
            sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + x)))

    def raised(blocks: Column) -> Column:
        totals = summed(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.flatten(F.zip_with(blocks, totals, lambda b, total: F.transform(
            b, lambda x: x + total - F.element_at(b, -1))))

    return bound(values, lambda all_: F.when(F.size(all_) <= BLOCK, summed(all_)).otherwise(bound(
        F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda at: summed(F.slice(all_, at, BLOCK))),
        raised)))


def matches(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column] | None = None,
            where: Column | None = None) -> Column:
    """Every leftmost, non-overlapping match of ``pattern`` that passes ``valid``.

    Returns an array of ``SPAN``; ``start`` and ``end`` count characters, the end
    is exclusive. Spark gives matches without their positions, so they are added
    up from the lengths of the matches and of the pieces between them. Texts
    outside ``where`` aren't searched; it must be true wherever a match exists.
    """
    def located(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = running_sums(F.zip_with(found, between, lambda match, gap: (
            F.length(match) + F.length(gap)).cast("bigint")))
        return F.zip_with(found, ends, lambda match, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))

    spans = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)
    if valid is not None:
        spans = F.filter(spans, lambda s: F.coalesce(valid(s["match"]), F.lit(False)))
    searched = text.isNotNull() if where is None else F.coalesce(where, F.lit(False))
    return F.when(searched & text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start and then in the order of ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
