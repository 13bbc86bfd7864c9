"""Spans of regular expressions in whole texts, with positions, as Spark expressions.

A span is ``struct<start int, rank int, kind string, end int, value string>`` in
code points, ``end`` exclusive; ``rank`` orders kinds that start together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"

#: Array elements that are put together at a time; an array that grows is copied with every step.
STEP = 64
#: Code points of one block when parts of a text are cut out by position.
BLOCK = 4096


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an integer array, it and all before it combined."""
    last = lambda array: F.try_element_at(array, F.lit(-1))

    def next_block(done: Column, block: Column) -> Column:
        def step(found: Column, value: Column) -> Column:
            before = F.coalesce(last(found), last(last(done)))
            return F.concat(found, F.array(F.coalesce(combine(before, value), value)))

        return F.concat(done, F.array(F.aggregate(block, F.array().cast("array<int>"), step)))

    def through(array: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(array), F.lit(STEP)), lambda start: F.slice(array, start, STEP))
        return F.when(F.size(array) == 0, F.array().cast("array<int>")).otherwise(F.flatten(F.aggregate(blocks, F.array().cast("array<array<int>>"), next_block)))

    return bound(values, through)


def spans(text: Column, pattern: str, kind: str, rank: int, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``.

    The text between matches, split off by the same pattern, gives their positions.
    Patterns must not match the empty string. With ``context``, spans also hold ``before``: up to so many
    characters that precede the match, back to the start of the match before it. The time is
    in proportion to the text, however many matches it has."""

    def located(found: Column) -> Column:
        pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value")), lambda pair: pair["value"].isNotNull())

        def placed(both: Column) -> Column:
            def span(pair: Column, k: Column) -> Column:
                end = both["ends"][k]
                fields = [(end - F.length(pair["value"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value")]
                if context:
                    earlier = F.coalesce(F.get(both["pairs"], k - 1)["value"], F.lit(""))
                    fields.append(F.right(F.concat(earlier, pair["gap"]), F.lit(context)).alias("before"))
                return F.struct(*fields)

            return F.transform(both["pairs"], span)

        lengths = lambda rows: F.transform(rows, lambda pair: F.length(pair["gap"]) + F.length(pair["value"]))
        return bound(bound(pairs, lambda rows: F.struct(rows.alias("pairs"), running(lengths(rows), lambda x, y: x + y).alias("ends"))), placed)

    none = F.array().cast(SPAN if not context else SPAN.replace("value:string", "value:string,before:string"))
    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(located(found)))


def in_order(*parts: Column) -> Column:
    """All spans by start, then kind."""
    return F.sort_array(reduce(F.concat, parts)) if len(parts) > 1 else F.sort_array(parts[0])


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined; empty without any."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def apart_from(found: Column, others: Column) -> Column:
    """The spans, by start, that touch none of ``others``: those before end in time, those after start late enough."""
    far = F.lit(2**31 - 1)
    tagged = lambda array, other: F.transform(array, lambda s: F.struct(s["start"].alias("start"), F.lit(other).alias("other"), s.alias("span")))

    def kept(rows: Column) -> Column:
        ends = running(F.transform(rows, lambda r: F.when(r["other"], r["span"]["end"]).otherwise(0)), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(rows, lambda r: F.when(r["other"], r["start"]).otherwise(far))), F.least))
        near = F.struct(ends.alias("ends"), starts.alias("starts"))
        alone = lambda at: F.filter(rows, lambda r, k: ~r["other"] & (at["ends"][k] <= r["start"]) & (at["starts"][k] >= r["span"]["end"]))
        return F.transform(bound(near, alone), lambda r: r["span"])

    return F.when(F.size(others) == 0, found).when(F.size(found) == 0, found).otherwise(bound(F.sort_array(F.concat(tagged(found, False), tagged(others, True))), kept))


def redacted(text: Column, found: Column) -> Column:
    """The text with every span replaced by ``[kind]``; where spans overlap, the first one's kind stands for all."""
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(BLOCK)), lambda start: F.substring(text, start, F.lit(BLOCK)))

    def replaced(known: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
            return F.substring(F.array_join(F.slice(known["blocks"], first + 1, last - first + 1), ""), start % BLOCK + 1, end - start)

        def part(s: Column, k: Column) -> Column:
            at = F.coalesce(F.get(known["ends"], k - 1), F.lit(0))
            return F.when(s["start"] >= at, F.concat(between(at, s["start"]), F.lit("["), s["kind"], F.lit("]"))).otherwise(F.lit(""))

        return F.concat(F.array_join(F.transform(found, part), ""), between(F.element_at(known["ends"], -1), F.length(text)))

    ends = running(F.transform(found, lambda s: s["end"]), F.greatest)
    return F.when(F.size(found) == 0, text).otherwise(bound(F.struct(blocks.alias("blocks"), ends.alias("ends")), replaced))


def replace_text(documents: DataFrame, scan: Callable[[DataFrame], DataFrame], found: str) -> DataFrame:
    """``documents`` with the spans that ``scan`` puts into its column ``found`` replaced in the text.

    All other columns stay, whatever their names."""
    scanned = scan(documents.select("doc_id", "text", F.struct("*").alias("_row")))
    return scanned.select(*((redacted(F.col("text"), F.col(found)) if c == "text" else F.col("_row")[c]).alias(c) for c in documents.columns))
