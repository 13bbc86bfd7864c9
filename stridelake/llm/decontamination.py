"""Benchmark passages inside documents, small edits included.

A passage of length m with at most k edits keeps at least ``m + 1 - q - k*q`` of its
q-grams, and they lie within k diagonals of one another. So shared character
q-grams are counted in overlapping bands of diagonals, bands that reach that number
are kept, and a banded alignment decides. Items longer than a window are looked for
window by window, first in long windows, then in short ones for the excerpts that hold
no long one. With the default settings every excerpt of 69 characters or more is found,
and every whole item of 10 or more. Letter case does not count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = ("item_id", "item_start", "start", "end", "edits")
MATCH = "struct<item_id:long,item_start:int,start:int,end:int,edits:int>"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW, _HALF = np.uint64(0xFFFFFFFF), np.uint64(32)
#: Above the length of any window; tells places within a window apart.
_LONGEST = 1024
#: Characters of a document whose q-grams are looked up at once, which bounds the memory.
_PIECE = 20_000


class Passages(NamedTuple):
    """Benchmark texts one after the other, their windows and an index of their q-grams."""

    codes: np.ndarray
    item: list[int | None]  # of each window, as are the next five
    start: np.ndarray  # in its item
    begin: np.ndarray  # in ``codes``
    end: np.ndarray
    budget: np.ndarray
    needed: np.ndarray
    grams: np.ndarray  # sorted: half a hash, then the place in ``codes``
    seen: np.ndarray  # whether a hash with these top bits is in ``grams``
    shift: np.uint64  # leaves these top bits
    q: int


@cache
def folded() -> np.ndarray:
    """The caseless code point of each code point; always one for one, so places in a text stay."""
    table = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x20000):  # no letters with case lie above
        char = chr(code)
        same = char.casefold()
        table[code] = ord(same if len(same) == 1 else char.lower()[0])
    return table


def code_points(text: str) -> np.ndarray:
    """The text's code points without regard to letter case."""
    return folded()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """One hash per q-gram, from hashes of ever longer grams joined by doubling."""
    if len(codes) < q:
        return np.empty(0, dtype=np.uint64)
    power, width = codes.astype(np.uint64) * _MIX, 1
    out, done, bits = None, 0, q
    while True:
        if bits & 1:
            out = power if out is None else out[: len(codes) - done - width + 1] * _MIX + power[done : len(codes) - width + 1]
            done += width
        bits >>= 1
        if not bits:
            return out[: len(codes) - q + 1] * _MIX
        power = (power[:-width] ^ (power[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + power[width:]
        width *= 2


def cut_windows(items: list[tuple[int | None, int, int]], q: int, window: int, stride: int, edits: float, least: int) -> dict:
    """The fields of ``Passages`` that tell the windows of items given by id, place in ``codes`` and length.

    Windows shorter than ``least`` characters allow no edits: with some, they would occur by chance."""
    item, start, begin, end = [], [], [], []
    for item_id, at, length in items:
        last = max(0, length - window)
        starts = [*range(0, last, stride), last]
        item += [item_id] * len(starts)
        start += starts
        begin += [at + s for s in starts]
        end += [at + min(s + window, length) for s in starts]
    begins, ends = np.array(begin, dtype=np.int64), np.array(end, dtype=np.int64)
    sizes = ends - begins
    budget = np.where(sizes < least, 0, sizes * edits).astype(int)
    needed = np.maximum(1, sizes + 1 - q - budget * q)
    return {"item": item, "start": np.array(start, dtype=np.int64), "begin": begins, "end": ends, "budget": budget, "needed": needed}


def index_passages(items: list[tuple[int | None, str]], q: int, window: int, edits: float, least: int) -> Passages:
    """Cut the items into windows that overlap by half and index their q-grams.

    Items shorter than ``least`` characters must occur without edits. Those shorter
    than ``q`` are left out: they occur by chance."""
    if window >= _LONGEST:
        raise ValueError(f"windows must be shorter than {_LONGEST} characters")
    items = [(item_id, text) for item_id, text in items if len(text) >= q]
    codes = np.empty(sum(len(text) for _, text in items), dtype=np.uint32)
    grams = np.empty(len(codes), dtype=np.uint64)
    placed, at, held = [], 0, 0
    for item_id, text in items:
        points = codes[at : at + len(text)] = code_points(text)
        found = gram_hashes(points, q)
        grams[held : held + len(found)] = found & ~_LOW | np.arange(at, at + len(found), dtype=np.uint64)
        placed.append((item_id, at, len(text)))
        at, held = at + len(text), held + len(found)
    grams = grams[:held]
    grams.sort()
    bits = min(26, max(22, held.bit_length() + 4))
    shift = np.uint64(64 - bits)
    seen = np.zeros(1 << bits, dtype=bool)
    seen[(grams >> shift).astype(np.int32)] = True
    return Passages(codes, **cut_windows(placed, q, window, window // 2, edits, least), grams=grams, seen=seen, shift=shift, q=q)


def index_excerpts(index: Passages, window: int, stride: int, edits: float) -> Passages:
    """The same index with short windows, of the items longer than one."""
    first = np.flatnonzero(index.start == 0)
    last = np.append(first[1:], len(index.start)) - 1
    items = [(index.item[f], int(index.begin[f]), int(index.end[n] - index.begin[f])) for f, n in zip(first, last) if index.end[n] - index.begin[f] > window]
    return index._replace(**cut_windows(items, index.q, window, stride, edits, window))


def banded_alignment(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Least edits between the whole passage and any part of the region, with that part's bounds.

    None if they exceed ``budget``. Edits are insertions, deletions and replacements."""
    width = len(region) + 1
    cost, begin, steps = np.zeros(width, dtype=np.int64), np.arange(width), np.arange(width)
    for k, code in enumerate(passage, 1):
        # Cost and start of the aligned part travel as one number; the lower start wins ties.
        both = np.minimum((np.concatenate([[k], cost[:-1] + (region != code)]) << 32) + np.concatenate([[0], begin[:-1]]), ((cost + 1) << 32) + begin)
        both = np.minimum.accumulate(both - (steps << 32)) + (steps << 32)
        cost, begin = both >> 32, both & 0xFFFFFFFF
        if cost.min() > budget:
            return None
    end = int(np.argmin(cost))
    return (int(cost[end]), int(begin[end]), end) if cost[end] <= budget else None


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges from ``low`` to below ``high``, after the number of the range of each."""
    each = high - low
    return np.repeat(np.arange(len(low)), each), np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())


def likely_places(hits: np.ndarray, hashes: np.ndarray, index: Passages) -> Iterator[tuple[int, int]]:
    """(window, diagonal) wherever a text shares as many q-grams with a window as a passage must."""
    keys = hashes[hits] & ~_LOW
    hit, gram = spread(np.searchsorted(index.grams, keys), np.searchsorted(index.grams, keys | _LOW, side="right"))
    place = (index.grams[gram] & _LOW).astype(np.int64)
    entry, owner = spread(np.searchsorted(index.end, place + index.q), np.searchsorted(index.begin, place, side="right"))
    _, which, counts = np.unique(owner, return_inverse=True, return_counts=True)
    enough = counts[which] >= index.needed[owner]
    if not enough.any():
        return
    owner, entry = owner[enough], entry[enough]
    place = place[entry] - index.begin[owner]
    diagonal = hits[hit[entry]] - place + _LONGEST  # never negative
    span = 2 * index.budget[owner] + 1
    for shift in (0, 1):  # bands of twice the span that overlap by half hold any run of k diagonals whole
        band = owner << 32 | (diagonal + shift * span) // (2 * span)
        # A q-gram of the passage counts once per band, however often the text repeats it.
        distinct = np.unique(band * _LONGEST + place) // _LONGEST
        bands, counts = np.unique(distinct, return_counts=True)
        full = bands[counts >= index.needed[bands >> 32]]
        if len(full):
            held = np.isin(band, full)
            yield from zip(owner[held].tolist(), (diagonal[held] - _LONGEST).tolist())


def find_windows(codes: np.ndarray, hits: np.ndarray, hashes: np.ndarray, index: Passages, known: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """(window, start, end, edits) of the windows in one text, but for parts of passages already ``known``.

    Those are given by their bounds in ``index.codes`` and in the text."""
    regions: dict[int, set[int]] = {}
    for at in range(0, len(codes), _PIECE):  # pieces overlap by more than any passage
        low, high = np.searchsorted(hits, [at, at + _PIECE + 2 * _LONGEST])
        for window, there in likely_places(hits[low:high], hashes, index) if high > low else ():
            regions.setdefault(window, set()).add(there)
    for window, diagonals in regions.items():
        first, last, budget = int(index.begin[window]), int(index.end[window]), int(index.budget[window])
        passage = index.codes[first:last]
        around = [(start, end) for low, high, start, end in known if low <= first and last <= high]
        reached = -1
        for diagonal in sorted(diagonals):
            if diagonal <= reached or any(start - budget <= diagonal and diagonal + len(passage) <= end + budget for start, end in around):
                continue
            begin = max(0, diagonal - budget)
            stop = min(len(codes), diagonal + 3 * budget + 1 + len(passage))
            if (match := banded_alignment(passage, codes[begin:stop], budget)) is not None:
                edits, low, high = match
                yield window, begin + low, begin + high, edits
                reached = begin + high
            else:
                reached = diagonal + budget


def find_passages(codes: np.ndarray, hits: np.ndarray, hashes: np.ndarray, *indexes: Passages) -> Iterator[tuple[int | None, int, int, int, int]]:
    """(item, item start, start, end, edits) of the passages in one text.

    ``hits`` are the places of the text whose q-gram some passage may have. Windows of
    a later index are left out where they lie inside a match of an earlier one."""
    known: list[tuple[int, int, int, int]] = []
    for index in indexes:
        found = list(find_windows(codes, hits, hashes, index, known))
        known += [(int(index.begin[window]), int(index.end[window]), start, end) for window, start, end, _ in found]
        yield from ((index.item[window], int(index.start[window]), start, end, edits) for window, start, end, edits in found)


def passage_finders(benchmark: DataFrame, q: int = 10, window: int = 160, edits: float = 0.08, least: int = 60, stride: int = 10, max_characters: int = 4_000_000) -> list[Callable[[Column], Column]]:
    """Functions from a text column to the array of benchmark passages in the text (``MATCH``).

    Each searches for a share of the items that holds about ``max_characters``, since
    a share goes to every executor at once; all of them together find every item. Items
    without a text match nothing, and repeated items count once. Null texts hold no passages.
    Excerpts of ``least + stride - 1`` characters or more are found, with edits up to their share.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    shares = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // max_characters))
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(shares))
    return [passage_finder(items.where(share == k) if shares > 1 else items, q, window, edits, least, stride) for k in range(shares)]


def passage_finder(items: DataFrame, q: int, window: int, edits: float, least: int, stride: int) -> Callable[[Column], Column]:
    """One function that searches for all of ``items``."""
    rows = sorted({(r["item_id"], r["text"]) for r in items.collect()}, key=lambda r: (r[0] is None, r))
    shared = items.sparkSession.sparkContext.broadcast(rows)

    @F.pandas_udf(f"array<{MATCH}>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = index_passages(shared.value, q, window, edits, least)
        longest = int((index.end - index.begin).max(initial=0))
        excerpts = index_excerpts(index, least, stride, edits)
        fewest = int(min(index.needed.min(initial=_LONGEST), excerpts.needed.min(initial=_LONGEST)))

        def passages(text: str) -> list[dict]:
            if not index.item or len(text) < q:
                return []
            codes = code_points(text)
            hashes = gram_hashes(codes, q)
            hits = np.flatnonzero(index.seen[(hashes >> index.shift).astype(np.int32)])
            if len(hits) < fewest:
                return []
            # At least ``fewest`` hits must lie within the reach of the longest window.
            near = hits[fewest - 1 :] - hits[: len(hits) - fewest + 1] <= longest * (1 + edits)
            if not near.any():
                return []
            inside = np.convolve(near, np.ones(fewest, dtype=int)) > 0
            return [dict(zip(NAMES, match)) for match in find_passages(codes, hits[inside], hashes, index, excerpts)]

        for some in texts:
            yield pd.Series([passages(text or "") for text in some.tolist()])

    return find


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``doc_id, item_id, item_start, start, end, edits`` of every benchmark passage found in a document.

    Positions count code points; ``edits`` is at most the given share of the window's
    length. Repeated rows of documents give repeated matches; empty tables give none.
    """
    found = [documents.select("doc_id", F.inline(find("text"))) for find in passage_finders(benchmark, **settings)]
    return reduce(DataFrame.unionAll, found)


def drop_leaked(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    finders = passage_finders(benchmark, **settings)
    if len(finders) == 1:
        return documents.where(F.size(finders[0]("text")) == 0)
    # One search after the other: side by side in a task, their indexes would share its memory.
    text = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")]
    leaked = reduce(DataFrame.unionAll, [documents.where(F.size(find("text")) > 0).select(*text) for find in finders]).distinct()
    return documents.select(F.struct("*").alias("row"), *text).join(leaked, ["h1", "h2"], "left_anti").select("row.*")
