"""Collocated phrases of two and three words, counted in stripes.

A stripe belongs to a prefix of two words and holds how often each next word follows; the
end of a piece of text counts as a next word too, so the sum of a stripe is the count of its
prefix. Tasks fill stripes from the texts they read, and stripes of one prefix are merged
word by word after one shuffle. The merged stripes give everything at once: counts
of three words, of two, and of one by adding up the stripes that begin with it, and how much of
a phrase its most frequent extension takes.

Stripes of one first word are dealt over ``PARTS`` tasks, and one stripe is never larger than the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.sources.store import materialize

#: Words counted before a task hands on its stripes; three of their codes fit in 64 bits.
WORDS_AT_ONCE = 1_000_000
#: Bytes of a long text that are split into words together.
TEXT_AT_ONCE = 4_000_000
#: Next words that a merging task takes in together.
MERGED_AT_ONCE = 1_000_000
#: Tasks over which the stripes of one first word may spread.
PARTS = 32

#: Ends a piece of text; no word holds this character.
END = b"."
#: Lower case for A to Z, a space for a tab, and an end of piece for punctuation and line ends.
_LETTERS = bytes.maketrans(
    bytes(range(65, 91)) + b"\t.,;:!?\n\x0b\x0c\r",
    bytes(range(97, 123)) + b" " + END * 10,
)

#: ``prefix`` is "first word, language, second word" with tabs between, ``next`` the words after it with spaces
#: between, each followed by its count with a dot before it if that is above 1. Millions of rows of few bytes each are moved.
STRIPE = "prefix string, next string"
#: ``word`` is "first word, language".
COUNTED = "word string, second string, third string, a long, widest long"


def words_and_ends(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size, with an ``END`` after each piece."""
    text, at = text.translate(_LETTERS) + END, 0
    while at < len(text):
        to = at + TEXT_AT_ONCE
        if to < len(text):  # words stay whole
            to = max(text.rfind(b" ", at, to), text.rfind(END, at, to)) + 1 or min(k for k in (text.find(b" ", to), text.find(END, to)) if k >= 0) + 1
        yield text[at:to].replace(END, b" . ").split()
        at = to


def batch_of(columns: list[pa.Array], schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in schema.split(", ")])


def next_words(words: pa.Array, often: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The column ``next`` of stripes whose entries (words and counts) begin at ``offsets``."""
    counts, which = np.unique(often, return_inverse=True)
    several = often > 1
    place = np.append(0, np.cumsum(1 + several))
    tokens = np.empty(place[-1], dtype=np.int64)
    tokens[place[:-1]] = np.arange(len(often))
    tokens[place[:-1][several] + 1] = len(often) + which[several]
    both = pa.concat_arrays([words, pa.array([f".{c}" for c in counts.tolist()], pa.string())])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(place[offsets].astype(np.int32)), both.take(pa.array(tokens))), " ")


def stripes(lang: str, words: list[bytes]) -> pa.RecordBatch:
    """The stripes of all words but the last two, which only follow others here."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    codes, size = coded.indices.to_numpy().astype(np.uint64), np.uint64(len(coded.dictionary))
    one, two, three = codes[:-2], codes[1:-1], codes[2:]
    end = coded.dictionary.index(pa.scalar(END, pa.binary())).as_py()
    if end >= 0:
        one, two, three = (part[one != end] for part in (one, two, np.where(two == end, np.uint64(end), three)))
    keys, often = np.unique((one * size + two) * size + three, return_counts=True)
    prefix = keys // size
    starts = np.flatnonzero(np.diff(prefix, prepend=prefix[:1] + np.uint64(1)))
    known = coded.dictionary.cast(pa.string())
    word = lambda at: known.take(pa.array(at.astype(np.int64)))
    prefixes = pc.binary_join_element_wise(word(prefix[starts] // size), pa.scalar(lang), word(prefix[starts] % size), "\t")
    return batch_of([prefixes, next_words(word(keys % size), often, np.append(starts, len(keys)))], STRIPE)


def count_in_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of texts (``lang, text``), counted over many texts of a language together."""
    held: dict[str, list[bytes]] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            for words in words_and_ends(text.as_py()):
                at = 0
                while at < len(words):
                    mine = held.setdefault(lang, [])
                    more = words[at : at + WORDS_AT_ONCE - len(mine)]
                    mine += more
                    at += len(more)
                    if len(mine) >= WORDS_AT_ONCE:
                        yield stripes(lang, mine)
                        held[lang] = mine[-2:]
        if sum(map(len, held.values())) > 2 * WORDS_AT_ONCE:  # many languages
            for lang, mine in held.items():
                yield stripes(lang, [*mine, END, END])
            held = {}
    for lang, mine in held.items():
        yield stripes(lang, [*mine, END, END])


def merge_stripes(least: int):
    """Counts of words and of phrases found ``least`` times or more, from stripes sorted by prefix.

    Rows of two words also have the count of their ``widest`` extension by a word after them, if that is ``least`` or more.
    A first word has a row of its own in every task and batch that holds stripes of it, to be added up."""

    def merged(table: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.RecordBatch | None]:
        prefixes, lists = table["prefix"].combine_chunks(), pc.split_pattern(table["next"].combine_chunks(), " ")
        tokens, owner = lists.flatten(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        is_count = pc.and_(pc.starts_with(tokens, "."), pc.greater(pc.binary_length(tokens), 1)).to_numpy(zero_copy_only=False)
        place = np.flatnonzero(~is_count)
        often = np.ones(len(tokens), np.int64)
        often[np.flatnonzero(is_count) - 1] = pc.utf8_slice_codeunits(tokens.filter(pa.array(is_count)), 1).cast(pa.int64()).to_numpy()

        new = np.append(True, pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(zero_copy_only=False))
        row = np.flatnonzero(new)
        coded = tokens.take(pa.array(place)).dictionary_encode()
        known, size = coded.dictionary, len(coded.dictionary)
        keys = (np.cumsum(new) - 1)[owner[place]] * size + coded.indices.to_numpy()
        order = np.argsort(keys, kind="stable")
        keys, often = keys[order], often[place][order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, often = keys[starts], np.add.reduceat(often, starts)
        prefix, third = keys // size, keys % size

        rest = None
        if not last:  # more stripes of the last prefix may follow
            cut = int(np.searchsorted(prefix, len(row) - 1))
            tail = next_words(known.take(pa.array(third[cut:])), often[cut:], np.array([0, len(keys) - cut]))
            rest = batch_of([prefixes.slice(int(row[-1]), 1), tail], STRIPE)
            prefix, third, often, row = prefix[:cut], third[:cut], often[:cut], row[:-1]
        if not len(row):
            return batch_of([pa.array([], t) for t in (*[pa.string()] * 3, pa.int64(), pa.int64())], COUNTED), rest

        halves = pc.split_pattern(prefixes.take(pa.array(row)), "\t", max_splits=1, reverse=True).flatten()
        word, second = halves[::2], halves[1::2]
        bounds = np.flatnonzero(np.diff(prefix, prepend=-1))
        total = np.add.reduceat(often, bounds)
        ends = third == known.index(pa.scalar(END.decode())).as_py()
        widest = np.maximum.reduceat(np.where(ends, 0, often), bounds)
        widest[widest < least] = 0
        three = np.flatnonzero((often >= least) & ~ends)
        two = np.flatnonzero((total >= least) & pc.not_equal(second, END.decode()).to_numpy(zero_copy_only=False))
        one = np.flatnonzero(np.append(True, pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)))
        at = pa.array(np.concatenate([prefix[three], two, one]))
        nothing = lambda n: pa.nulls(n, pa.string())
        return batch_of([
            word.take(at),
            pa.concat_arrays([second.take(at.slice(0, len(three) + len(two))), nothing(len(one))]),
            pa.concat_arrays([known.take(pa.array(third[three])), nothing(len(two) + len(one))]),
            pa.array(np.concatenate([often[three], total[two], np.add.reduceat(total, one)])),
            pa.array(np.concatenate([np.zeros(len(three), np.int64), widest[two], np.zeros(len(one), np.int64)])),
        ], COUNTED), rest

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("prefix", pa.string()), ("next", pa.string())])
        held, entries = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                entries += pc.sum(pc.count_substring(batch["next"], " ")).as_py() + batch.num_rows
            if entries > MERGED_AT_ONCE:
                out, rest = merged(pa.Table.from_batches([b.cast(schema) for b in held]), last=False)
                yield out
                held, entries = [rest], 0
        if held:
            yield merged(pa.Table.from_batches([b.cast(schema) for b in held]), last=True)[0]

    return merge


def score(a: Column, l: Column, r: Column) -> Column:
    """A million times a²/(l·r), rounded down, without overflow."""
    exact = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", exact(a) * exact(a) * F.lit(1_000_000).cast("decimal(7,0)"), exact(l) * exact(r))


def collocations(documents: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how much they stick together.

    Letters A to Z count as lower case. Phrases don't cross punctuation or line ends. ``a`` is how often a
    phrase occurs (at least ``least`` times), ``l`` and ``r`` how often its two parts do, cut where ``score``, a million times a²/(l·r), is
    lowest. A phrase is left out if a longer one around it occurs in ``covered`` percent of its places or more. ``n``
    is the number of words of the language. A null language counts as ``und``, a null text as empty; repeated rows count
    each time. An empty table gives no rows.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    word, part = F.substring_index("prefix", "\t", 1), F.pmod(F.xxhash64(F.substring_index("prefix", "\t", -1)), F.lit(PARTS))
    dealt = texts.mapInArrow(count_in_stripes, STRIPE).repartition(word, part).sortWithinPartitions("prefix")
    first = F.substring_index("word", "\t", 1)
    counts = materialize(dealt.mapInArrow(merge_stripes(least), COUNTED).select(F.expr("substring(word, instr(word, '\t') + 1)").alias("lang"), first.alias("first"), "second", "third", "a", "widest"))

    words = counts.where("second is null").groupBy("lang", "first").agg(F.sum("a").alias("a"))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.where(F.col("a") >= least)
    two, three = counts.where("second is not null and third is null"), counts.where("third is not null")

    def count_of(source: DataFrame, name: str, **columns: str) -> DataFrame:
        return source.select("lang", *(F.col(c).alias(to) for to, c in columns.items()), F.col("a").alias(name))

    longer = three.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(F.max("a").alias("before"))
    alone = two.join(longer, ["lang", "first", "second"], "left").where(100 * F.greatest("widest", F.coalesce("before", F.lit(0))) < covered * F.col("a"))
    pairs = (
        alone.join(count_of(words, "l", first="first"), ["lang", "first"])
        .join(count_of(words, "r", second="first"), ["lang", "second"])
        .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", score(F.col("a"), F.col("l"), F.col("r")).alias("score"))
    )
    cut = lambda l, r: F.struct(score(F.col("a"), F.col(l), F.col(r)).alias("score"), F.col(l).alias("l"), F.col(r).alias("r"))
    triples = (
        three.join(count_of(two, "l2", first="first", second="second"), ["lang", "first", "second"])
        .join(count_of(two, "r1", second="first", third="second"), ["lang", "second", "third"])
        .join(count_of(words, "l1", first="first"), ["lang", "first"])
        .join(count_of(words, "r2", third="first"), ["lang", "third"])
        .withColumns({"one": cut("l1", "r1"), "two": cut("l2", "r2")})
        .withColumn("cut", F.when(F.col("two.score") < F.col("one.score"), F.col("two")).otherwise(F.col("one")))
        .select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = pairs.unionByName(triples).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
