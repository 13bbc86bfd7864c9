"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Equal texts are joined first and go on as one. A forest then proposes groups: in each
tree a text is a sequence of MinHash values, and texts whose sequences start alike are
neighbours in the sorted tree. How much of the sequence must be alike is learned from the
corpus: the matched prefix starts at its full length and is shortened until the similar
texts of a probe would be found with the target recall. Its shortest length reaches that
recall even if all pairs are right at the threshold. Neighbours stay together if enough of
their whole signatures agrees. Texts of a group are verified exactly, every pair of them once. Large
groups are cut into blocks, and each pair of blocks is a task of its own, which
returns counts and a spanning set of links, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.components import components, with_total
from stridelake.sources.store import materialize

#: Members of one block; a task compares two blocks at a time.
BLOCK = 400
#: Values of a tree's sequence beyond the shortest prefix that may be matched.
DEEPER = 2


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def ngrams(text: str, width: int, hashes: WordHashes) -> np.ndarray:
    """Distinct hashes of the text's runs of ``width`` words; a shorter text is one run."""
    words = text.split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    span = min(width, len(words))
    total = np.zeros(len(words) - span + 1, dtype=np.uint64)
    for k in range(span):
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(codes) - span + 1 + k]
    return np.unique(total * np.uint64(0xBF58476D1CE4E5B9))


def prefix_length(threshold: float, trees: int, recall: float) -> int:
    """The longest prefix with which pairs at the threshold share one in some tree often enough."""
    length = 32
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def least_agreement(threshold: float, places: int, missed: float) -> int:
    """The most places of a signature that pairs at the threshold agree in but for a share ``missed``."""
    need, below = 0, 0.0
    while (below := below + comb(places, need) * threshold**need * (1 - threshold) ** (places - need)) <= missed:
        need += 1
    return need


def filters(threshold: float, trees: int, recall: float) -> tuple[int, int]:
    """Shortest prefix and least agreement with which pairs at the threshold pass both often enough."""
    prefix = prefix_length(threshold, trees, (1 + recall) / 2)
    return prefix, least_agreement(threshold, trees * (prefix + DEEPER), 1 - recall - (1 - threshold**prefix) ** trees)


def signer(width: int, hashes_in_all: int) -> Callable[[str, WordHashes], tuple[bytes, bytes]]:
    """A function giving a text's MinHash values, two bytes of each: all first bytes, and all second ones."""
    factors = np.random.default_rng(1).integers(0, 2**63, hashes_in_all, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(text: str, hashes: WordHashes) -> tuple[bytes, bytes]:
        grams = ngrams(text, width, hashes)
        if not len(grams):
            return b"", b""
        least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
        for at in range(0, len(grams), 2048):
            np.minimum(least, (factors[:, None] * grams[None, at : at + 2048]).min(axis=1), out=least)
        least = least * np.uint64(0x94D049BB133111EB)
        least ^= least >> np.uint64(32)
        return least.astype(np.uint8).tobytes(), (least >> np.uint64(8)).astype(np.uint8).tobytes()

    return sign


def branches(trees: int, depth: int, prefix: int) -> Column:
    """For each tree, the branch that a text is on after ``prefix`` of its ``depth`` values; texts without words are on none."""
    start = lambda tree: tree * depth + 1
    branch = lambda tree: F.xxhash64(tree, F.substring("signature", start(tree), F.lit(prefix)), F.substring("second", start(tree), F.lit(prefix)))
    return F.when(F.length("signature") > 0, F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), branch))


def least_similar(texts: DataFrame, threshold: float, probes: int) -> list[float]:
    """For ``probes`` texts, the estimated similarity of the least similar text among all that reach the threshold.

    The probe is the texts with the least hashes. Every text is compared with it by signature;
    texts of the probe without a similar one are left out."""
    chosen = texts.where(F.length("signature") > 0).select(F.xxhash64("h1", "h2").alias("draw"), "text_id", "signature").orderBy("draw", "text_id").limit(probes).collect()
    if not chosen:
        return []
    own, signs = np.array([r["text_id"] for r in chosen]), np.stack([np.frombuffer(r["signature"], dtype=np.uint8) for r in chosen])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full(len(own), 2.0)
        for batch in batches:
            for text_id, signature in zip(batch.column("text_id").to_pylist(), batch.column("signature").to_pylist()):
                if signature:
                    alike = np.count_nonzero(signs == np.frombuffer(signature, dtype=np.uint8), axis=1) / signs.shape[1]
                    alike[(alike < threshold) | (own == text_id)] = 2.0
                    np.minimum(least, alike, out=least)
        found = np.flatnonzero(least <= 1)
        yield pa.RecordBatch.from_arrays([pa.array(found, type=pa.int64()), pa.array(least[found])], names=["probe", "similarity"])

    compared = texts.select("text_id", "signature").mapInArrow(compare, "probe long, similarity double")
    return [r["similarity"] for r in compared.groupBy("probe").agg(F.min("similarity").alias("similarity")).collect()]


def matched_prefix(similarities: list[float], threshold: float, trees: int, shortest: int, recall: float) -> int:
    """The longest prefix that finds pairs of these similarities, and one at the threshold besides, with the recall."""
    seen = np.array([*similarities, threshold])
    length = shortest + DEEPER
    while length > shortest and np.mean((1 - seen**length) ** trees) > (1 - recall) / 2:
        length -= 1
    return length


def in_cells(rows: DataFrame, key: str, count: Column, row: str) -> DataFrame:
    """``rows`` dealt over cells in which every pair of rows with the same key meets once.

    Adds ``cell``, ``side`` (0 or 1: the block) and ``cross`` (whether only pairs of
    both sides count)."""
    blocks = F.ceil(count / BLOCK).cast("int")
    dealt = rows.withColumn("_own", F.pmod(F.xxhash64(F.lit(7), row), blocks).cast("int")).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return dealt.withColumns({"cell": F.xxhash64(key, low, high), "side": (F.col("_own") > low).cast("int"), "cross": low != high}).drop("_own", "_other")


def each_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after the other, from batches sorted by ``cell``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        if waiting and waiting[-1].column("cell")[0].as_py() != cells[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for start, end in zip(cuts, cuts[1:]):
            waiting.append(batch.slice(start, end - start))
            if end < len(cells):
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """(id, id) links that connect what the boolean matrix ``linked`` connects, at most one per row."""
    label = np.arange(len(ids))
    reach = linked | np.eye(len(ids), dtype=bool)
    while True:
        least = np.where(reach, label[None, :], len(ids)).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    return [(int(ids[k]), int(ids[n])) for k, n in enumerate(label) if k != n]


def link_similar_signatures(need: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between texts of a cell whose signatures agree in at least that many places."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int]] = []
        for cell in each_cell(batches):
            if cell.num_rows < 2:
                continue
            ids = cell.column("text_id").to_numpy()
            signs = np.stack([np.frombuffer(s, dtype=np.uint8) for s in cell.column("signature").to_pylist()])
            if len(ids) == 2:
                if np.count_nonzero(signs[0] == signs[1]) >= need:
                    out.append((int(ids[0]), int(ids[1])))
            else:
                out += spanning_links(ids, np.stack([(signs == row).sum(axis=1) >= need for row in signs]))
            if len(out) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*out)], names=["a", "b"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*out)], names=["a", "b"])

    return link


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts > 1
    place = np.cumsum(several) - 1
    keep = several[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    np.fill_diagonal(shared, 0)
    for at in range(0, int(several.sum()), columns):
        low, high = np.searchsorted(column, [at, at + columns])
        dense = np.zeros((len(sets), min(columns, int(several.sum()) - at)), dtype=np.float32)
        dense[owner[low:high], column[low:high] - at] = 1
        shared += dense @ dense.T
    return shared


def verify_links(width: int, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact links within cells of texts: a row per text with its linked documents here and one of its links."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, out = WordHashes(), []
        for cell in each_cell(batches):
            ids, side = cell.column("text_id").to_numpy(), cell.column("side").to_numpy()
            sets = [ngrams(t, width, hashes) for t in cell.column("text").to_pylist()]
            size = np.array([len(s) for s in sets], dtype=np.float64)
            shared = shared_counts(sets)
            linked = shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-6
            np.fill_diagonal(linked, False)
            if cell.column("cross")[0].as_py():
                linked &= side[:, None] != side[None, :]
            links = linked @ cell.column("copies").to_numpy().astype(np.int64)
            other = dict(spanning_links(ids, linked))
            out += [(int(i), int(n), other.get(int(i))) for i, n in zip(ids, links) if n]
            if len(out) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*out)], names=["text_id", "links", "other"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*out)], names=["text_id", "links", "other"])

    return verify


def text_hashes(text: Column) -> dict[str, Column]:
    """Two hashes that tell texts apart; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return {"h1": F.xxhash64(text), "h2": F.xxhash64(F.lit(1), text)}


def near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """``doc_id, class_id, copies, n_links`` for every document.

    Documents whose sets of ``width``-word runs have a Jaccard similarity of at least
    ``threshold`` are linked. ``class_id`` is the least id among all documents reached
    over links, ``copies`` the number of documents with the same text, ``n_links`` the
    number of other documents linked directly, copies included. Null and empty texts
    count as equal. Rows without an id share the id -1, and an id given twice is one
    row per distinct text. An empty table gives no rows. Settings are those of ``text_classes``.
    """
    return text_classes(documents, **settings).select("doc_id", "class_id", "copies", "n_links")


def text_classes(documents: DataFrame, threshold: float = 0.8, width: int = 5, trees: int = 20, recall: float = 0.9999, probes: int = 500) -> DataFrame:
    """The rows of ``near_duplicates`` with the text's hashes and ``class``, which differs between any two classes.

    ``probes`` texts, compared with all others by signature, tell how long a prefix may be matched."""
    shortest, need = filters(threshold, trees, recall)
    depth = shortest + DEEPER
    sign = signer(width, trees * depth)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            signed = [sign(text or "", hashes) for text in batch.column("text").to_pylist()]
            planes = [pa.array([s[k] for s in signed], type=pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "h1", "h2")] + planes, names=["doc_id", "h1", "h2", "signature", "second"])

    given = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumns(text_hashes(F.col("text")))
    signed = materialize(given.mapInArrow(signatures, "doc_id long, h1 long, h2 long, signature binary, second binary"))
    texts = materialize(
        signed.groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min(F.struct("signature", "second")).alias("s"))
        .select("h1", "h2", F.monotonically_increasing_id().alias("text_id"), "first_id", "copies", "s.*")
    )
    prefix = matched_prefix(least_similar(texts, threshold, probes), threshold, trees, shortest, recall)

    # Texts that meet in a tree, narrow rows first: most branches have one text only.
    met = texts.select("text_id", F.explode(branches(trees, depth, prefix)).alias("key"))
    crowded = met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    candidates = in_cells(met.join(crowded, "key"), "key", F.col("n"), "text_id").select("cell", "text_id").join(texts.select("text_id", "signature"), "text_id")
    similar = candidates.repartition("cell").sortWithinPartitions("cell").mapInArrow(link_similar_signatures(need), "a long, b long")
    groups = components(similar)

    # Every pair of a group is verified on its whole texts.
    sized = with_total(groups, "component", "node", "n", F.count("*"), F.sum)
    members = sized.join(texts.select("text_id", "first_id", "h1", "h2", "copies"), F.col("node") == F.col("text_id"))
    whole = given.select("doc_id", "text", "h1", "h2").join(members, (F.col("doc_id") == F.col("first_id")) & (given.h1 == members.h1) & (given.h2 == members.h2), "inner").select("component", "n", "text_id", "copies", "text")
    cells = in_cells(whole.dropDuplicates(["text_id"]), "component", F.col("n"), "text_id").select("cell", "side", "cross", "text_id", "copies", "text")
    verified = materialize(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(verify_links(width, threshold), "text_id long, links long, other long"))
    classes = components(verified.where("other is not null").select(F.col("text_id").alias("a"), F.col("other").alias("b")))

    linked = classes.join(texts.select(F.col("text_id").alias("node"), "first_id"), "node")
    named = with_total(linked, "component", "node", "least_id", F.min("first_id"), F.min).drop("first_id")

    links = verified.groupBy("text_id").agg(F.sum("links").alias("links"))
    facts = (
        texts.select("h1", "h2", "text_id", "first_id", "copies")
        .join(links, "text_id", "left")
        .join(named.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select("h1", "h2", "copies", F.coalesce("component", "text_id").alias("class"), F.coalesce("least_id", "first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return signed.select("doc_id", "h1", "h2").join(facts, ["h1", "h2"])


def keep_one_each(documents: DataFrame, **settings) -> DataFrame:
    """``documents`` with one row of each near-duplicate class: one with the least id.

    Rows are told apart by id and text together, so different texts under one id, or without an id, stay."""
    key = ["id", "h1", "h2"]
    rows = text_classes(documents, **settings).where("doc_id = class_id")
    first = rows.groupBy("class").agg(F.min(F.struct(F.col("doc_id").alias("id"), "h1", "h2")).alias("first")).select("first.*")
    # The input row travels as one column, so that no name in it can clash.
    keyed = documents.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), *[v.alias(k) for k, v in text_hashes(F.col("text")).items()])
    again = F.row_number().over(Window.partitionBy(*key).orderBy("id"))
    return keyed.join(first, key, "left_semi").withColumn("again", again).where("again = 1").select("row.*")
