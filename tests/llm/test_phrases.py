"""Collocations against plain counting, on texts made up here."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from stridelake.llm import phrases


def plain_phrases(rows, least, covered, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", text):
            words = re.findall("[^\\x20\\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        chosen = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in chosen.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    inside[part] = max(inside[part], a)
        scored = []
        for p, a in chosen.items():
            if len(p) == 2 and inside[p] and 100 * inside[p] >= covered * a:
                continue
            cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    vocabulary = ["a", "B", "b", "É", "é", "日本", "x\u00a0y", "\x00", "\x1c", "the", "The"]
    gaps = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\x0b", "!? "]
    text = lambda n: "".join(draw.choice(vocabulary[: draw.choice([3, 11])]) + draw.choice(gaps) for _ in range(n))
    out = [(draw.choice(["en", "en", "en", "de", None]), text(draw.randrange(60))) for _ in range(150)]
    return [*out, *out[:20], ("en", None), ("de", ""), ("en", " .,\n"), ("fr", "one"), ("en", "new york city " * 300), ("en", text(9000))]


def test_phrases_match_plain_counting(spark, rows):
    frame = spark.createDataFrame([(*row, "clash", 1) for row in rows], "lang string, text string, first string, a int").repartition(3)
    for least, covered, top in ((10, 50, 2000), (3, 30, 25)):
        got = phrases.collocations(frame, least, covered, top).collect()
        want = plain_phrases(rows, least, covered, top)
        assert len(want) > 60
        assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("sizes", [(50, 40, 30), (3, 1, 1), (1000, 7, 200)])
def test_texts_and_stripes_are_cut_without_loss(monkeypatch, rows, sizes):
    for name, size in zip(("WORDS_AT_ONCE", "TEXT_AT_ONCE", "MERGED_AT_ONCE"), sizes):
        monkeypatch.setattr(phrases, name, size)
    rows = [(lang or "und", (text or "")[:2000]) for lang, text in rows]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("lang", "text"), row)) for row in rows[k : k + 40]]) for k in range(0, len(rows), 40)]
    stripes = pa.Table.from_batches(phrases.count_in_stripes(iter(batches))).to_pylist()
    stripes.sort(key=lambda r: r["prefix"].encode())
    again = [pa.RecordBatch.from_pylist(stripes[k : k + 9]) for k in range(0, len(stripes), 9)]
    got, widest = Counter(), Counter()
    for batch in phrases.merge_stripes(2)(iter(again)):
        for r in batch.to_pylist():
            first, lang = r["word"].split("\t")
            key = (lang, first, *(r[c] for c in ("second", "third") if r[c] is not None))
            assert len(key) == 2 or key not in got
            got[key] += r["a"]
            widest[key] = r["widest"]
    want = Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)):
            words = re.findall("[^\\x20\\x09]+", piece)
            want.update((lang, *words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    assert got == Counter({p: a for p, a in want.items() if len(p) == 2 or a >= 2})
    for p in got:
        if len(p) == 3:
            longest = max((a for q, a in want.items() if len(q) == 4 and q[:3] == p), default=0)
            assert widest[p] == (longest if longest >= 2 else 0)


def test_scores_of_very_frequent_phrases_are_exact(spark):
    from pyspark.sql import functions as F

    a, l, r = 3_000_000_000_017, 3_000_000_000_019, 7_000_000_000_001
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert row.select(phrases.score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 10**6 * a * a // (l * r)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
