"""The Merkle manifest against a tree built in plain Python, on rows made up here."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stridelake.llm import manifest, numbering

COLUMNS = ["doc_id", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, lang string, n_chars long, text string, node string, tree int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4]))


def tree(nodes, fanout):
    """The root, and for each leaf its siblings on the way there as (before, after) level by level."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for at in under[k]:
                    paths[at].append(("".join(nodes[i] for i in run if i < k), "".join(nodes[i] for i in run if i > k)))
        nodes, under = [sha(*(nodes[i] for i in run)) for run in runs], [[at for i in run for at in under[i]] for run in runs]
    return nodes[0], paths


def plain_manifest(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = [tree([r[2] for r in sorted(groups[g], key=lambda r: r[:3])], fanout) for g in order]
    root, above = tree([subroot for subroot, _ in below], fanout)
    out = []
    for g, (subroot, paths), rest in zip(order, below, above):
        for (_, _, node, row), path in zip(sorted(groups[g], key=lambda r: r[:3]), paths):
            changed = row[0] is not None and row[0] % 3 == 0 and row[2] is not None
            now = leaf((row[0], row[1], row[2] + 1, row[3])) if changed else node
            for before, after in path + rest:
                now = sha(before, now, after)
            out.append((row[0], node, subroot, root, sha(*(b + a for b, a in path + rest)), now, not changed))
            assert (now == root) != changed
    return sorted(out, key=str)


@pytest.mark.parametrize(("count", "fanout", "levels"), [(0, 2, 2), (1, 2, 8), (7, 2, 1), (150, 2, 2), (150, 3, 2), (40, 2, 8)])
def test_proofs_match_a_plain_tree(spark, monkeypatch, count, fanout, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # few levels a step make many steps
    draw = random.Random(count)
    rows = [(draw.choice([None, k, k, k, k]), draw.choice(["en", "en", "en", "é", "z", None, f"l{k}"]), draw.choice([None, k]), draw.choice([None, "", "1:a", "x" * 5000, "é - 😀"]), "clash", k) for k in range(count)]
    rows += rows[: count // 10]  # repeated rows
    changed = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.merkle_manifest(frame, COLUMNS, "lang", "doc_id", {"n_chars": changed}, fanout)
    got = got.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    assert sorted(map(tuple, got), key=str) == (plain_manifest(rows, fanout) if rows else [])


def test_numbers_follow_the_order_within_each_group(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "a", "a", None, "b"]), draw.choice([None, *range(50)]), k) for k in range(300)]
    frame = spark.createDataFrame(rows, "kind string, value int, row int").repartition(7)
    numbered = numbering.number_in_order(frame, "kind", ["value", "row"], "place").collect()
    for kind in ("a", "b", None):
        want = sorted((r[1] is not None, r[1] or 0, r[2]) for r in rows if r[0] == kind)
        got = [(r["value"] is not None, r["value"] or 0, r["row"]) for r in sorted((r for r in numbered if r["kind"] == kind), key=lambda r: r["place"])]
        assert got == want and sorted(r["place"] for r in numbered if r["kind"] == kind) == list(range(len(want)))
