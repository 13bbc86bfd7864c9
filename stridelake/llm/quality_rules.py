"""Quality rules run as a short-circuit cascade.

Each rule rejects a document by one of its text's figures. On a sample, chosen by a
hash of the text, the share each rule rejects and the work it takes are summed up, and
the rules are tried in the order of rejection per cost. A document stops at the first
rule that rejects it. Work is counted, not timed, so the order is the same in every run
over the same texts. It never changes which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.spans import bound

#: The white space that parts words.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


class Rule(NamedTuple):
    """``rejects`` makes the condition from the row's columns, ``text`` and ``n_words`` among them.

    ``work`` is what the rule costs for each character of the text, next to a search for one character."""

    name: str
    rejects: Callable[[], Column]
    work: float = 1.0


def characters_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE_CHARACTERS, "") != "")
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur twice or more, the first one included.

    Windows are sorted by hash, equal neighbours are repeats, and each repeat covers
    the words up to the next one, at most ``width``.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda k: F.xxhash64(*(F.get(words, k + i) for i in range(width))))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        same = lambda x, i, w: F.coalesce(F.get(x, i)["h"] == w["h"], F.lit(False))
        repeats = bound(placed, lambda x: F.sort_array(F.transform(F.filter(x, lambda w, i: same(x, i - 1, w) | same(x, i + 1, w)), lambda w: w["k"])))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(repeats, start, lambda a, k: F.struct((a["n"] + F.least(F.lit(width), k - a["last"])).alias("n"), k.alias("last")), lambda a: a["n"])

    none = F.lit(0).cast("long")
    counted = bound(hashes, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), none).otherwise(covered(found)))
    return F.when(F.size(words) <= width, none).otherwise(counted)


def text_figures(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``; null texts have none."""
    text = F.coalesce("text", F.lit(""))
    words = bound(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return documents.withColumn("_words", words).withColumns(
        {
            "n_words": F.col("_words.n_words"),
            "word_chars": (F.length(text) - characters_of(text, SPACE_CHARACTERS)).cast("long"),
            "n_symbols": characters_of(text, SYMBOLS),
            "n_dup_lines": duplicate_lines(text),
            "n_repeat_words": F.col("_words.n_repeat_words"),
        }
    ).drop("_words")


def standard_rules() -> list[Rule]:
    """Rules that hold for prose in any language written with spaces."""
    text, words = F.coalesce("text", F.lit("")), F.greatest(F.col("n_words"), F.lit(1))
    marks = lambda pattern: F.size(F.split(text, pattern, -1)) - 1
    return [
        Rule("short", lambda: F.col("n_words") < 50, 4),
        Rule("repeated windows", lambda: F.col("n_repeat_words") > 0.5 * words, 20),
        Rule("symbols", lambda: F.col("n_symbols") > 0.25 * words),
        Rule("word length", lambda: ~(F.col("word_chars") / words).between(2.5, 14)),
        Rule("repeated lines", lambda: 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n")), 3),
        Rule("capitals", lambda: 2 * F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > F.col("word_chars"), 6),
        Rule("shouting", lambda: 4 * marks("!+") > words, 2),
    ]


def ordered_by_yield(figures: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Rules by the documents they reject for the work they take, best first; equal ones as given."""
    size = F.length(F.coalesce("text", F.lit(""))) + 1
    sums = figures.agg(F.sum(size).alias("size"), *(F.count_if(rule.rejects()).alias(f"r{k}") for k, rule in enumerate(rules))).first()
    yields = {rule.name: sums[f"r{k}"] / ((sums["size"] or 1) * rule.work) for k, rule in enumerate(rules)}
    return sorted(rules, key=lambda rule: -yields[rule.name])


def cascade(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the row; later rules are then not evaluated. Null if none does."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(F.coalesce(rule.rejects(), F.lit(False)), F.lit(rule.name))
    return verdict


def apply_rules(documents: DataFrame, rules: list[Rule] | None = None, sample_share: float = 0.01) -> DataFrame:
    """``documents`` with their text figures, ``rejected_by`` (a rule or null) and ``kept``.

    The texts whose hash falls into ``sample_share`` of all hashes put the rules in order;
    every row is judged. A null text counts as empty and is rejected as too short. Repeated
    rows are judged alike. An empty table gives no rows. Columns of the same names in the
    input are replaced.
    """
    rules = rules or standard_rules()
    sample = documents.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * sample_share))
    order = ordered_by_yield(text_figures(sample), rules)
    return text_figures(documents).withColumn("rejected_by", cascade(order)).withColumn("kept", F.col("rejected_by").isNull())
