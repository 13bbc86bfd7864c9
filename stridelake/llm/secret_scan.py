"""Secrets in text: known formats, and tokens that look drawn at random.

Known formats are assignments to secret-sounding names, access key ids and long hex
strings. Any other long token is tested against the alphabet of the encoding it
seems to use: chi-squared uniformity of its characters, the number of runs above and
below the middle of the alphabet, and the correlation of neighbours. Random tokens
have evenly spread p-values, ordinary ones have small values, and short tokens
tell the two apart less well. So for every encoding and band of lengths the cut is set
on all documents such that few of the accepted tokens are ordinary ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.spans import apart_from, bound, count_of, in_order, replace_text, spans, written

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_NAME = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = r"(?:\G|(?<![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{20,}={0,2}"

#: Alphabets by encoding, the narrowest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: p-values at which a cut may be set.
CUTS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.5)
#: Bands with fewer tokens say too little about their mixture; the second value is the cut there.
FEW, CUT_FOR_FEW = 40, 0.03


def known_secrets(text: Column) -> Column:
    """Spans of the known formats. A match too short to be a secret still uses up its characters."""
    assigned = F.filter(spans(text, ASSIGN, "assign", 0), lambda s: F.length(F.regexp_replace(s["value"], ASSIGN_NAME, "")) >= 6)
    return in_order(assigned, spans(text, ACCESS, "access", 1), spans(text, HEX, "hex", 2))


def encoding_of(token: Column) -> Column:
    """Name of the narrowest encoding whose alphabet holds the token; null without both letters and digits."""
    name = F.when(~token.rlike("[0-9]") | ~token.rlike("[A-Za-z]"), F.lit(None).cast("string"))
    for encoding, alphabet in ENCODINGS.items():
        name = name.when(F.translate(F.regexp_replace(F.translate(token, "-_", "+/"), "=+$", ""), alphabet, "") == "", F.lit(encoding))
    return name


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(F.greatest(1.5976 * z + 0.07056 * z * z * z, F.lit(-50.0)), F.lit(50.0))))


def randomness(token: Column, encoding: Column) -> Column:
    """p-value of the hypothesis that the token's characters were drawn at random from its alphabet.

    The chance that the least of three such tests' p-values is as small as here."""
    alphabet = F.create_map(*(F.lit(x) for pair in ENCODINGS.items() for x in pair))[encoding]
    characters = F.split(F.regexp_replace(F.translate(token, "-_", "+/"), "=+$", ""), "")
    characters = F.filter(characters, lambda c: c != "")
    codes = bound(alphabet, lambda a: F.struct(F.transform(characters, lambda c: F.instr(a, c).cast("double") - 1).alias("codes"), F.size(characters).cast("double").alias("n"), F.length(a).cast("double").alias("size")))

    def tests(v: Column) -> Column:
        x, n, size = v["codes"], v["n"], v["size"]
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
        squares = total(F.transform(F.sequence(F.lit(0), size.cast("int") - 1), lambda c: F.pow(F.size(F.filter(x, lambda v: v == c)).cast("double"), F.lit(2.0))))
        free = size - 1
        uniform = (F.cbrt((squares * size / n - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        high = total(F.transform(x, lambda v: (v >= size / 2).cast("double")))
        turns = total(F.transform(x, lambda v, i: F.coalesce(((v >= size / 2) != (F.get(x, i - 1) >= size / 2)).cast("double"), F.lit(0.0)))) + 1
        expected = 2 * high * (n - high) / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01)))
        middle = (size - 1) / 2
        neighbours = total(F.transform(x, lambda v, i: F.coalesce((v - middle) * (F.get(x, i - 1) - middle), F.lit(0.0))))
        variance = (size * size - 1) / 12
        p = [upper_tail(uniform), 2 * upper_tail(F.abs(turns - expected) / spread), 2 * upper_tail(F.abs(neighbours) / (variance * F.sqrt(n - 1)))]
        return 1 - F.pow(1 - F.least(*p, F.lit(1.0)), F.lit(3.0))

    return bound(codes, tests)


def candidates(text: Column) -> Column:
    """Long tokens with their encoding, length band and p-value, as ``struct<span, band, p>``."""
    tokens = F.filter(spans(text, TOKEN, "random", 3), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))

    def tested(s: Column) -> Column:
        length = F.least(F.floor(F.log2(F.length(s["value"]))), F.lit(10)).cast("string")
        judged = lambda e: F.struct(s.alias("span"), F.concat_ws("/", e, length).alias("band"), F.when(e.isNotNull(), randomness(s["value"], e)).alias("p"))
        return bound(encoding_of(s["value"]), judged)

    return F.transform(tokens, tested)


def fit_cuts(documents: DataFrame, false_share: float = 0.05) -> dict[str, float]:
    """For every encoding and length band, the least p-value that counts as random.

    Above p = 0.5 nearly all tokens are random ones, and random ones are spread evenly,
    which tells their number. The cut is the lowest at which the surplus over that number
    is at most ``false_share`` of what is accepted. Bands without such a cut are left out.
    Bands with few tokens take a fixed cut, so that a secret alone in its band is found."""
    tokens = documents.select(F.explode(candidates(F.coalesce("text", F.lit("")))).alias("c")).where("c.p is not null")
    counts = [F.count_if(F.col("c.p") >= cut).alias(f"c{k}") for k, cut in enumerate(CUTS)]
    cuts: dict[str, float] = {}
    for row in tokens.groupBy("c.band").agg(F.count("*").alias("n"), *counts).collect():
        if row["n"] < FEW:
            cuts[row["band"]] = CUT_FOR_FEW
            continue
        accepted = [row[f"c{k}"] for k in range(len(CUTS))]
        random = accepted[-1] / (1 - CUTS[-1])
        fit = [cut for cut, n in zip(CUTS, accepted) if n and n - random * (1 - cut) <= false_share * n]
        if fit:
            cuts[row["band"]] = fit[0]
    return cuts


def scan_secrets(documents: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``documents`` with ``known`` (spans of known formats) and ``secrets`` (those and random tokens).

    Null texts have none. Random tokens that touch a known secret add nothing. Every
    row is scanned whole; an empty table gives no rows."""
    text = F.coalesce("text", F.lit(""))
    cuts = fit_cuts(documents, false_share)
    found = documents.withColumn("known", known_secrets(text))
    if not cuts:
        return found.withColumn("secrets", F.col("known"))
    cut = F.create_map(*(F.lit(x) for pair in sorted(cuts.items()) for x in pair))
    random = F.transform(F.filter(candidates(text), lambda c: F.coalesce(c["p"] >= cut[c["band"]], F.lit(False))), lambda c: c["span"])
    return found.withColumn("secrets", bound(random, lambda r: in_order(F.col("known"), apart_from(r, F.col("known")))))


def redact_secrets(documents: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``documents`` with each secret replaced by its kind in brackets; other texts stay as they are."""
    return replace_text(documents, lambda rows: scan_secrets(rows, false_share), "secrets")


def secret_report(documents: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Counts and spans of secrets per document."""
    found, known = scan_secrets(documents, false_share), F.col("known")
    return found.select(
        "doc_id",
        *(count_of(known, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
