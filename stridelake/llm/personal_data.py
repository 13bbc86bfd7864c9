"""Personal data in text: exact formats, and candidates judged by boosted trees.

Generators propose every span that might be personal data, overlaps included.
Gradient-boosted trees score them by format and context. They learn from the corpus
itself: candidates that pass a format's own check (domain, parts, check digit), addresses
with the signs written out and numbers introduced as a contact are examples of personal
data, other candidates are not. The format checks are not among the features. The cut is calibrated on candidates that training did not see. Trained
trees become one Spark expression, so scoring moves no rows.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.spans import apart_from, bound, count_of, in_order, replace_text, spans, written

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: High-recall generators: anything around an at sign, also written out, and any stretch with many digits.
GENERATORS = (
    r"(?<![^\s<>(\"'])[^\s@<>(\"']++@[^\s@<>)\"']++",
    r"(?<!\S)[A-Za-z0-9._-]{2,40}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{2,40}\x20?[\[(]dot[\])]\x20?[A-Za-z]{2,12}",
    r"(?<![0-9])\+?\(?[0-9][0-9().\x20/-]{5,38}[0-9](?![0-9])",
    r"(?<!\S)[^\s]*[0-9]{4}[^\s]*",
)
#: Characters before a candidate that count as its context.
CONTEXT = 24
FEATURES = {
    "length": lambda c: F.length(c["value"]),
    "digits": lambda c: F.length(F.regexp_replace(c["value"], "[^0-9]+", "")),
    "letters": lambda c: F.length(F.regexp_replace(c["value"], "[^A-Za-z]+", "")),
    "dots": lambda c: F.length(F.regexp_replace(c["value"], "[^.]+", "")),
    "spaces": lambda c: F.length(F.regexp_replace(c["value"], r"\S+", "")),
    "hyphens": lambda c: F.length(F.regexp_replace(c["value"], "[^-]+", "")),
    "at sign": lambda c: c["value"].contains("@").cast("int"),
    "plus": lambda c: c["value"].startswith("+").cast("int"),
    "brackets": lambda c: c["value"].contains("(").cast("int"),
    "signs written out": lambda c: c["value"].rlike(r"[\[(]at[\])].*[\[(]dot[\])]").cast("int"),
    "other marks": lambda c: F.length(F.regexp_replace(c["value"], r"[A-Za-z0-9.\s@()+-]+", "")),
    "contact word before": lambda c: c["before"].rlike(r"(?i)\b(?:tel|phone|call|fax|mobile|mail|contact|reach)").cast("int"),
    "payment word before": lambda c: c["before"].rlike(r"(?i)\b(?:card|visa|account|iban|payment)").cast("int"),
    "number word before": lambda c: c["before"].rlike(r"(?i)\b(?:version|section|page|isbn|issue|no|item)\b").cast("int"),
}


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right doubled, digit sums added."""
    def step(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(k % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), step) % 10 == 0


def known_personal_data(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, payment card and phone numbers that pass their checks."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]+", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return in_order(
        spans(text, EMAIL, "email", 0),
        F.filter(spans(text, ADDRESS, "ip", 1), lambda s: s["value"].rlike(rf"^{part}\.{part}\.{part}\.{part}$")),
        F.filter(spans(text, CARD, "card", 2), lambda s: F.when(F.length(digits(s)).between(14, 19), passes_luhn(digits(s))).otherwise(False)),
        F.filter(spans(text, PHONE, "phone", 3), lambda s: F.length(digits(s)).between(10, 15)),
    )


def proposals(text: Column) -> Column:
    """All generated candidates with the characters before them and their feature values."""
    found = in_order(*(spans(text, pattern, "likely", 4 + k, CONTEXT) for k, pattern in enumerate(GENERATORS)))

    def described(s: Column) -> Column:
        span = F.struct(*(s[field].alias(field) for field in ("start", "rank", "kind", "end", "value")))
        return F.struct(span.alias("span"), F.array(*(make(s).cast("double") for make in FEATURES.values())).alias("x"))

    return F.when(text.rlike(r"[0-9@]|[\[(]at[\])]"), F.transform(found, described)).otherwise(F.array())


def told_by_context(x: Column) -> Column:
    """Whether a candidate's features alone mark it as personal: an address written out, or a number to call."""
    value = lambda name: x[list(FEATURES).index(name)]
    number = value("digits").between(9, 15) & (value("letters") == 0) & (value("other marks") == 0)
    return (value("signs written out") == 1) | (number & (value("contact word before") == 1) & (value("payment word before") == 0))


def labelled(found: Column, known: Column) -> Column:
    """Candidates as ``struct<start, end, x, label>``: whether one of the known spans is the same, or the context tells.

    Sorted together, a known span comes just before the candidates equal to it, of which every generator gives one at most."""
    row = lambda s, other, x: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(other).alias("other"), x.alias("x"))
    both = F.concat(F.transform(known, lambda s: row(s, 0, F.lit(None).cast("array<double>"))), F.transform(found, lambda c: row(c["span"], 1, c["x"])))

    def marked(rows: Column) -> Column:
        def label(r: Column, k: Column) -> Column:
            same = F.coalesce(told_by_context(r["x"]), F.lit(False))
            for back in range(1, len(GENERATORS) + 1):
                o = F.get(rows, k - back)
                same = same | F.coalesce((o["other"] == 0) & (o["start"] == r["start"]) & (o["end"] == r["end"]), F.lit(False))
            return F.struct(r["start"].alias("start"), r["end"].alias("end"), r["x"].alias("x"), same.alias("label"))

        return F.filter(F.transform(rows, label), lambda r: r["x"].isNotNull())

    return bound(F.sort_array(both), marked)


def tree_value(node, x: Column) -> Column:
    """A trained regression tree as nested conditions over the feature array ``x``."""
    if node.numDescendants() == 0:
        return F.lit(node.prediction())
    split = node.split()
    return F.when(x[split.featureIndex()] <= split.threshold(), tree_value(node.leftChild(), x)).otherwise(tree_value(node.rightChild(), x))


def fit_judge(documents: DataFrame, sample_rows: int = 20_000, precision: float = 0.98, trees: int = 12, depth: int = 3):
    """A function from a feature array to whether the candidate is personal data; None if there is nothing to learn.

    Learns from the first ``sample_rows`` candidates by a hash of document and place."""
    text = F.coalesce("text", F.lit(""))
    both = documents.select("doc_id", known_personal_data(text).alias("known"), proposals(text).alias("c")).where(F.size("c") > 0)
    rows = both.select("doc_id", F.explode(labelled(F.col("c"), F.col("known"))).alias("c")).select(
        F.xxhash64("doc_id", "c.start", "c.end").alias("draw"), "c.x", F.col("c.label").cast("double").alias("label")
    )
    chosen = rows.orderBy("draw").limit(sample_rows).select("draw", "label", *(F.col("x")[k].alias(f"x{k}") for k in range(len(FEATURES)))).persist()
    vectors = VectorAssembler(inputCols=[f"x{k}" for k in range(len(FEATURES))], outputCol="features").transform(chosen)
    learn, check = vectors.where("pmod(draw, 3) > 0"), chosen.where("pmod(draw, 3) = 0")
    kinds = {r["label"]: r["count"] for r in learn.groupBy("label").count().collect()}
    if len(kinds) < 2:
        chosen.unpersist()
        return None
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=16, seed=3).fit(learn.coalesce(2))
    roots = [tree._java_obj.rootNode() for tree in model.trees]

    def score(x: Column) -> Column:
        total = F.lit(0.0)
        for root, weight in zip(roots, model.treeWeights):
            total = total + F.lit(weight) * tree_value(root, x)
        return total

    levels = [k / 10 for k in range(-20, 31)]
    scored = check.select("label", score(F.array(*(f"x{k}" for k in range(len(FEATURES))))).alias("s"))
    counts = scored.agg(*(F.struct(F.count_if(F.col("s") >= v), F.count_if((F.col("s") >= v) & (F.col("label") == 1))) for v in levels)).first()
    chosen.unpersist()
    fit = [v for v, (n, right) in zip(levels, counts) if n and right >= precision * n]
    return (lambda x: score(x) >= fit[0]) if fit else None


def find_personal_data(documents: DataFrame, sample_rows: int = 20_000, precision: float = 0.98) -> DataFrame:
    """``documents`` with ``known`` (spans that pass their format's check) and ``personal`` (those and what the trees select).

    Selected spans that touch a known one add nothing. Null texts have none; every row
    is searched whole; an empty table, or one without examples, adds no selected spans."""
    text = F.coalesce("text", F.lit(""))
    judge = fit_judge(documents, sample_rows, precision)
    found = documents.withColumn("known", known_personal_data(text))
    if judge is None:
        return found.withColumn("personal", F.col("known"))
    likely = F.transform(F.filter(proposals(text), lambda c: judge(c["x"])), lambda c: c["span"])
    return found.withColumn("personal", bound(likely, lambda more: in_order(F.col("known"), apart_from(more, F.col("known")))))


def redact_personal_data(documents: DataFrame, sample_rows: int = 20_000, precision: float = 0.98) -> DataFrame:
    """``documents`` with personal data replaced by its kind in brackets."""
    return replace_text(documents, lambda rows: find_personal_data(rows, sample_rows, precision), "personal")


def personal_data_report(documents: DataFrame, sample_rows: int = 20_000, precision: float = 0.98) -> DataFrame:
    """Counts and spans of personal data per document."""
    found, known = find_personal_data(documents, sample_rows, precision), F.col("known")
    return found.select(
        "doc_id",
        *(count_of(known, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
        written(F.col("personal")).alias("spans"),
    )
