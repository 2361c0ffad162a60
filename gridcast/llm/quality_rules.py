"""Quality rules whose cutoffs carry a proven bound on false rejections.

Each rule rejects documents above a cutoff of one measure (symbols, capitals,
exclamation marks, repeated lines). The cutoffs are chosen per language on
labelled documents: starting from the loosest cutoff, an exact binomial test
must show that at most ``most_wrong`` of the good documents are rejected, and
the search stops at the first cutoff that fails. Testing in that fixed order
needs no correction within a rule; across rules and languages the error
probability is divided by their number. A language with too few labelled
documents for a proof gets no cutoff, so nothing is rejected there.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import WORD, documents, map_texts, saved
from gridcast.sources.tables import table_path

SYMBOLS = "#*$%&|<>"
BLANK = " \t\n\x0b\x0c\r"
WINDOW = 5
RULES = ("symbol_share", "capital_share", "shout_share", "dup_line_share")
STEPS = 100  # cutoffs tried per rule: 0.99, 0.98, ... 0


def repeated_words(words: list[str], size: int = WINDOW) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more.

    Windows are compared by a 64-bit mix of their words' hashes.
    """
    if len(words) <= size:
        return 0
    code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + code[i:len(code) - size + 1 + i]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    begins = np.isin(windows, twice).astype(np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(begins)] += begins
    edges[size:size + len(begins)] -= begins
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def measure(text: str | None) -> tuple:
    """Counts and rule measures of one whole text; a null text counts as empty."""
    text = text or ""
    words = WORD.findall(text)
    chars = sum(map(len, words))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(BLANK)]
    repeats = len(lines) - len(set(lines))
    capitals = sum(map(str.isupper, words))
    return (len(words), chars, symbols, repeats, repeated_words(words),
            min(1.0, symbols / max(chars, 1)), capitals / max(len(words), 1),
            min(1.0, text.count("!") / max(len(words), 1)), repeats / max(len(lines), 1))


def measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """:func:`measure` of every document beside the columns ``keep``."""
    return map_texts(
        docs, keep,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        + ", ".join(f"{r} double" for r in RULES),
        lambda: lambda texts: list(zip(*map(measure, texts), strict=True)))


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(Binomial(n, p) <= k), exactly summed."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoff(histogram: dict[int, int], most_wrong: float, error: float) -> float | None:
    """The strictest proven cutoff; ``histogram`` counts good documents per step of the measure.

    A document is rejected when its measure exceeds the cutoff.
    """
    total, rejected, best = sum(histogram.values()), 0, None
    for step in range(STEPS, 0, -1):
        rejected += histogram.get(step, 0)
        if rejected > most_wrong * total or chance_of_at_most(rejected, total, most_wrong) > error:
            return best
        best = (step - 1) / STEPS
    return best


def learn_cutoffs(measured: DataFrame, labels: DataFrame, most_wrong: float = 0.0125,
                  error: float = 0.05) -> DataFrame:
    """Cutoffs per language (``stratum``), one column per rule, null where nothing is proven.

    ``labels`` holds doc_id and quality (1 good, 0 bad); only good documents
    count. The histograms that reach the driver have one row per language,
    rule and step.
    """
    spark = measured.sparkSession
    good = labels.where("quality = 1").select(F.col("doc_id").alias("labelled")).distinct()
    step = F.stack(F.lit(len(RULES)), *[x for r in RULES for x in (F.lit(r), F.ceil(F.col(r) * STEPS).cast("int"))])
    rows = (measured.join(good, F.col("doc_id") == F.col("labelled"))
            .select(F.coalesce("lang", F.lit("")).alias("stratum"), step.alias("rule", "step"))
            .groupBy("stratum", "rule", "step").count().collect())
    histograms: dict[tuple[str, str], dict[int, int]] = {}
    for r in rows:
        histograms.setdefault((r["stratum"], r["rule"]), {})[r["step"]] = r["count"]
    chosen = {k: choose_cutoff(h, most_wrong, error / len(histograms)) for k, h in histograms.items()}
    strata = sorted({s for s, _ in chosen})
    return spark.createDataFrame(
        [(s, *[chosen.get((s, r)) for r in RULES]) for s in strata],
        "stratum string, " + ", ".join(f"cut_{r} double" for r in RULES))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, fixed-rule result and verdict of every document.

    ``base_failed`` holds for texts under ten words or with over a fifth of
    their words in repeated windows. Null and empty texts fail it. Without
    labels no cutoff is proven and only the fixed rules reject.
    """
    measured = saved(measures(docs, ["doc_id", "lang"]), "quality_rules")
    cutoffs = learn_cutoffs(measured, labels)
    judged = measured.join(F.broadcast(cutoffs), F.coalesce("lang", F.lit("")) == F.col("stratum"), "left")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    above = [F.coalesce(F.ceil(F.col(r) * STEPS) > F.round(F.col(f"cut_{r}") * STEPS), F.lit(False)) for r in RULES]
    rejected = above[0]
    for a in above[1:]:
        rejected = rejected | a
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def quality_rules_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rule measures and the keep decision of every document."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    return judge(documents(spark, tables), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *RULES)
