"""URL filter: site rules first, boosted trees on lexical features for the rest.

URLs that a rule covers are the labelled examples. The trees see only how a
URL is written: lengths, depth, digits, entropy, parameters, and how often the
labelled URLs under the same host suffix are blocked. Everything runs as
DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import saved
from gridcast.sources.tables import table_path

# (host, path, verdict): a rule covers its host, all subdomains, and every path that starts with its path.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "digit_share", "hyphens",
            "entropy", "parameters", "suffix_blocked", "suffix_seen")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path``; both are empty for a null url or one without ``://``."""
    rest = F.expr("substring(url, locate('://', url) + 3)")
    there = F.coalesce(F.col("url").contains("://"), F.lit(False))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.when(there, host).otherwise(""), "path": F.when(there, path).otherwise("")})


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that covers (host, path) and its verdict; null where none does."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site, start, says in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        found = F.when(fits, site + start).otherwise(found)
        verdict = F.when(fits, says).otherwise(verdict)
    return found, verdict


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters of ``text`` in bits."""
    size = F.char_length(text).cast("double")
    characters = F.array_distinct(F.split(text, ""))
    counts = F.transform(characters, lambda c: (size - F.char_length(F.replace(text, c, F.lit("")))) / size)
    return F.when(size > 0, -F.aggregate(counts, F.lit(0.0), lambda s, p: F.when(p > 0, s + p * F.log2(p)).otherwise(s))
                  ).otherwise(0.0)


def with_features(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Lexical features of every page; ``suffixes`` holds blocked and seen counts per host suffix."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.char_length(url).cast("double")
    # The characters that carry no length information of their own are counted by removal.
    count = lambda text, letters: F.char_length(text) - F.char_length(F.translate(text, letters, ""))
    return pages.join(suffixes, "suffix", "left").withColumns({
        "url_length": size,
        "host_length": F.char_length(host).cast("double"),
        "path_length": F.char_length(path).cast("double"),
        "depth": count(path, "/").cast("double"),
        "labels": count(host, ".").cast("double"),
        "digit_share": count(url, "0123456789") / F.greatest(size, F.lit(1.0)),
        "hyphens": count(url, "-_").cast("double"),
        "entropy": _entropy(url),
        "parameters": count(url, "=&").cast("double"),
        # Smoothed towards one half, so a rare suffix says little.
        "suffix_blocked": (F.coalesce("blocked", F.lit(0)) + 1.0) / (F.coalesce("seen", F.lit(0)) + 2.0),
        "suffix_seen": F.log1p(F.coalesce("seen", F.lit(0)).cast("double")),
    })


def judge_urls(pages: DataFrame, rules=RULES, most_rows: int = 20_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every page (page_id, url).

    The trees are fitted on at most about ``most_rows`` labelled URLs, chosen
    by a hash of the URL. Where the labelled URLs hold one class only, or none,
    uncovered URLs are allowed. Null urls have empty parts and no rule.
    """
    found, says = rule_for(F.col("host"), F.col("path"), rules)
    parts = with_parts(pages.select("page_id", "url")).withColumns({
        "rule": found, "said": says, "suffix": F.substring_index("host", ".", -2)})
    parts = saved(parts, "url_filter")
    labelled = parts.where("said is not null")
    # One row per host suffix; the distinct suffixes may be many, so this stays a join.
    suffixes = labelled.groupBy("suffix").agg(
        F.count_if(F.col("said") == "block").alias("blocked"), F.count("*").alias("seen"))
    classes = {r["said"]: r["count"] for r in labelled.groupBy("said").count().collect()}
    if len(classes) < 2:
        return parts.withColumns({"verdict": F.coalesce("said", F.lit("allow")), "score": F.lit(None).cast("double")})
    share = min(1.0, most_rows / sum(classes.values()))
    featured = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(parts, suffixes))
    sample = saved(featured.where(F.col("said").isNotNull() & (
        F.pmod(F.xxhash64("url", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000)))
        .select("features", (F.col("said") == "block").cast("double").alias("label")), "url_filter")
    if sample.select("label").distinct().count() < 2:
        return parts.withColumns({"verdict": F.coalesce("said", F.lit("allow")), "score": F.lit(None).cast("double")})
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, featuresCol="features", labelCol="label").fit(sample)
    score = vector_to_array("probability")[1]
    return model.transform(featured).withColumn("score", score).withColumn(
        "verdict", F.coalesce("said", F.when(F.col("score") >= 0.5, "block").otherwise("allow")))


def url_filter_report(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, covering rule and verdict of every crawled page."""
    pages = spark.read.parquet(table_path(tables, "pages"))
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
