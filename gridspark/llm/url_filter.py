"""URL verdicts from host and path rules and, elsewhere, gradient-boosted trees.

A rule names a host, which covers its subdomains, and a path prefix; the longest rule that
fits decides.  URLs without a rule are judged by trees over lexical features (length,
depth, digit share, entropy, parameter count, suffix statistics), fitted on the URLs that
rules have labelled.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.tables import read_table, stored

# (rule, verdict): host, then path prefix.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
FEATURES = ("length", "depth", "digit_share", "entropy", "parameters", "labels", "hyphens",
            "host_length", "suffix_share")
TRAINING_URLS = 20_000
SUFFIX_PRIOR = 20          # URLs of the overall share that every suffix starts with


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path``; both are empty for a null URL or one without ``://``."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (pages.withColumn("host", F.coalesce(F.translate(host, upper, lower), F.lit("")))
            .withColumn("path", F.coalesce(path, F.lit(""))))


def longest_rule(rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest fitting rule of a row and its verdict, null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, _, prefix = text.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + domain)
                & F.col("path").startswith("/" + prefix))
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def with_features(urls: DataFrame) -> DataFrame:
    """Adds the lexical features; a null URL has those of an empty one."""
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)
    characters = F.filter(F.split(url, ""), lambda c: c != "")
    # Entropy over the distinct characters of a URL, in bits.
    entropy = F.aggregate(
        F.array_distinct(characters), F.lit(0.0),
        lambda total, c: total - _share(size - F.length(F.replace(url, c, F.lit(""))), size)
        * F.log2(_share(size - F.length(F.replace(url, c, F.lit(""))), size)))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return (urls.withColumn("length", size.cast("double"))
            .withColumn("depth", F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"))
            .withColumn("digit_share", _share(F.regexp_count(url, F.lit("[0-9]")), size))
            .withColumn("entropy", entropy)
            .withColumn("parameters", F.regexp_count(query, F.lit("[^&]+")).cast("double"))
            .withColumn("labels", F.size(F.split("host", r"\.")).cast("double"))
            .withColumn("hyphens", F.regexp_count("host", F.lit("-")).cast("double"))
            .withColumn("host_length", F.length("host").cast("double"))
            .withColumn("suffix", F.substring_index("host", ".", -1)))


def fit_trees(labelled: DataFrame, trees: int = 10, depth: int = 4):
    """Boosted trees on rows with ``label`` (1: block), or None if they have one class only."""
    if labelled.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, stepSize=0.3, maxBins=32),
    ]).fit(labelled)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    The trees learn from the rule-labelled URLs with the smallest hashes, at most 20,000;
    suffix shares are counted over all labelled URLs.  Without labels of both kinds the
    trees have nothing to tell apart, and URLs without a rule are allowed unless every
    labelled one is blocked.  Repeated rows get equal verdicts.
    """
    rule, decision = longest_rule(rules)
    urls = (with_features(with_host_and_path(pages.select("page_id", "url")))
            .withColumn("rule", rule).withColumn("decision", decision))
    known = urls.where(F.col("decision").isNotNull()).withColumn(
        "label", (F.col("decision") == "block").cast("double"))
    # How often hosts under a suffix were blocked.  Few URLs say little, so their share is drawn
    # towards that of all.  The counts are stored, so Spark knows their size when it picks the join.
    suffixes = stored(known.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("n")),
                      "url-suffixes")
    overall = suffixes.select(F.try_divide(F.sum("blocked"), F.sum("n"))).first()[0]
    overall = 0.5 if overall is None else overall
    smoothed = (F.col("blocked") + SUFFIX_PRIOR * overall) / (F.col("n") + SUFFIX_PRIOR)

    def with_suffix_share(frame: DataFrame) -> DataFrame:
        return (frame.join(suffixes, "suffix", "left")
                .withColumn("suffix_share", F.coalesce(smoothed, F.lit(overall))))

    sample = with_suffix_share(
        known.orderBy(F.xxhash64("url"), "page_id").limit(TRAINING_URLS)).select("label", *FEATURES).cache()
    model = fit_trees(sample)
    if model is None:
        lone = sample.select(F.max("label")).first()[0]
        judged = urls.withColumn("prediction", F.lit(float(lone or 0.0)))
    else:
        judged = model.transform(with_suffix_share(urls))
    sample.unpersist()
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("decision", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, data_root: str) -> DataFrame:
    """Verdicts for the URLs of all stored pages."""
    return judge_urls(read_table(spark, data_root, "pages"))
