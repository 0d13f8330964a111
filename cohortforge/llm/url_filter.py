"""Allow or block URLs: curated host and path rules, and a model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 14
#: Most labelled URLs that the model is fitted on.
MAX_LABELLED = 20_000


def url_host(url: Column) -> Column:
    """What lies between the first `://` and the next `/`, `?` or `#`, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_host_and_path(urls: DataFrame, url_col: str = "url", keep: Sequence[str] = ()) -> DataFrame:
    return urls.select(*keep, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.

    A rule such as `example.net/en/` fits the host and all its subdomains, if
    the path starts with the rule's.  Of equally long rules the first in
    alphabetical order counts.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        domain, slash, rest = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(inside & path.startswith(slash + rest), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def _substrings(text: Column, size: int) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(places, lambda i: text.substr(i, F.lit(size)))


def _grams(urls: DataFrame) -> DataFrame:
    """Host and path, with marks for their ends, as a vector of hashed n-grams."""
    text = F.concat(F.lit("^"), F.col("host"), F.col("path"), F.lit("$"))
    grams = F.concat(*[_substrings(text, n) for n in GRAM_SIZES])
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    return hashing.transform(urls.withColumn("_grams", grams))


def train_url_model(labelled: DataFrame, max_labelled: int = MAX_LABELLED):
    """Fit on rows of host, path and blocked (0 or 1); None if no label, or just one kind, occurs.

    Of more than `max_labelled` distinct rows, those with the least hashes are taken.
    """
    rows = labelled.select("host", "path", F.col("blocked").cast("double").alias("label")).distinct()
    rows = rows.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_labelled)
    seen = [r.label for r in rows.select("label").distinct().collect()]
    if len(seen) < 2:
        return None
    return LogisticRegression(featuresCol="_features", maxIter=25, regParam=0.001).fit(_grams(rows).select("_features", "label"))


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], model=None) -> DataFrame:
    """Rows of `with_host_and_path` with rule, blocked_probability and verdict.

    A matching rule decides; without one the model does.  Without a model the
    probability is null and the verdict is allow.
    """
    ruled = urls.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    columns = [*urls.columns, "_rule"]
    if model is None:
        scored = ruled.withColumn("_p", F.lit(None).cast("double"))
    else:
        scored = model.setProbabilityCol("_probability").transform(_grams(ruled))
        scored = scored.select(*columns, vector_to_array("_probability")[1].alias("_p"))
    guess = F.when(F.col("_p") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        *urls.columns,
        F.col("_rule.rule").alias("rule"),
        F.col("_p").alias("blocked_probability"),
        F.coalesce("_rule.verdict", guess).alias("verdict"),
    )
