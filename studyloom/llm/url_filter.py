"""Allow or block web pages by their URL: listed rules first, a trained model for the rest.

URLs that a rule decides are labelled by it; gradient-boosted trees learn from
them what blocked URLs look like: length, depth, digits, entropy, parameters and
how common the host's suffixes are. All work is done in Spark expressions and
Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import work_dir
from .samples import hashed_sample

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "path_length", "depth", "host_labels", "hyphens",
            "digit_ratio", "entropy", "parameters", "suffix_share", "site_share"]
ALLOW, BLOCK = "allow", "block"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def match_rule(rules: dict[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits.

    A rule such as ``example.net/en/`` fits that host and all its subdomains if
    the path starts with the rule's. ``rules`` is a hand-kept list.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Bits per character."""
    def bits(total, letter):
        share = (F.length(text) - F.length(F.replace(text, letter))) / F.length(text)
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    letters = F.array_distinct(F.split(text, ""))
    letters = F.filter(letters, lambda x: F.length(x) > 0)
    return F.when(F.length(text) > 0, F.aggregate(letters, F.lit(0.0), bits)).otherwise(0.0)


def add_features(urls: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES`` to rows with ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, marks: F.length(text) - F.length(F.translate(text, marks, ""))
    labels = F.split("host", r"\.")
    marked = urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": count(F.col("path"), "/"), "host_labels": F.size(labels),
        "hyphens": count(F.col("host"), "-"),
        "digit_ratio": count(url, "0123456789") / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url), "parameters": count(url, "="),
        "suffix": F.substring_index("host", ".", -1), "site": F.substring_index("host", ".", -3)})
    rows = F.lit(float(max(urls.count(), 1)))
    for name in ("suffix", "site"):
        shares = marked.groupBy(name).agg((F.count("*") / rows).alias(f"{name}_share"))
        marked = marked.join(shares, name)
    return marked.drop("suffix", "site")


def judge_urls(pages: DataFrame, rules: dict[str, str], train_rows: int = 20_000,
               trees: int = 12, depth: int = 4) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The trees are fitted on at most ``train_rows`` URLs that a rule decides. If
    the rules decide none, or all alike, the other URLs get that verdict, or
    ``allow``. Null URLs have an empty host and path and are judged as such;
    repeated rows are judged alike.
    """
    work_dir(pages.sparkSession)
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = match_rule(rules, F.col("host"), F.col("path"))
    judged = judged.withColumns({"rule": rule, "ruled": verdict})
    n_ruled = judged.where("ruled is not null").count()
    judged = add_features(judged)
    judged = (VectorAssembler(inputCols=FEATURES, outputCol="features").transform(judged)
              .select("page_id", "url", "host", "path", "rule", "ruled", "features"))
    taught = (hashed_sample(judged.where("ruled is not null"), train_rows, "page_id", "url", of=n_ruled)
              .select("features", (F.col("ruled") == BLOCK).cast("double").alias("label")).checkpoint())
    kinds = [r[0] for r in taught.select("label").distinct().collect()]
    if len(kinds) < 2:
        guess = F.lit(BLOCK if kinds == [1.0] else ALLOW)
    else:
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=3).fit(taught)
        judged = model.transform(judged)
        guess = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"))
