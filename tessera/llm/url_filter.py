"""Judge URLs by a list of host and path rules, and by a learned model where no rule fits.

The model is a gradient-boosted tree ensemble on lexical features of the URL alone: lengths,
depth, digit share, character entropy, parameters, and how common its host's suffixes are among
all URLs. It is trained on labelled URLs, by default those that a rule decides.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

# (host, path, verdict): fits the host and its subdomains where the path starts like this
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
MAX_LABELLED = 20_000   # labelled URLs used for training, chosen by hash
SEED = 11
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased A-Z."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(length, rule, verdict) of the longest rule that fits; null where none does."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(
        F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in rules]
    return F.greatest(*fits) if len(fits) > 1 else fits[0]


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.length(text)
    times = lambda c: n - F.length(F.replace(text, c, F.lit("")))
    parts = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c == "", 0.0).otherwise(
        times(c) * F.log2(times(c) / n)))
    return F.when(n > 0, -F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / n).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path, ...) with a vector column ``features``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda text, pattern: F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0))
    staged = urls.withColumns({"_domain": F.substring_index("host", ".", -2), "_suffix": F.substring_index("host", ".", -1)})
    for name in ("_domain", "_suffix"):
        common = staged.groupBy(name).agg(F.count(F.lit(1)).alias(f"{name}_n"))
        staged = staged.join(common, name)
    values = {
        "_length": F.length(url), "_host_length": F.length("host"), "_path_length": F.length("path"),
        "_depth": count(F.col("path"), "/[^/]"), "_labels": count(F.col("host"), r"\."), "_hyphens": count(url, "-"),
        "_digits": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)), "_entropy": _entropy(url),
        "_parameters": count(url, "[?&][^&#]"), "_fragment": F.contains(url, F.lit("#")).cast("int"),
        "_domain_common": F.log1p("_domain_n"), "_suffix_common": F.log1p("_suffix_n"),
    }
    named = staged.withColumns({k: v.cast("double") for k, v in values.items()})
    return (VectorAssembler(inputCols=list(values), outputCol="features").transform(named)
            .select(*urls.columns, "features"))


def judge_urls(pages: DataFrame, rules=RULES, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page; rule is null where the model decides.

    Null URLs and those without ``://`` have an empty host and path and are judged by the model.
    With labels of one verdict only, the model repeats it; without labels it allows.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("_r", longest_rule(F.col("host"), F.col("path"), rules))
    featured = lexical_features(ruled)
    labelled = featured.where("_r is not null").select(
        "features", (F.col("_r.verdict") == "block").cast("double").alias("label"), F.xxhash64("url").alias("_h"))
    sample = labelled.orderBy("_h").limit(max_labelled).select("features", "label").persist()
    seen = [r[0] for r in sample.select("label").distinct().collect()]
    if len(seen) == 2:
        model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=SEED).fit(sample)
        judged = model.transform(featured)
    else:
        judged = featured.withColumn("prediction", F.lit(seen[0] if seen else 0.0))
    sample.unpersist()
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "_r.rule", F.coalesce("_r.verdict", learned).alias("verdict"))
