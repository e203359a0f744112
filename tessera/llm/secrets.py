"""Find credentials in texts, linking parts that only mean something together.

Strong candidates (an assigned password or key, an access key id, a long hexadecimal string)
are always reported. Weak ones (an account name, an address of a service, an opaque mixed
string) are common in clean text; they are reported only with their complements nearby: an
account or opaque string needs a secret or an identifier within ``SCOPE`` characters, an
address needs both.

Everything is column expressions and window functions. Positions come from cutting a text at
the matches: the lengths of the pieces and matches before a match add up to its start.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_path

SCOPE = 300   # characters between parts that belong together

# kind: (pattern, group whose length counts, least length, part it plays)
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, "identifier"),
    "hex": (r"[0-9a-f]{16,}", 0, 16, "secret"),
}
WEAK = {
    "account": (r"""(?i)(?<![a-z0-9])(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 3, "identifier"),
    "endpoint": (r"""(?i)(?<![a-z0-9])[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", 0, 8, "endpoint"),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20, "secret"),
}
KINDS = {**STRONG, **WEAK}
# characters without which a pattern cannot match: most texts are passed over without a search
NEEDED = {"assign": ":=", "account": ":=", "endpoint": ":"}


def _cuts(text: Column, kind: str) -> Column:
    """For each match: the length of the piece before it, its length and that of its group."""
    pattern, group, _, _ = KINDS[kind]
    cut = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("length"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"))
    found = text.rlike(pattern)
    if kind in NEEDED:
        found = reduce(or_, [F.contains(text, F.lit(c)) for c in NEEDED[kind]]) & found
    return F.when(found, F.filter(cut, lambda c: c["length"].isNotNull()))


def _spans(rows: DataFrame) -> DataFrame:
    """(row, kind, order, part, first, last) of every match that is long enough."""
    found = None
    for order, (kind, (_, _, least, part)) in enumerate(KINDS.items()):
        own = (rows.where(F.col(kind).isNotNull()).select("row", F.posexplode(kind).alias("no", "cut"))
               .select("row", "no", "cut.*", F.lit(kind).alias("kind"), F.lit(order).alias("order"),
                       F.lit(part).alias("part"), F.lit(least).alias("least")))
        found = own if found is None else found.unionByName(own)
    before = Window.partitionBy("row", "kind").orderBy("no")
    last = F.sum(F.col("gap") + F.col("length")).over(before)
    return (found.withColumn("last", last).withColumn("first", F.col("last") - F.col("length"))
            .where("value >= least").select("row", "kind", "order", "part", "first", "last"))


def _near(part: str) -> Column:
    """Whether another span that plays ``part`` begins or ends within ``SCOPE`` characters."""
    base = Window.partitionBy("row")
    earlier = base.orderBy("first", "order").rowsBetween(Window.unboundedPreceding, -1)
    later = base.orderBy(F.desc("first"), F.desc("order")).rowsBetween(Window.unboundedPreceding, -1)
    is_part = F.col("part") == part
    return (F.coalesce(F.col("first") - F.max(F.when(is_part, F.col("last"))).over(earlier) <= SCOPE, F.lit(False))
            | F.coalesce(F.min(F.when(is_part, F.col("first"))).over(later) - F.col("last") <= SCOPE, F.lit(False)))


def link_parts(spans: DataFrame) -> DataFrame:
    """The strong spans, and the weak ones whose complements are in scope. An interval join by
    nearest neighbours: each span meets only the closest part on either side, so a text full
    of candidates costs a sort and not all pairs."""
    near = spans.select("*", _near("secret").alias("_secret"), _near("identifier").alias("_identifier"))
    linked = (F.when(F.col("part") == "identifier", F.col("_secret"))
              .when(F.col("part") == "secret", F.col("_identifier"))
              .otherwise(F.col("_secret") & F.col("_identifier")))
    return near.where(F.col("kind").isin(*STRONG) | linked).drop("_secret", "_identifier")


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every document; spans is an array of (first, order, kind, last) in text
    order, in code points with ``last`` exclusive. Null and empty texts have no spans; rows with
    equal ids are searched separately."""
    spark = docs.sparkSession
    path = fresh_path(spark, "credential-cuts")
    docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col),
                *[_cuts(F.col(text_col), kind).alias(kind) for kind in KINDS]).write.parquet(path)
    rows = spark.read.parquet(path)
    spans = link_parts(_spans(rows)).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("first", "order", "kind", "last"))).alias("spans"))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row", id_col).join(spans, "row", "left").select(id_col, F.coalesce("spans", empty).alias("spans"))


def credential_report(docs: DataFrame) -> DataFrame:
    """Per document: how many strong spans of each kind, a digest of them, and all spans as
    ``kind:first:last``, comma-joined."""
    found = find_credentials(docs)
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["first"].cast("string"), s["last"].cast("string"))), ",")
    return found.select("doc_id", *[count(kind) for kind in STRONG], F.sha2(joined(strong), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
