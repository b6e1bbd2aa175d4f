"""URL filter: host and path rules first, and a learned model for every URL they leave open.

The model is a logistic regression on hashed character n-grams of host and path. It learns from a
small labelled table of URLs, so that hosts and paths that look like the blocked ones are blocked too.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetlake.llm.labelled_urls import labelled_urls
from fleetlake.llm.rows import read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host, path, verdict). A rule holds for its host and all subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case (A-Z).

    Empty for a null URL and for one without ``://``.
    """
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule (host and path together) that fits, as struct(rule, verdict), or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def grams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4)) -> Column:
    """All character n-grams of host and path, marked with the part they come from.

    Both parts have a mark at either end, so that a gram tells a host's ending from its middle.
    """

    def of(part: str, text: Column, size: int) -> Column:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.concat(F.lit(part), marked.substr(start, F.lit(size)))
        )

    return F.concat(*[of(part, text, n) for part, text in (("h", host), ("p", path)) for n in sizes])


def gram_buckets(host: Column, path: Column, buckets: int) -> Column:
    """The distinct hash buckets of the n-grams, in ascending order."""
    hashed = F.transform(
        grams(host, path), lambda gram: F.pmod(F.xxhash64(gram), F.lit(buckets)).cast("int")
    )
    return F.array_sort(F.array_distinct(hashed))


def learn_weights(labelled: DataFrame, buckets: int, regularisation: float) -> tuple[list[float], float]:
    """The weight of each bucket and the intercept, from rows with ``url`` and ``verdict``.

    If there are no rows or all have one verdict, only the intercept speaks.
    """
    table = labelled.select(
        (F.col("verdict") == "block").cast("double").alias("label"),
        gram_buckets(host_of(F.col("url")), path_of(F.col("url")), buckets).alias("indices"),
    ).where(F.col("label").isNotNull())
    share = table.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return [0.0] * buckets, 1.0 if share else -1.0
    # A sparse vector is stored as its kind (0), size, indices and values.
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(buckets).alias("size"),
        "indices",
        F.transform("indices", lambda _: F.lit(1.0)).alias("values"),
    )
    features = F.from_json(
        F.to_json(F.struct(vector.alias("features"))), StructType([StructField("features", VectorUDT())])
    )
    model = LogisticRegression(regParam=regularisation, maxIter=60, standardization=False).fit(
        table.select("label", features["features"].alias("features"))
    )
    return model.coefficients.toArray().tolist(), model.intercept


def filter_urls(
    urls: DataFrame,
    labelled: DataFrame,
    rules=RULES,
    buckets: int = 1 << 13,
    regularisation: float = 1e-3,
) -> DataFrame:
    """Judge every row of ``urls`` (an id column first, then ``url``).

    Returns the id, host, path, ``rule`` (null if none fits), ``block_probability`` of the
    model and ``verdict``. The model learns from all rows of ``labelled``, a small table of
    ``url`` and ``verdict`` (``block`` or ``allow``; rows without one are left out). If all have
    one verdict, it gives that verdict; if there are none, it allows everything.
    """
    weights, intercept = learn_weights(labelled, buckets, regularisation)
    # The weights are one constant of the plan: tasks need neither a model object nor a join.
    constant = F.split(F.lit(",".join(f"{weight:.6g}" for weight in weights)), ",").cast("array<double>")
    key = F.col(f"`{urls.columns[0]}`")
    judged = urls.select(
        key, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    evidence = F.aggregate(
        gram_buckets(F.col("host"), F.col("path"), buckets),
        F.lit(float(intercept)),
        lambda total, bucket: total + F.get(constant, bucket),
    )
    by_model = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return judged.withColumn("block_probability", 1 / (1 + F.exp(-evidence))).select(
        key,
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), by_model).alias("verdict"),
        "block_probability",
    )


def labelled_table(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with this package, as ``url`` and ``verdict``."""
    lines = "\n".join(f"{verdict} {url}" for url, verdict in labelled_urls())
    rows = spark.range(1).select(F.explode(F.split(F.lit(lines), "\n")).alias("line"))
    verdict, url = (F.split("line", " ")[i] for i in range(2))
    return rows.select(url.alias("url"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(read(spark, folder, "pages").select("page_id", "url"), labelled_table(spark))
