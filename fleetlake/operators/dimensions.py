"""Dimension operators: canonical lookups and regex rule classification.

Lookups are left equi-joins against the active rows of a dimension.  Catalyst broadcasts
the dimension when its size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffle join otherwise (AQE splits skewed keys there).

Rule classification tests distinct labels, never fact rows, against the regular expressions of the
rules.  An index of short pieces of text leads from each label to the rules that it can match, so
the regex work does not grow with labels times rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import (
    collapse_spaces,
    remove_whole_word,
    strip_edges,
    word_bounded_pattern,
)
from fleetlake.operators.contracts import ContractError, assert_unique_key


def active_rows(dim: DataFrame, active: str = "ativo") -> DataFrame:
    """Rows whose active flag is true; false and null rows are ignored."""
    return dim.where(F.col(active) == F.lit(True))


def lookup_canonical(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    out: str,
    dim_key: str = "uf_original",
    dim_value: str = "uf_canonica",
    active: str = "ativo",
    check_unique: bool = True,
) -> DataFrame:
    """Add ``out`` = the active dimension value whose key equals ``df[key]`` exactly.

    Keys are compared as stored (case, accents and spaces matter).  A miss, a null key or a
    null dimension value gives a null ``out`` and the row is kept, so the row count is
    preserved.  With ``check_unique`` the job fails first if an active key repeats.
    """
    if check_unique:
        assert_unique_key(dim, dim_key, active)
    lookup = active_rows(dim, active).select(
        F.col(dim_key).alias("__lookup_key"), F.col(dim_value).alias("__lookup_value")
    )
    joined = df.join(lookup, F.col(key) == F.col("__lookup_key"), "left")
    return joined.drop("__lookup_key").withColumnRenamed("__lookup_value", out)


def validate_rules(
    rules: DataFrame, order: str = "rule_order", pattern: str = "padrao_match"
) -> int:
    """Fail on a repeated ``order`` or a pattern that is not a valid regex; return the count.

    Both checks run as one small aggregate over the rule table.
    """
    try:
        row = rules.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.col(order)).alias("distinct_orders"),
            F.count(F.col(order)).alias("orders"),
            F.count(F.when(F.regexp_like(F.lit(""), word_bounded_pattern(pattern)), 1)).alias(
                "empty_matches"
            ),
        ).first()
    except Exception as exc:  # invalid regex surfaces as a Spark error
        raise ContractError(f"a rule pattern is not a valid regular expression: {exc}") from exc
    if row["orders"] != row["n"] or row["distinct_orders"] != row["n"]:
        raise ContractError(f"rule column {order!r} must be non-null and unique")
    return int(row["n"])


def needed_grams(pattern: str) -> Column:
    """Pieces of two or three characters of which a text that matches the regex has at least one.

    One piece per branch of the pattern, from its longest stretch of plain characters.  Null when a
    branch has none, or when the pattern has parts that this reading doesn't cover (flags, nested
    groups, letters behind a backslash).
    """
    gap = "\x00"
    plain = F.col(pattern)
    for part in (r"\\[^\p{L}\p{N}]", r"\[[^\[\]]*\]", r"\([^()]*\)", r"(?s).\{[^{}]*\}", r"(?s).[?*]"):
        plain = F.regexp_replace(plain, part, gap)
    covered = ~F.contains(F.col(pattern), F.lit("(?")) & ~plain.rlike(r"[\\()\[\]{}]")
    grams = F.transform(
        F.split(plain, r"\|"),
        lambda branch: F.substring(
            F.array_max(
                F.transform(
                    F.split(branch, "[\x00.^$+?*]"),
                    lambda piece: F.struct(F.length(piece).alias("length"), piece.alias("piece")),
                )
            )["piece"],
            1,
            3,
        ),
    )
    return F.when(covered & F.forall(grams, lambda gram: F.length(gram) > 1), F.array_distinct(grams))


def text_grams(text: str) -> Column:
    """All pieces of two and three characters of a text, each once."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    twos = F.transform(places, lambda i: F.substring(text, i, F.lit(2)))
    threes = F.transform(places, lambda i: F.substring(text, i, F.lit(3)))
    return F.array_distinct(F.concat(twos, threes))


def rule_matches(labels: DataFrame, label: str, rules: DataFrame) -> DataFrame:
    """The labels with ``__maker`` and ``__order`` of every rule that matches, null if none does.

    Only distinct labels meet the rules.  An equi-join on short pieces of text finds the rules
    that a label can match at all, and only these run as regular expressions.  Rules that need no
    particular text meet every label.
    """
    prepared = rules.select(
        word_bounded_pattern("padrao_match").alias("__pattern"),
        F.col("montadora_canonica").alias("__maker"),
        F.col("rule_order").alias("__order"),
        needed_grams("padrao_match").alias("__grams"),
    )
    texts = labels.select(F.col(label).alias("__text")).distinct()
    matches = F.regexp_like(F.col("__text"), F.col("__pattern"))
    found = ["__text", "__maker", "__order"]
    indexed = prepared.withColumn("__gram", F.explode("__grams"))
    candidates = texts.withColumn("__gram", F.explode(text_grams("__text"))).join(indexed, "__gram")
    matched = candidates.where(matches).select(found).distinct()
    matched = matched.union(texts.join(prepared.where("__grams IS NULL"), matches).select(found))
    return labels.join(matched, F.col(label) == F.col("__text"), "left").drop("__text")


def classify_by_rules(
    labels: DataFrame,
    rules: DataFrame,
    label: str = "marca_modelo",
    out: str = "montadora",
    validate: bool = True,
) -> DataFrame:
    """Label each distinct ``label`` with the maker of the highest-order matching rule.

    ``rules`` has ``rule_order`` (unique, higher wins), ``padrao_match`` (a regex inserted
    verbatim between ``\\b`` word boundaries, so an ungrouped alternation binds each boundary
    to one branch only) and ``montadora_canonica``.  Matching is case-sensitive with Unicode
    word characters.  Labels no rule matches get a null ``out``.  ``labels`` should already
    be distinct; null labels are dropped.
    """
    if validate:
        validate_rules(rules)
    distinct = labels.select(label).where(F.col(label).isNotNull()).distinct()
    matched = rule_matches(distinct, label, rules)
    return matched.groupBy(label).agg(F.max_by("__maker", "__order").alias(out))


def extract_residual(
    df: DataFrame, label: str = "marca_modelo", maker: str = "montadora", out: str = "modelo"
) -> DataFrame:
    """Model name: delete the maker as a whole literal word, ``/`` to space, tidy spaces.

    The removed text is the canonical maker, not the text the rule matched, so an alias
    stays in the model (``'VT/CORSINO'`` under ``VOLTARA`` gives ``'VT CORSINO'``).
    """
    residual = collapse_spaces(
        strip_edges(F.translate(remove_whole_word(label, maker), "/", " "))
    )
    return df.withColumn(out, residual)
