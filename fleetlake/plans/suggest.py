"""Maker suggestions for labels the rules leave unclassified.

The rules decide makers; this job only helps maintain them.  It learns from the labels the
rules do classify: each label is split into tokens (on ``/`` and white space), and each
token gets a distribution over makers weighted by the Bronze lines carrying it.  Tokens
shared by many labels (``FLEX``, ``1.0``) say little, so each token's vote is weighted by its
inverse label frequency.  An unclassified label is scored against every maker its tokens
have been seen with, and the best maker is suggested with its share of the total score as
confidence.

All work runs on distinct labels (lines are pre-aggregated per raw label), and the token
tables are aggregates, so the cost follows the label vocabulary, not the fleet rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import normalize_text
from fleetlake.operators.dimensions import classify_by_rules
from fleetlake.sources.tables import FleetTables

TOKEN_SPLIT = r"[/\s]+"


def label_tokens(labels: DataFrame, label: str = "label") -> DataFrame:
    """Distinct (label, token) pairs; empty tokens dropped."""
    tokens = labels.select(label, F.explode(F.split(F.col(label), TOKEN_SPLIT)).alias("token"))
    return tokens.where(F.length("token") > 0).distinct()


def suggest_makers(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Score makers for each target label from a training set of classified labels.

    ``training``: ``label, maker, lines``; ``targets``: ``label, lines``.  Returns one row
    per target label that shares at least one token with the training labels:
    ``label, suggested, confidence, score, runner_up``.
    """
    train_tokens = label_tokens(training).join(training, "label")
    n_labels = training.select(F.count_distinct("label")).scalar()
    token_df = train_tokens.groupBy("token").agg(F.count_distinct("label").alias("__df"))
    token_maker = train_tokens.groupBy("token", "maker").agg(F.sum("lines").alias("__w"))
    token_total = token_maker.groupBy("token").agg(F.sum("__w").alias("__wt"))
    evidence = (
        token_maker.join(token_total, "token")
        .join(token_df, "token")
        .select(
            "token",
            "maker",
            (
                F.col("__w") / F.col("__wt") * F.log(F.lit(1.0) + n_labels / F.col("__df"))
            ).alias("__vote"),
        )
    )
    scores = (
        label_tokens(targets)
        .join(evidence, "token")
        .groupBy("label", "maker")
        .agg(F.sum("__vote").alias("score"))
    )
    w = Window.partitionBy("label").orderBy(F.col("score").desc(), F.col("maker").asc())
    ranked = scores.withColumn("__rank", F.row_number().over(w)).withColumn(
        "__total", F.sum("score").over(Window.partitionBy("label"))
    ).withColumn("runner_up", F.lead("maker").over(w))
    best = ranked.where(F.col("__rank") == 1)
    return best.select(
        "label",
        F.col("maker").alias("suggested"),
        (F.col("score") / F.col("__total")).alias("confidence"),
        "score",
        "runner_up",
    )


def labelled_vocabulary(t: FleetTables) -> DataFrame:
    """Distinct normalised labels with their Bronze line count and rule maker (or null)."""
    per_raw = (
        t.fleet_bronze.where(F.col("marca_modelo").isNotNull())
        .groupBy(F.col("marca_modelo").alias("raw"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    per_label = (
        per_raw.select(normalize_text("raw").alias("label"), "lines")
        .groupBy("label")
        .agg(F.sum("lines").alias("lines"))
    )
    makers = classify_by_rules(per_label.select("label"), t.dim_montadoras, label="label", out="maker")
    return per_label.join(makers, "label", "left")


def maker_suggestion(spark: SparkSession, root: str) -> DataFrame:
    """Suggested maker for every unclassified normalised label, learned from classified ones.

    Columns: ``marca_modelo, lines, suggested_montadora, confidence, runner_up``; a label
    sharing no token with any classified label gets a null suggestion.
    """
    vocab = labelled_vocabulary(FleetTables(spark, root))
    training = vocab.where(F.col("maker").isNotNull())
    targets = vocab.where(F.col("maker").isNull()).select("label", "lines")
    suggestions = suggest_makers(training, targets)
    return targets.join(suggestions, "label", "left").select(
        F.col("label").alias("marca_modelo"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("suggested").alias("suggested_montadora"),
        "confidence",
        "runner_up",
    )
