"""Mixing sources to target weights by systematic sampling.

Every source gets a target in words. A document's expected number of copies is its source's
target over the source's size. The documents of a source stand in a row; their expected copies
are summed up along it from one random offset, and a document is taken once for each whole
number that the sum passes at its place.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import packed, ranked, read, words
from fleetlake.session import stage

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Random offsets that are drawn for a source.
OFFSETS = 64


def targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, with no target above ``most`` times its source's size.

    What a full source can't take is shared again by weight among the others.
    """
    shares, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            shares[i] = float(most * sizes[i]) if full else unit * weights[i]
            left -= shares[i]
        open_ = open_ - full if full else set()
    return shares


def with_copies(rows: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with doc_id, source and size.

    Sources weigh WEIGHTS in turn, in the order of their names, null last; together they keep
    the size of all rows. Documents stand in the order of their size, so that each size is taken
    at the same rate and a source's words come near its target; of OFFSETS random offsets, each
    source takes the one that comes nearest. The table of sources goes
    through the driver: one row each, as in any mixing configuration.
    """
    spark = rows.sparkSession
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in found]
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(found))]
    table = spark.createDataFrame(
        [
            (number, row["source"], row["size"], target)
            for number, (row, target) in enumerate(
                zip(found, targets(sizes, weights, sum(sizes), MOST_COPIES))
            )
        ],
        "source_no int, name string, source_size long, target double",
    )
    # Parts of a size class hold about 5,000 rows, so that no source is one task's work.
    parts = rows.count() // 100_000 + 1
    placed = stage(
        ranked(
            rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
            .drop("name")
            .withColumn("size_class", F.floor(8 * F.log2(F.col("size") + 1)))
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))),
            "source_no",
            ["size_class", "part"],
            ["size", "doc_id"],
        ).withColumn("rate", F.expr("if(source_size > 0, target / source_size, 0D)")),
        "source-places",
    )

    def copies(offset: Column) -> Column:
        passed = F.floor(F.col("rate") * (F.col("rank") + 1) + offset) - F.floor(
            F.col("rate") * F.col("rank") + offset
        )
        return F.least(passed, F.ceil("rate")).cast("int")

    drawn = [random.Random(seed + i).random() for i in range(OFFSETS)]
    missed = F.array(
        *[
            F.struct(F.abs(F.sum(copies(F.lit(u)) * F.col("size")) - F.first("target")), F.lit(u))
            for u in drawn
        ]
    )
    offsets = [
        (row["source_no"], row["best"][1])
        for row in placed.groupBy("source_no").agg(F.array_min(missed).alias("best")).collect()
    ]
    chosen = spark.createDataFrame(offsets, "source_no int, offset double")
    return (
        placed.join(F.broadcast(chosen), "source_no")
        .withColumn("copies", copies(F.col("offset")))
        .drop("size_class", "part", "rank", "rate", "offset", "source_no")
    )


def _sizes(documents: DataFrame) -> DataFrame:
    return stage(
        documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")),
        "source-sizes",
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """The documents, each as often as the mix takes it (0 to 3 times), columns unchanged.

    Rows that repeat a doc_id are taken alike, as often as the first of them.
    """
    copies = (
        with_copies(_sizes(documents))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.min("copies").alias("copies"))
        .where("copies > 0")
    )
    return (
        packed(documents)
        .join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")))
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    return with_copies(_sizes(read(spark, folder, "documents"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
    )
