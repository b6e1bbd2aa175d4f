"""How far the sources of a language differ in the words that they use.

The texts are cut and counted in Arrow's compute functions, so no term becomes a Python object.
Each batch gives partial counts by language, source and term; these are merged by term, and the
table of merged counts is cut into shards of terms. A shard compares all sources of its language
on its terms at once, and the divergences are sums over the shards.

Shares are whole numbers of billionths, so that sums do not depend on their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.rows import read, text_slices
from fleetlake.session import stage

#: What stands between terms: ASCII characters other than letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A share is 1 + floor(SCALE * (count + PRIOR) / (all counts + PRIOR * terms)).
SCALE, PRIOR = 1_000_000_000, 5
#: Bytes of text that are cut into terms at once, and sources times terms that a shard compares.
COUNTED_BYTES, SHARD_CELLS = 16 << 20, 1 << 15


def term_counts(documents: DataFrame) -> DataFrame:
    """Partial counts by lang, source and term: ``occurrences``, and ``documents`` with the term.

    Several rows may speak of one term; they add up. No column may be null.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, COUNTED_BYTES):
            lower = pc.ascii_lower(batch.column("text"))
            split = pc.split_pattern_regex(lower, BETWEEN_TERMS)
            terms = split.flatten()
            filled = pc.greater(pc.binary_length(terms), 0)
            terms = terms.filter(filled).dictionary_encode()
            texts = pc.list_parent_indices(split).filter(filled)
            found = pa.table({"text": texts, "term": terms.indices})
            found = found.group_by(["text", "term"], use_threads=False)
            found = found.aggregate([([], "count_all")])
            for name in ("lang", "source"):
                found = found.append_column(name, batch.column(name).take(found["text"]))
            found = found.group_by(["lang", "source", "term"], use_threads=False)
            found = found.aggregate([("count_all", "sum"), ("count_all", "count")])
            found = found.set_column(2, "term", terms.dictionary.take(found["term"]))
            yield from found.rename_columns(
                ["lang", "source", "term", "occurrences", "documents"]
            ).to_batches()

    return documents.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, occurrences long, documents long"
    )


def share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a count in billionths; exact for counts of any size."""
    return F.expr(
        f"1 + ({SCALE} * (cast({count} as decimal(24, 0)) + {PRIOR})) div ({total} + {PRIOR} * {terms})"
    )


def compare_shard(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language, over one shard of its terms.

    ``shares`` has the share of each term in each source that uses it, ``sources`` the share of
    an absent term in every source.
    """
    names = sources["source"].combine_chunks()
    terms = shares["term"].combine_chunks().dictionary_encode()
    table = np.repeat(sources["absent"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    places = pc.index_in(shares["source"].combine_chunks(), value_set=names)
    table[places.to_numpy(), terms.indices.to_numpy()] = shares["share"].to_numpy()
    apart = np.stack([np.abs(table - row).sum(axis=1) for row in table])
    source, item = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table(
        {
            "lang": pc.take(sources["lang"].combine_chunks(), pa.array(source)),
            "source": names.take(pa.array(source)),
            "item": names.take(pa.array(item)),
            "value": apart[source, item],
        }
    )


def source_divergence(documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """What sets each source of a language apart: lang, source, part, item, value, rank.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. A language keeps
    the terms that ``least_documents`` of its documents hold. Part ``pair`` ranks the other
    sources of the language by the summed differences of the shares of all kept terms; part
    ``term`` lists the ``top`` terms whose share in the source exceeds the one in the language
    most. Equal values rank by item.

    A null text, lang or source counts as an empty one. A source without terms is compared too; a
    language without kept terms has only differences of 0. Repeated rows count again and other
    columns are ignored.
    """
    documents = documents.select(
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")]
    )
    by_source = (
        term_counts(documents)
        .groupBy("lang", "source", "term")
        .agg(F.sum("occurrences").alias("count"), F.sum("documents").alias("documents"))
    )
    kept = stage(
        by_source.groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("count").alias("lang_count"),
            F.collect_list(F.struct("source", "count")).alias("sources"),
        )
        .where(F.col("documents") >= least_documents),
        "term-counts",
    )
    counts = kept.select("lang", "term", "lang_count", F.inline("sources"))
    langs = kept.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total")
    )
    sources = stage(
        documents.select("lang", "source")
        .distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .withColumn("shards", F.ceil(F.count("*").over(Window.partitionBy("lang")) * F.col("terms") / SHARD_CELLS))
        .na.fill(0, ["total", "terms", "lang_total"])
        .na.fill(1, ["shards"]),
        "term-sources",
    )
    shares = counts.join(sources, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        share("count", "total", "terms").alias("share"),
        share("lang_count", "lang_total", "terms").alias("lang_share"),
        F.expr("pmod(xxhash64(term), shards)").alias("shard"),
    )
    absent = F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(0)
    everywhere = sources.select(
        "lang",
        "source",
        absent.alias("absent"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
    )
    pairs = (
        shares.groupBy("lang", "shard")
        .cogroup(everywhere.groupBy("lang", "shard"))
        .applyInArrow(compare_shard, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    terms = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), F.expr("share - lang_share").alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.select("*", F.lit("pair").alias("part"), ranked).select(columns)
    terms = terms.select("*", F.lit("term").alias("part"), ranked).select(columns)
    return pairs.union(terms.where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of the documents."""
    return source_divergence(read(spark, folder, "documents"))
