"""Vehicles per release and canonical state, kept current while Bronze lines land.

Bronze lines are read as a file stream.  Each micro-batch goes through Silver's row rules: its
distinct labels and state spellings are looked up once, and its vehicles are summed by release and state.  The
sums are stored under the number of the batch, so a batch that is replayed after a failure
replaces its own sums and no line counts twice.  The totals are the sums of all batches; late
correction lines are in the batch that they land in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.numeric import parse_integral
from fleetlake.functions.text import normalize_text, word_bounded_pattern
from fleetlake.operators.cleaning import normalize_columns
from fleetlake.operators.dimensions import lookup_canonical
from fleetlake.plans.silver import check_dimensions, non_empty_lines
from fleetlake.session import scratch_dir, stage
from fleetlake.sources.tables import read_stream, read_table, table_path


def totals_by_state(lines: DataFrame, dim_uf: DataFrame, rules: DataFrame) -> DataFrame:
    """(release_id, uf, total_veiculos) over the lines that Silver keeps."""
    patterns = rules.select(word_bounded_pattern("padrao_match").alias("__pattern"))
    labels = lines.select("marca_modelo").distinct().select("marca_modelo", normalize_text("marca_modelo").alias("__label"))
    known = labels.join(patterns, F.regexp_like(F.col("__label"), F.col("__pattern"))).select("marca_modelo").distinct()
    spellings = lines.select("uf").distinct().select(F.col("uf").alias("__raw_uf"), normalize_text("uf").alias("__uf_norm"))
    states = lookup_canonical(spellings, dim_uf, "__uf_norm", "uf", check_unique=False).where("uf IS NOT NULL")
    # Stored first, so that the planner knows their size and need not move the lines to join them.
    known, states = stage(known, "labels"), stage(states.select("__raw_uf", "uf"), "states")
    counted = non_empty_lines(lines).withColumnRenamed("uf", "__raw_uf").join(known, "marca_modelo")
    texts = normalize_columns(
        counted.join(states, "__raw_uf"), {"__count": "qtd_veiculos"}, keep=["release_id", "uf"]
    )
    rows = texts.select("release_id", "uf", parse_integral(F.col("__count"), "bigint").alias("__vehicles"))
    return (
        rows.groupBy("release_id", "uf")
        .agg(F.coalesce(F.sum("__vehicles"), F.lit(0)).cast("bigint").alias("total_veiculos"))
    )


def fleet_stream_totals(
    spark: SparkSession,
    root: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source_path: str | None = None,
) -> DataFrame:
    """Vehicles per release and canonical state, kept current by a stream over Bronze lines.

    Runs the stream over everything landed so far (late corrections count, nothing counts
    twice after a restart) and returns the current totals.

    ``source_path`` defaults to the data folder's ``fleet_bronze`` table; files added to it
    later are picked up by the next run from the same checkpoint.  A micro-batch takes files of
    1 GB together, or ``max_files_per_trigger`` files: the time that each batch needs to start and
    commit must not grow with the number of files.
    """
    dim_uf, rules = read_table(spark, root, "dim_uf"), read_table(spark, root, "dim_montadoras")
    check_dimensions(dim_uf, rules)
    bronze_path = source_path or table_path(root, "fleet_bronze")
    out = output_dir or scratch_dir(spark, "fleet-totals")
    ckpt = checkpoint_dir or f"{out}/_checkpoint"

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = totals_by_state(batch, dim_uf, rules)
        sums.write.mode("overwrite").parquet(f"{out}/sums/batch={batch_id}")

    query = (
        read_stream(spark, bronze_path, max_files_per_trigger)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return (
        spark.read.parquet(f"{out}/sums")
        .groupBy("release_id", "uf")
        .agg(F.sum("total_veiculos").alias("total_veiculos"))
    )
