"""How the fleet changes over many snapshots: one table of validity periods, and survival curves.

A municipality's vehicles of one model and year often stay the same for months.  The timeline stores
such a stretch once, with its first and last snapshot, instead of one full copy of Silver per month,
and any snapshot can be restored from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.plans.history import all_release_silver
from fleetlake.plans.refresh import replayed_commits
from fleetlake.session import scratch_dir, spread, stage
from fleetlake.sources.sinks import write_table
from fleetlake.sources.tables import FleetTables

GROUP = ["uf", "municipio", "montadora", "modelo", "ano_fabricacao"]


def group_sums(silver: DataFrame, by: list[str]) -> DataFrame:
    """Vehicles per ``by`` and group; null counts are skipped, and a group of nulls has 0."""
    total = F.coalesce(F.sum("quantidade_veiculos"), F.lit(0)).cast("bigint")
    return silver.groupBy(*by, *GROUP).agg(total.alias("quantidade_veiculos"))


def validity_periods(sums: DataFrame) -> DataFrame:
    """Fold the sums of all snapshots into periods in which a group keeps the same sum.

    ``sums`` has one row per ``dataset``, ``snapshot`` and group, and ``position``, the snapshot's
    number among its dataset's.  A snapshot without the group ends a period, as does another sum.
    """
    # One group has a row per snapshot at most, so no window grows with the fleet.
    in_order = Window.partitionBy("dataset", *GROUP).orderBy("position")
    goes_on = (F.lag("position").over(in_order) == F.col("position") - 1) & (
        F.lag("quantidade_veiculos").over(in_order) == F.col("quantidade_veiculos")
    )
    starts = sums.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    return (
        starts.withColumn("period", F.sum("starts").over(in_order))
        .groupBy("dataset", *GROUP, "quantidade_veiculos", "period")
        .agg(
            F.min("snapshot").alias("valid_from"),
            F.max("snapshot").alias("valid_to"),
            F.count("*").alias("snapshots"),
        )
        .drop("period")
    )


def restore_snapshot(timeline: DataFrame, dataset: str, snapshot: str) -> DataFrame:
    """The groups and sums of one committed snapshot, from the stored timeline."""
    valid = (F.col("valid_from") <= snapshot) & (F.col("valid_to") >= snapshot)
    return timeline.where((F.col("dataset") == dataset) & valid).select(*GROUP, "quantidade_veiculos")


def silver_timeline(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the Silver of all snapshots as validity periods under ``folder`` and read it back.

    The snapshots are those that a replay of all releases commits.  One row per group of
    state, municipality, maker, model and year and per period, with ``valid_from`` and ``valid_to`` (the
    first and last snapshot with that sum) and the number of ``snapshots`` between them.
    """
    t = FleetTables(spark, root)
    names = sorted((c.release.dataset, c.release.snapshot, c.release.release_id) for c in replayed_commits(t))
    places = spark.createDataFrame(
        [(release, dataset, snapshot, i) for i, (dataset, snapshot, release) in enumerate(names)],
        "release_id long, dataset string, snapshot string, position int",
    )
    # Dealt out by group once: the sums and the periods both need the lines of a group together.
    silver = spread(all_release_silver(t, only=places), GROUP, t.fleet_bronze.count())
    sums = group_sums(silver, ["release_id"]).join(F.broadcast(places), "release_id")
    path = f"{(folder or scratch_dir(spark, 'timeline')).rstrip('/')}/silver_timeline"
    write_table(validity_periods(sums), path, partition_by=["dataset"])
    columns = [*GROUP, "quantidade_veiculos", "valid_from", "valid_to", "snapshots"]
    return spark.read.parquet(path).select(*columns)


def survival(cohorts: DataFrame) -> DataFrame:
    """Survival curves from ``period`` (in months), ``snapshot_year``, ``montadora``, ``ano_fabricacao``
    and ``frota``, the cohort's vehicles in that period.

    Vehicles of one maker and year are followed from each period to the one twelve months later.
    ``retencao`` is the share of an age that is still there, and ``sobrevivencia`` the product of these
    shares from age 1 on, null from the first age on that nobody has.
    """
    periods = cohorts.select(F.col("period").alias("later")).distinct()
    earlier = (
        cohorts.withColumn("later", F.col("period") + 12)
        .join(periods, "later", "left_semi")
        .withColumn("idade", F.col("snapshot_year").cast("bigint") - F.col("ano_fabricacao"))
        .where("idade >= 1")
        .select("later", "montadora", "ano_fabricacao", "idade", "frota")
    )
    after = cohorts.select(
        F.col("period").alias("later"), "montadora", "ano_fabricacao", F.col("frota").alias("frota_depois")
    )
    ages = (
        earlier.join(after, ["later", "montadora", "ano_fabricacao"], "left")
        .groupBy("montadora", "idade")
        .agg(
            F.sum("frota").alias("frota_inicial"),
            F.coalesce(F.sum("frota_depois"), F.lit(0)).cast("bigint").alias("frota_final"),
        )
        .where("frota_inicial > 0")
        .withColumn("retencao", F.col("frota_final") / F.col("frota_inicial"))
    )
    younger = Window.partitionBy("montadora").orderBy("idade")
    so_far = younger.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    no_gap = F.row_number().over(younger) == F.col("idade")
    return ages.withColumn("sobrevivencia", F.when(no_gap, F.product("retencao").over(so_far)))


def maker_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long each maker's vehicles stay on the road: retention and survival by age.

    Each period counts with its earliest published release.  Cohorts under one year of age are
    left out, as they are still being registered.
    """
    t = FleetTables(spark, root)
    first = Window.partitionBy("snapshot_year", "snapshot_month").orderBy("published_at", "release_id")
    releases = (
        t.fleet_releases.withColumn("place", F.row_number().over(first))
        .where("place = 1")
        .select(
            "release_id",
            "snapshot_year",
            (F.col("snapshot_year") * 12 + F.col("snapshot_month")).alias("period"),
        )
    )
    silver = all_release_silver(t, only=releases).where("ano_fabricacao IS NOT NULL")
    total = F.coalesce(F.sum("quantidade_veiculos"), F.lit(0)).cast("bigint")
    cohorts = silver.groupBy("release_id", "montadora", "ano_fabricacao").agg(total.alias("frota"))
    return survival(stage(cohorts.join(releases, "release_id").drop("release_id"), "cohorts"))
