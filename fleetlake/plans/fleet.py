"""Fleet jobs over one snapshot (or a snapshot and its predecessor).

Each job takes the Spark session and the data folder holding the landed tables, picks the
release (default: the latest published) and returns a lazy ``DataFrame``.  Silver is built
by :mod:`fleetlake.plans.silver`; the Gold-style tables come from :mod:`fleetlake.plans.gold`
and :mod:`fleetlake.operators.metrics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.contracts import ContractError
from fleetlake.operators.contracts import check_containment as containment_check
from fleetlake.operators.metrics import (
    delta_by_side,
    grand_total,
    group_total,
    share_of_total,
    top_within,
    weighted_mean,
    weighted_quantiles,
)
from fleetlake.plans import gold
from fleetlake.plans.releases import (
    Release,
    get_release,
    latest_release,
    predecessor_release,
)
from fleetlake.plans.silver import (
    check_dimensions,
    conform_lines,
    required_field_counts,
    silver_rows,
)
from fleetlake.session import scratch_dir
from fleetlake.sources.sinks import write_snapshot
from fleetlake.sources.tables import FleetTables


def pick_release(t: FleetTables, release_id: int | None) -> Release:
    releases = t.fleet_releases
    return get_release(releases, release_id) if release_id is not None else latest_release(releases)


def pick_previous(t: FleetTables, current: Release, previous_id: int | None) -> Release | None:
    if previous_id is not None:
        return get_release(t.fleet_releases, previous_id)
    return predecessor_release(t.fleet_releases, current)


def release_silver(t: FleetTables, release: Release) -> DataFrame:
    """Checked Silver rows of one release (its own snapshot year)."""
    lines = t.fleet_bronze.where(F.col("release_id") == F.lit(release.release_id))
    return silver_rows(
        lines, t.dim_uf, t.dim_montadoras, release.snapshot_year, f"release {release.release_id}"
    )


def _silver(spark: SparkSession, root: str, release_id: int | None) -> DataFrame:
    t = FleetTables(spark, root)
    return release_silver(t, pick_release(t, release_id))


def pair_silver(t: FleetTables, current: Release, previous: Release) -> DataFrame:
    """Silver rows of two releases in one plan, with ``is_current`` telling them apart.

    One Bronze scan, one label dictionary and one per-release check serve both sides;
    each side keeps its own snapshot year.  Fails when either release's Silver would.
    """
    n_rules = check_dimensions(t.dim_uf, t.dim_montadoras)
    ids = [current.release_id, previous.release_id]
    lines = t.fleet_bronze.where(F.col("release_id").isin(ids))
    checks = required_field_counts(lines, ["release_id"]).select("release_id", "fails_required")
    seen = {r["release_id"]: r["fails_required"] for r in checks.collect()}
    bad = [i for i in ids if seen.get(i, True)]
    if bad:
        raise ContractError(f"releases {bad}: a required column is empty or missing")
    year = F.when(
        F.col("release_id") == F.lit(current.release_id), F.lit(current.snapshot_year)
    ).otherwise(F.lit(previous.snapshot_year))
    rows = conform_lines(lines, t.dim_uf, t.dim_montadoras, year, n_rules, keep=["release_id"])
    if current.release_id == previous.release_id:  # the same rows stand on both sides
        flag = F.explode(F.array(F.lit(True), F.lit(False)))
    else:
        flag = F.col("release_id") == F.lit(current.release_id)
    return rows.withColumn("is_current", flag).withColumn("vehicles", F.col("quantidade_veiculos"))


def _tagged(spark, root, release_id, previous_id) -> DataFrame:
    t = FleetTables(spark, root)
    cur = pick_release(t, release_id)
    prev = pick_previous(t, cur, previous_id)
    if prev is None:
        raise ValueError(f"release {cur.release_id} has no predecessor period")
    return pair_silver(t, cur, prev)


# --- Silver and the Gold tables -------------------------------------------------------------

def silver_conform(
    spark: SparkSession, root: str, release_id: int | None = None, warehouse: str | None = None
) -> DataFrame:
    """Write the seven-column Silver snapshot of a release and return the stored rows.

    The snapshot is the partition ``dataset=/snapshot=`` of ``<warehouse>/silver`` (by default a
    new folder); a snapshot that is already there is refused, not overwritten. Rows whose model
    still contains the maker's name are reported in the same partition of
    ``<warehouse>/containment`` and do not fail the job.
    """
    t = FleetTables(spark, root)
    release = pick_release(t, release_id)
    out = warehouse or scratch_dir(spark, "silver")
    at = release.dataset, release.snapshot
    rows = spark.read.parquet(write_snapshot(release_silver(t, release), f"{out}/silver", *at))
    report = containment_check(rows, "modelo", "montadora", "quantidade_veiculos")
    write_snapshot(report, f"{out}/containment", *at)
    return rows


def state_profile(spark: SparkSession, root: str, release_id: int | None = None) -> DataFrame:
    """Gold ``perfil_frota_uf``: vehicles and weighted mean age per state."""
    return gold.state_profile(gold.measures(_silver(spark, root, release_id)))


def municipal_maturity(spark: SparkSession, root: str, release_id: int | None = None) -> DataFrame:
    """Gold ``maturidade_municipal``: vehicles and weighted mean age per municipality."""
    return gold.municipal_maturity(gold.measures(_silver(spark, root, release_id)))


def maker_share(spark: SparkSession, root: str, release_id: int | None = None) -> DataFrame:
    """Gold ``penetracao_montadoras``: each maker's vehicles and share of the fleet."""
    return gold.maker_share(gold.measures(_silver(spark, root, release_id)))


def model_share(spark: SparkSession, root: str, release_id: int | None = None) -> DataFrame:
    """Gold ``penetracao_modelos``: each model's vehicles and individual share."""
    return gold.model_share(gold.measures(_silver(spark, root, release_id)))


def model_concentration(spark: SparkSession, root: str, release_id: int | None = None) -> DataFrame:
    """Gold ``concentracao_modelos``: the Pareto curve of models."""
    return gold.model_concentration(gold.measures(_silver(spark, root, release_id)))


def snapshot_delta(
    spark: SparkSession, root: str, release_id: int | None = None, previous_id: int | None = None
) -> DataFrame:
    """Gold ``proxy_emplacamento``: per-state stock change against the predecessor."""
    rows = _tagged(spark, root, release_id, previous_id).where(F.col("uf").isNotNull())
    return delta_by_side(rows, ["uf"], F.col("is_current")).orderBy("uf")


# --- further snapshot analytics -----------------------------------------------------------

def _vehicles(silver: DataFrame) -> DataFrame:
    return silver.withColumn("vehicles", F.col("quantidade_veiculos"))


def maker_age_profile(spark: SparkSession, root: str, release_id: int | None = None) -> DataFrame:
    """Vehicles and vehicle-weighted mean age per maker, oldest fleets first.

    All Silver rows count (null states included); as in the state profile, rows with an
    unknown age add weight to the denominator only and the mean is null for a zero total.
    """
    m = gold.measures(_silver(spark, root, release_id))
    return weighted_mean(m, ["montadora"]).orderBy(
        F.col("idade_media").desc_nulls_last(), F.col("montadora").asc()
    )


def maker_share_by_state(spark: SparkSession, root: str, release_id: int | None = None) -> DataFrame:
    """Each maker's vehicles and share within each state's fleet."""
    s = _vehicles(_silver(spark, root, release_id)).where(F.col("uf").isNotNull())
    return share_of_total(group_total(s, ["uf", "montadora"]), within=["uf"])


def top_models_by_state(
    spark: SparkSession, root: str, release_id: int | None = None, top: int = 10
) -> DataFrame:
    """The ``top`` models by vehicles in each state with their share of the state's fleet."""
    s = _vehicles(_silver(spark, root, release_id)).where(F.col("uf").isNotNull())
    shares = share_of_total(group_total(s, ["uf", "modelo"]), within=["uf"])
    ranked = top_within(
        shares, ["uf"], [F.col("total_veiculos").desc(), F.col("modelo").asc()], top,
        rank_out="ranking_modelo",
    )
    return ranked.select(
        "uf", "ranking_modelo", "modelo", "total_veiculos", "participacao_pct"
    )


def oldest_municipalities_by_state(
    spark: SparkSession, root: str, release_id: int | None = None, top: int = 5
) -> DataFrame:
    """The ``top`` municipalities with the oldest fleet (weighted mean age) per state."""
    m = gold.measures(_silver(spark, root, release_id))
    maturity = gold.municipal_maturity(m).where(F.col("idade_media").isNotNull())
    ranked = top_within(
        maturity,
        ["uf"],
        [F.col("idade_media").desc(), F.col("municipio").asc_nulls_last()],
        top,
        rank_out="ranking",
    )
    return ranked.select("uf", "ranking", "municipio", "total_veiculos", "idade_media")


def age_distribution_by_state(spark: SparkSession, root: str, release_id: int | None = None) -> DataFrame:
    """Vehicles by exact age within each state (null age is its own row) and its share."""
    s = _vehicles(_silver(spark, root, release_id)).where(F.col("uf").isNotNull())
    return share_of_total(group_total(s, ["uf", "idade_veiculo"]), within=["uf"])


def fleet_by_manufacture_year(spark: SparkSession, root: str, release_id: int | None = None) -> DataFrame:
    """National vehicles by year of manufacture with each year's share of the fleet."""
    s = _vehicles(_silver(spark, root, release_id))
    totals = group_total(s, ["ano_fabricacao"])
    return share_of_total(totals, grand=grand_total(totals, "total_veiculos"))


def model_share_within_maker(spark: SparkSession, root: str, release_id: int | None = None) -> DataFrame:
    """Each (maker, model)'s vehicles and share within its maker's fleet."""
    s = _vehicles(_silver(spark, root, release_id))
    return share_of_total(group_total(s, ["montadora", "modelo"]), within=["montadora"])


def municipal_delta(
    spark: SparkSession, root: str, release_id: int | None = None, previous_id: int | None = None
) -> DataFrame:
    """Stock change per (state, municipality) against the predecessor; new groups count
    wholly as inflow and groups only in the predecessor are omitted."""
    rows = _tagged(spark, root, release_id, previous_id).where(F.col("uf").isNotNull())
    return delta_by_side(rows, ["uf", "municipio"], F.col("is_current"))


def maker_delta(
    spark: SparkSession, root: str, release_id: int | None = None, previous_id: int | None = None
) -> DataFrame:
    """Stock change per maker; makers found only in the predecessor are kept."""
    rows = _tagged(spark, root, release_id, previous_id)
    return delta_by_side(rows, ["montadora"], F.col("is_current"), keep="either")


def silver_snapshot_compare(
    spark: SparkSession, root: str, release_id: int | None = None, previous_id: int | None = None
) -> DataFrame:
    """Finest-grain change between two snapshots: added, removed and changed groups."""
    rows = _tagged(spark, root, release_id, previous_id)
    keys = ["uf", "municipio", "montadora", "modelo", "ano_fabricacao"]
    return delta_by_side(rows, keys, F.col("is_current"), keep="changed")


def approx_age_quantiles_by_state(
    spark: SparkSession, root: str, release_id: int | None = None
) -> DataFrame:
    """Vehicle-weighted median and 90th-percentile age per state.

    Computed exactly from a (state, age) histogram, so it is within any stated rank error.
    """
    s = _silver(spark, root, release_id).where(
        F.col("uf").isNotNull()
        & F.col("idade_veiculo").isNotNull()
        & (F.col("quantidade_veiculos") > 0)
    )
    q = weighted_quantiles(
        s, ["uf"], "idade_veiculo", "quantidade_veiculos", {"idade_p50": 0.5, "idade_p90": 0.9}
    )
    return q.select("uf", F.col("idade_p50").cast("int"), F.col("idade_p90").cast("int"))


def approx_distinct_models_by_state(
    spark: SparkSession, root: str, release_id: int | None = None, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct model names per state (HyperLogLog++, relative error ``rsd``)."""
    s = _silver(spark, root, release_id).where(F.col("uf").isNotNull())
    return s.groupBy("uf").agg(
        F.approx_count_distinct("modelo", rsd).cast("bigint").alias("modelos")
    )


def check_containment(
    spark: SparkSession, root: str, release_id: int | None = None, mode: str = "report"
) -> DataFrame:
    """Silver rows whose model still contains the maker's name; ``mode='fail'`` raises."""
    s = _silver(spark, root, release_id)
    return containment_check(s, "modelo", "montadora", "quantidade_veiculos", mode).select(
        "montadora", "modelo", "lines", "vehicles"
    )
