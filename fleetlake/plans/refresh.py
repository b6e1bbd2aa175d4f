"""The refresh lifecycle: Gold for a snapshot, one incremental refresh, and a backfill.

A refresh takes fleet releases through the hash gate, snapshot naming, the rerun guard and
the predecessor search, writes Silver and Gold, and commits the load ledger **last**.  Until then
nothing that it wrote can be seen (:mod:`fleetlake.sources.warehouse`), so a crash at any point leaves
nothing half-committed and a rerun commits exactly once.

Deciding and doing are separate.  The decision walks the releases in publication order
against the ledger entries of their datasets — one small row per load — because each decision
depends on the commits before it.  The work for every release that commits is then done in
a handful of Spark jobs, whatever the number of releases: one Silver write for all of them,
one roll-up, one write per Gold table and one commit.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.contracts import ContractError
from fleetlake.plans import gold
from fleetlake.plans.fleet import pair_silver, pick_previous, pick_release, release_silver
from fleetlake.plans.releases import Release
from fleetlake.plans.silver import (
    SILVER_COLUMNS,
    SILVER_CONTRACT,
    check_dimensions,
    conform_lines,
    required_field_counts,
)
from fleetlake.session import scratch_dir, spread
from fleetlake.sources.sinks import write_table
from fleetlake.sources.tables import FleetTables
from fleetlake.sources.warehouse import Warehouse

MANIFEST_SCHEMA = "table_name string, rows bigint"


class SnapshotConflict(ContractError):
    """The requested snapshot is already committed; the refresh refuses to rebuild it."""


def open_warehouse(spark: SparkSession, t: FleetTables, folder: str) -> Warehouse:
    return Warehouse(spark, folder, t.load_ledger)


def committed_ledger(spark: SparkSession, t: FleetTables, warehouse: str) -> DataFrame:
    """Landed ledger entries plus the warehouse's own commits."""
    return open_warehouse(spark, t, warehouse).ledger()


# --- Gold for one snapshot ------------------------------------------------------------------

def write_gold(
    spark: SparkSession, base: DataFrame, previous: DataFrame | None, gold_dir: str
) -> DataFrame:
    """Write every Gold table derived from roll-ups and return the manifest.

    ``base`` (and ``previous``) are roll-ups of Silver (:func:`gold.rollup`).  Each table
    replaces its previous copy; the delta is written only with a previous roll-up.  The
    manifest ``table_name, rows`` lists the tables written, and only those.
    """
    manifest = []
    for name, table in gold.gold_tables(base, previous).items():
        # The row count is observed while the table is written; no second read.
        seen = Observation(f"gold-{name}")
        write_table(table.observe(seen, F.count(F.lit(1)).alias("rows")), f"{gold_dir}/{name}")
        manifest.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def gold_metrics_job(
    spark: SparkSession,
    current: DataFrame,
    previous: DataFrame | None,
    gold_dir: str,
    work_dir: str,
) -> DataFrame:
    """Write the Gold tables of Silver ``current`` (and the delta against ``previous``).

    Silver is read once: it is rolled up by state, municipality, maker and model, the
    roll-up is stored under ``work_dir`` (cutting lineage), and every table is derived
    from it.
    """
    write_table(gold.rollup(gold.measures(current)), f"{work_dir}/rollup_current")
    base = spark.read.parquet(f"{work_dir}/rollup_current")
    prev_base = None
    if previous is not None:
        write_table(gold.rollup(gold.measures(previous)), f"{work_dir}/rollup_previous")
        prev_base = spark.read.parquet(f"{work_dir}/rollup_previous")
    return write_gold(spark, base, prev_base, gold_dir)


def gold_metrics(
    spark: SparkSession,
    root: str,
    release_id: int | None = None,
    previous_id: int | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Write the Gold tables for a release (default the latest) against its predecessor
    period (when one exists) and return the manifest of tables written.

    Both snapshots are conformed in one plan and rolled up once, tagged by side.
    """
    t = FleetTables(spark, root)
    cur = pick_release(t, release_id)
    prev = pick_previous(t, cur, previous_id)
    out = gold_dir or scratch_dir(spark, "gold")
    work = scratch_dir(spark, "gold-work")
    if prev is None:
        return gold_metrics_job(spark, release_silver(t, cur), None, out, work)
    tagged = pair_silver(t, cur, prev)
    rolled = gold.rollup(gold.measures(tagged, ["is_current"]), by=["is_current"])
    write_table(rolled, f"{work}/rollup")
    both = spark.read.parquet(f"{work}/rollup")
    base = both.where(F.col("is_current")).drop("is_current")
    previous = both.where(~F.col("is_current")).drop("is_current")
    return write_gold(spark, base, previous, out)


# --- deciding -------------------------------------------------------------------------------

@dataclass
class Commit:
    release: Release
    seq: int
    previous_snapshot: str | None
    previous: Release | None


@dataclass
class Outcome:
    release: Release
    status: str
    previous_snapshot: str | None = None
    seq: int | None = None


@dataclass
class _DatasetState:
    latest_hash: str | None = None
    max_seq: int = 0
    snapshots: dict[str, tuple[int, str]] = field(default_factory=dict)


def _release_from(row) -> Release:
    return Release(
        int(row["release_id"]), row["dataset"], int(row["snapshot_year"]),
        int(row["snapshot_month"]), row["content_md5"],
    )


def decide(
    releases: list[Release],
    catalog: list[Release],
    ledger_rows: list,
    unusable: Collection[int] = (),
) -> tuple[list[Outcome], list[Commit]]:
    """Walk ``releases`` in order against the ledger, as each refresh would see it.

    ``catalog`` is every known release in publication order (to find the release a
    predecessor snapshot was loaded from).  Releases with an id in ``unusable`` have no Silver:
    they fail where they would commit, and the others go on.  Returns one outcome per release
    and the commits to make, in order.
    """
    state: dict[str, _DatasetState] = {}
    for r in sorted(ledger_rows, key=lambda r: (r["dataset"], r["seq"])):
        s = state.setdefault(r["dataset"], _DatasetState())
        s.latest_hash = r["content_hash"]
        s.max_seq = max(s.max_seq, int(r["seq"]))
        prev = s.snapshots.get(r["snapshot"])
        if prev is None or prev[0] < int(r["seq"]):
            s.snapshots[r["snapshot"]] = (int(r["seq"]), r["content_hash"])

    outcomes: list[Outcome] = []
    commits: list[Commit] = []
    for rel in releases:
        s = state.setdefault(rel.dataset, _DatasetState())
        if s.latest_hash is not None and s.latest_hash == rel.content_md5:
            outcomes.append(Outcome(rel, "unchanged"))
            continue
        if rel.snapshot in s.snapshots:
            outcomes.append(Outcome(rel, "conflict"))
            continue
        if rel.release_id in unusable:
            outcomes.append(Outcome(rel, "failed"))
            continue
        below = [name for name in s.snapshots if name < rel.snapshot]
        previous_snapshot = max(below) if below else None
        previous = None
        if previous_snapshot is not None:
            prev_hash = s.snapshots[previous_snapshot][1]
            loaded = [c for c in catalog if c.dataset == rel.dataset and c.content_md5 == prev_hash]
            own = [c for c in loaded if c.snapshot == previous_snapshot]
            previous = (own or loaded or [None])[0]
        s.max_seq += 1
        s.latest_hash = rel.content_md5
        s.snapshots[rel.snapshot] = (s.max_seq, rel.content_md5)
        commits.append(Commit(rel, s.max_seq, previous_snapshot, previous))
        outcomes.append(Outcome(rel, "committed", previous_snapshot, s.max_seq))
    return outcomes, commits


# --- doing ----------------------------------------------------------------------------------

LOADS_SCHEMA = (
    "release_id long, dataset string, snapshot string, seq long, content_hash string, "
    "previous_release_id long"
)


def store_loads(
    wh: Warehouse, loads: DataFrame, silver: DataFrame, previous: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Write Silver and Gold of many loads and commit them together.

    ``loads`` has one row per load (``LOADS_SCHEMA``); a load is a release of a dataset.
    ``silver`` holds the Silver rows of the loads, and ``previous`` those of their predecessors
    that are no loads themselves, both with ``release_id``.  Returns per load ``silver_rows``,
    ``total_veiculos`` and ``gold_tables``, and the datasets whose commit was refused.
    """
    attempt, spark = wh.new_attempt(), wh.spark
    # Broadcast: joined by shuffle, all rows of a release would meet in one task.
    place = F.broadcast(loads.select("release_id", "dataset", "snapshot"))
    path = wh.write(silver.join(place, "release_id"), "silver", attempt)
    schema = "release_id long, " + ", ".join(map(" ".join, SILVER_CONTRACT))
    stored = spark.read.schema(schema).parquet(path).drop("dataset", "snapshot")
    # A load has one predecessor at most, which is about as large.
    rows = 2 * stored.count()
    stored = spread(stored.unionByName(previous), ["release_id", *gold.DIMENSIONS], rows)

    # Gold: one roll-up of every release involved, then each table for all loads.
    rolled = gold.rollup(gold.measures(stored, ["release_id"]), by=["release_id"])
    base = spark.read.parquet(write_table(rolled, f"{wh.folder}/work/{attempt}/rollup"))
    pairs = loads.where("previous_release_id IS NOT NULL").select("release_id", "previous_release_id")
    for name, table in gold.gold_tables_by_release(base, pairs).items():
        rows = table.join(place, "release_id").drop("release_id")
        wh.write(rows.orderBy("dataset", "snapshot", *gold.stored_order(name)), f"gold/{name}", attempt)

    refused = wh.commit(loads.select("dataset", "seq", "content_hash", "snapshot"), attempt)
    always = sorted(set(gold.SCHEMAS) - {gold.SNAPSHOT_DELTA})
    with_delta = F.array(*map(F.lit, sorted(gold.SCHEMAS)))
    totals = base.groupBy("release_id").agg(
        F.sum("rows").alias("silver_rows"), F.sum("vehicles").alias("total_veiculos")
    )
    done = loads.join(totals, "release_id", "left").na.fill(0, ["silver_rows", "total_veiculos"])
    tables = F.when(F.col("previous_release_id").isNull(), F.array(*map(F.lit, always))).otherwise(with_delta)
    return done.select("release_id", "silver_rows", "total_veiculos", tables.alias("gold_tables")), refused


def unusable_releases(t: FleetTables, release_ids: Collection[int]) -> set[int]:
    """The releases without Silver: a required column is null in every line, or there is no line."""
    lines = t.fleet_bronze.where(F.col("release_id").isin(*release_ids))
    usable = required_field_counts(lines, ["release_id"]).where("NOT fails_required")
    return set(release_ids) - {row["release_id"] for row in usable.collect()}


def materialize(t: FleetTables, wh: Warehouse, commits: list[Commit]) -> dict[int, dict]:
    """Write Silver and Gold for every commit, then append their ledger rows.

    Returns, per committed release id, ``silver_rows`` and ``gold_tables``.  Fails if another
    refresh has committed to the same dataset in the meantime.
    """
    n_rules = check_dimensions(t.dim_uf, t.dim_montadoras)
    if not commits:
        return {}
    new = {c.release.release_id for c in commits}
    earlier = {
        c.previous.release_id: (c.previous.release_id, c.release.dataset, c.previous_snapshot)
        for c in commits
        if c.previous is not None and c.previous.release_id not in new
    }
    # A predecessor that this warehouse committed earlier is read from its stored snapshot.
    places = wh.spark.createDataFrame(
        list(earlier.values()), "release_id long, dataset string, snapshot string"
    )
    places = places.join(wh.commits().select("dataset", "snapshot"), ["dataset", "snapshot"], "left_semi")
    own = {row["release_id"] for row in places.collect()}
    bad = unusable_releases(t, earlier.keys() - own) if earlier.keys() - own else set()
    if bad:
        raise ContractError(f"releases {sorted(bad)}: a required column is empty or missing")
    years = t.fleet_releases.select("release_id", "snapshot_year")

    def conformed(releases: Collection[int]) -> DataFrame:
        lines = t.fleet_bronze.where(F.col("release_id").isin(*releases))
        return conform_lines(
            lines.join(years, "release_id", "inner"),
            t.dim_uf, t.dim_montadoras, F.col("snapshot_year"), n_rules, keep=["release_id"],
        )

    loads = wh.spark.createDataFrame(
        [
            (
                c.release.release_id, c.release.dataset, c.release.snapshot, c.seq,
                c.release.content_md5, c.previous and c.previous.release_id,
            )
            for c in commits
        ],
        LOADS_SCHEMA,
    )
    silver_schema = ", ".join(map(" ".join, SILVER_CONTRACT))
    previous = wh.read("silver", silver_schema).join(F.broadcast(places), ["dataset", "snapshot"])
    previous = previous.select("release_id", *SILVER_COLUMNS)
    if earlier.keys() - own:
        previous = previous.unionByName(conformed(earlier.keys() - own))
    done, refused = store_loads(wh, loads, conformed(new), previous)
    if refused:
        raise SnapshotConflict(f"another refresh has committed to {sorted(refused)}; nothing of it was replaced")
    return {row["release_id"]: row.asDict() for row in done.collect()}


def _catalog(t: FleetTables) -> list[Release]:
    rows = t.fleet_releases.orderBy("published_at", "release_id").select(
        "release_id", "dataset", "snapshot_year", "snapshot_month", "content_md5"
    ).collect()
    return [_release_from(r) for r in rows]


REFRESH_SCHEMA = (
    "release_id bigint, status string, snapshot string, previous_snapshot string, "
    "silver_rows bigint, gold_tables array<string>"
)


def incremental_refresh(
    spark: SparkSession,
    root: str,
    release_id: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run one release (default the latest published) through the hash gate, rerun guard and
    predecessor search, write its Silver and Gold, and commit the ledger last.

    Returns one row: ``release_id, status ('committed' or 'unchanged'), snapshot,
    previous_snapshot, silver_rows, gold_tables``.  Fails, changing nothing, when the
    snapshot is already committed.
    """
    t = FleetTables(spark, root)
    wh = warehouse or scratch_dir(spark, "warehouse")
    release = pick_release(t, release_id)
    house = open_warehouse(spark, t, wh)
    ledger = house.ledger().where(F.col("dataset") == release.dataset).collect()
    (outcome,), commits = decide([release], _catalog(t), ledger)
    if outcome.status == "conflict":
        raise SnapshotConflict(
            f"snapshot {release.snapshot} is already committed; refusing to rebuild it"
        )
    if commits and unusable_releases(t, {release.release_id}):
        raise ContractError(f"release {release.release_id}: a required column is empty or missing")
    done = materialize(t, house, commits).get(release.release_id, {})
    row = (
        release.release_id,
        outcome.status,
        release.snapshot,
        outcome.previous_snapshot,
        done.get("silver_rows", 0),
        done.get("gold_tables", []),
    )
    return spark.createDataFrame([row], REFRESH_SCHEMA)


BACKFILL_SCHEMA = (
    "release_id bigint, snapshot string, status string, previous_snapshot string, ledger_seq bigint"
)


def replay_history(t: FleetTables, wh: Warehouse) -> list[Outcome]:
    """Take every release through the refresh in publication order and store what commits.

    A release whose Silver fails for a missing required column has the outcome ``failed``; it
    leaves no trace, and the later ones go on.
    """
    catalog = _catalog(t)
    ledger = wh.ledger().join(t.fleet_releases.select("dataset"), "dataset", "left_semi").collect()
    unusable = unusable_releases(t, {release.release_id for release in catalog})
    outcomes, commits = decide(catalog, catalog, ledger, unusable)
    materialize(t, wh, commits)
    return outcomes


def replayed_commits(t: FleetTables) -> list[Commit]:
    """What a replay of all releases into an empty ledger commits; nothing is written."""
    catalog = _catalog(t)
    return decide(catalog, catalog, [], unusable_releases(t, {r.release_id for r in catalog}))[1]


def history_backfill(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replay every release in publication order through the refresh; one outcome per release.

    Each release sees the ledger left by the ones before it (its own commits included); a
    conflict is recorded and the sequence continues.  Silver and Gold are written for
    every committed release and one ledger row is appended per commit, in order.  Releases that
    lack a required column fail the job at its end, when all others are committed.
    """
    t = FleetTables(spark, root)
    outcomes = replay_history(t, open_warehouse(spark, t, warehouse or scratch_dir(spark, "warehouse")))
    bad = [o.release.release_id for o in outcomes if o.status == "failed"]
    if bad:
        raise ContractError(f"releases {bad}: a required column is empty or missing")
    rows = [
        (o.release.release_id, o.release.snapshot, o.status, o.previous_snapshot, o.seq)
        for o in outcomes
    ]
    return spark.createDataFrame(rows, BACKFILL_SCHEMA)


def gold_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the warehouse from its releases and return all stored Gold tables as one.

    The releases are replayed into an empty ledger, so the tables of every snapshot that they can
    give stand side by side, for trends and recovery.  One row per row of a stored table:
    ``snapshot, table_name`` and all Gold columns, null where a table lacks one.  Releases
    without a required column are left out.
    """
    t = FleetTables(spark, root)
    wh = Warehouse(spark, warehouse or scratch_dir(spark, "warehouse"), t.load_ledger.limit(0))
    replay_history(t, wh)
    return gold.long_table(
        {name: wh.read(f"gold/{name}", schema) for name, schema in gold.SCHEMAS.items()}, ["snapshot"]
    )
