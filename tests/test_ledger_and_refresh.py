"""Ledger operators and the refresh lifecycle on a small release catalog built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fleetlake.operators.contracts import ContractError
from fleetlake.plans import fleet, refresh

LEDGER_SCHEMA = (
    "entry_id bigint, dataset string, seq bigint, content_hash string, snapshot string, "
    "committed_at timestamp"
)
T0 = dt.datetime(2025, 1, 1)


@pytest.fixture
def world(spark, small, workdir):
    """A copy of the small folder where the release catalog and ledger can be edited."""
    root = os.path.join(workdir, "data")
    for name in ("fleet_bronze", "dim_uf", "dim_montadoras", "portal_replies", "landed_files"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    releases = spark.read.parquet(f"{small}/fleet_releases.parquet")
    keep = [1001, 1002, 1003]
    releases.where(F.col("release_id").isin(keep)).write.parquet(f"{root}/fleet_releases.parquet")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{root}/load_ledger.parquet")
    return root


def test_refresh_lifecycle(spark, world, workdir):
    wh = os.path.join(workdir, "warehouse")
    first = refresh.incremental_refresh(spark, world, 1001, warehouse=wh).first()
    assert first.status == "committed" and first.previous_snapshot is None
    assert len(first.gold_tables) == 5 and first.silver_rows > 0
    again = refresh.incremental_refresh(spark, world, 1001, warehouse=wh).first()
    assert again.status == "unchanged" and again.silver_rows == 0 and again.gold_tables == []
    second = refresh.incremental_refresh(spark, world, 1002, warehouse=wh).first()
    assert second.status == "committed"
    assert second.previous_snapshot == first.snapshot
    assert "proxy_emplacamento" in second.gold_tables
    # 1001 again: its hash is no longer the latest, and its snapshot is committed.
    with pytest.raises(refresh.SnapshotConflict):
        refresh.incremental_refresh(spark, world, 1001, warehouse=wh)
    seqs = [r.seq for r in spark.read.parquet(f"{wh}/ledger").orderBy("seq").collect()]
    assert seqs == [1, 2]


def test_retry_after_a_crash_commits_once(spark, world, workdir, monkeypatch):
    wh = os.path.join(workdir, "warehouse")
    original = refresh.gold.gold_tables_by_release

    def failing(*args, **kwargs):
        raise RuntimeError("simulated crash after Silver")

    monkeypatch.setattr(refresh.gold, "gold_tables_by_release", failing)
    with pytest.raises(RuntimeError):
        refresh.incremental_refresh(spark, world, 1003, warehouse=wh)
    assert refresh.committed_ledger(spark, refresh.FleetTables(spark, world), wh).count() == 0
    monkeypatch.setattr(refresh.gold, "gold_tables_by_release", original)
    run = refresh.incremental_refresh(spark, world, 1003, warehouse=wh).first()
    assert run.status == "committed"
    assert spark.read.parquet(f"{wh}/ledger").count() == 1
    # The first attempt left Silver behind, but only the committed one is read.
    assert len({path.split("attempt=")[1][:36] for path in spark.read.parquet(f"{wh}/silver").inputFiles()}) == 2
    house = refresh.open_warehouse(spark, refresh.FleetTables(spark, world), wh)
    silver = house.read("silver", "modelo string").where(F.col("snapshot") == run.snapshot)
    assert silver.count() == run.silver_rows > 0


def test_backfill_continues_past_conflicts(spark, world, workdir):
    wh = os.path.join(workdir, "warehouse")
    refresh.incremental_refresh(spark, world, 1002, warehouse=wh)
    out = {r.release_id: r for r in refresh.history_backfill(spark, world, warehouse=wh).collect()}
    assert out[1001].status == "committed" and out[1001].ledger_seq == 2
    assert out[1002].status == "conflict" and out[1002].ledger_seq is None
    assert out[1003].status == "committed" and out[1003].previous_snapshot == out[1002].snapshot
    assert sorted(r.seq for r in spark.read.parquet(f"{wh}/ledger").collect()) == [1, 2, 3]


def test_backfill_stores_gold_in_order_and_the_ledger_in_one_file(spark, world, workdir):
    wh = os.path.join(workdir, "warehouse")
    refresh.history_backfill(spark, world, warehouse=wh)
    ledger = spark.read.parquet(f"{wh}/ledger")
    assert ledger.count() == 3 and len(ledger.inputFiles()) == 1
    ranked = spark.read.parquet(f"{wh}/gold/concentracao_modelos")
    for path in ranked.inputFiles():
        ranks = [r.ranking_modelo for r in spark.read.parquet(path).collect()]
        assert ranks == sorted(ranks)
    # The stored tables equal those worked out from Bronze.
    for release in refresh._catalog(refresh.FleetTables(spark, world)):
        for name, job in (
            ("perfil_frota_uf", fleet.state_profile),
            ("concentracao_modelos", fleet.model_concentration),
        ):
            table = spark.read.parquet(f"{wh}/gold/{name}").where(F.col("snapshot") == release.snapshot)
            expected = job(spark, world, release.release_id)
            found = table.select(*expected.columns)
            assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_backfill_keeps_what_comes_before_a_bad_release(spark, world, workdir):
    # Made up for the test: the third release has no municipality at all.
    root, wh = os.path.join(workdir, "broken"), os.path.join(workdir, "warehouse")
    for name in ("fleet_bronze", "dim_uf", "dim_montadoras", "fleet_releases", "load_ledger"):
        table = spark.read.parquet(f"{world}/{name}.parquet")
        if name == "fleet_bronze":
            table = table.withColumn("municipio", F.when(F.col("release_id") != 1003, F.col("municipio")))
        table.write.parquet(f"{root}/{name}.parquet")
    with pytest.raises(ContractError):
        refresh.history_backfill(spark, root, warehouse=wh)
    assert sorted(r.seq for r in spark.read.parquet(f"{wh}/ledger").collect()) == [1, 2]


def test_silver_snapshot_is_stored_once_with_its_report(spark, world, workdir):
    wh = os.path.join(workdir, "warehouse")
    rows = fleet.silver_conform(spark, world, 1001, warehouse=wh)
    stored = spark.read.parquet(f"{wh}/silver")
    assert stored.count() == rows.count() > 0 and {"dataset", "snapshot"} < set(stored.columns)
    expected = fleet.check_containment(spark, world, 1001).count()
    assert len(spark.read.parquet(f"{wh}/containment").collect()) == expected
    with pytest.raises(Exception, match="already exists"):
        fleet.silver_conform(spark, world, 1001, warehouse=wh)
