"""Commits of the warehouse, with made-up snapshots."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlake.sources import warehouse

LANDED = "entry_id long, dataset string, seq long, content_hash string, snapshot string, committed_at timestamp"
ENTRY = "dataset string, seq long, content_hash string, snapshot string"


def test_two_runs_at_once_commit_once(spark, workdir):
    landed = spark.createDataFrame([(7, "a", 1, "h", "a_1", dt.datetime(2024, 1, 1))], LANDED)

    def load(i):
        house = warehouse.Warehouse(spark, f"{workdir}/w", landed)
        attempt = house.new_attempt()
        rows = [(f"run {i}", "a", "a_2"), (f"run {i}", f"own{i}", "o_1")]
        house.write(spark.createDataFrame(rows, "who string, dataset string, snapshot string"), "silver", attempt)
        entries = spark.createDataFrame([("a", 2, "h", "a_2"), (f"own{i}", 1, "h", "o_1")], ENTRY)
        return house.commit(entries, attempt)

    with ThreadPoolExecutor(3) as pool:
        refused = list(pool.map(load, range(3)))
    assert sorted(refused, key=len) == [set(), {"a"}, {"a"}]
    winner = f"run {refused.index(set())}"
    house = warehouse.Warehouse(spark, f"{workdir}/w", landed)
    ledger = house.ledger().collect()
    assert sorted((r.dataset, r.seq) for r in ledger) == [("a", 1), ("a", 2), ("own0", 1), ("own1", 1), ("own2", 1)]
    assert len({r.entry_id for r in ledger}) == 5
    silver = {tuple(r) for r in house.read("silver", "who string").collect()}
    assert silver == {(winner, "a", "a_2"), *((f"run {i}", f"own{i}", "o_1") for i in range(3))}
