"""Validity periods, survival curves and the municipality dimension against plain calculations."""

import math
import re
from collections import Counter, defaultdict

import pytest

from fleetlake.operators.contracts import ContractError
from fleetlake.plans import municipalities, refresh, timeline
from fleetlake.sources.tables import FleetTables

import plain_model as pm


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


@pytest.fixture(scope="module")
def silver(spark, small):
    """Plain Silver per release id."""
    dim_uf = [tuple(r) for r in rows(spark, small, "dim_uf")]
    rules = [(r.rule_order, r.padrao_match, r.montadora_canonica) for r in rows(spark, small, "dim_montadoras")]
    years = {r.release_id: r.snapshot_year for r in rows(spark, small, "fleet_releases")}
    lines = defaultdict(list)
    for line in rows(spark, small, "fleet_bronze"):
        lines[line.release_id].append(line.asDict())
    return {release: pm.silver(found, dim_uf, rules, years[release]) for release, found in lines.items()}


def test_every_snapshot_is_restored(spark, small, workdir, silver):
    found = timeline.silver_timeline(spark, small, workdir).collect()
    stored = spark.read.parquet(f"{workdir}/silver_timeline").cache()
    commits = refresh.replayed_commits(FleetTables(spark, small))
    assert len(found) == stored.count() and len(commits) > 10
    names = sorted(c.release.snapshot for c in commits)
    for commit in commits:
        want = Counter()
        for *group, count, _ in silver[commit.release.release_id]:
            want[tuple(group)] += count or 0
        snapshot = commit.release.snapshot
        back = [(tuple(r)[:5], r[5]) for r in found if r.valid_from <= snapshot <= r.valid_to]
        assert len(back) == len(want) and dict(back) == dict(want)
        if snapshot in (names[0], names[-1]):
            restored = timeline.restore_snapshot(stored, commit.release.dataset, snapshot).collect()
            assert {tuple(r)[:5]: r[5] for r in restored} == dict(want)
    # Periods are as long as can be: the same sum never goes on in the next snapshot.
    starts = {(tuple(r)[:6], names.index(r.valid_from)) for r in found}
    for row in found:
        first, last = names.index(row.valid_from), names.index(row.valid_to)
        assert row.snapshots == last - first + 1 and (tuple(row)[:6], last + 1) not in starts


def test_periods_end_with_gaps_and_other_sums(spark):
    made_up = [(0, 5), (1, 5), (3, 5), (4, 6), (5, 6)]
    sums = spark.createDataFrame(
        [("d", f"s{i}", i, None, "", "m", "x", None, n) for i, n in made_up],
        "dataset string, snapshot string, position int, uf string, municipio string, montadora string, "
        "modelo string, ano_fabricacao int, quantidade_veiculos long",
    )
    found = timeline.validity_periods(sums).select("valid_from", "valid_to", "quantidade_veiculos", "snapshots")
    assert sorted(map(tuple, found.collect())) == [("s0", "s1", 5, 2), ("s3", "s3", 5, 1), ("s4", "s5", 6, 2)]


def test_survival_equals_the_plain_model(spark, small, silver):
    releases = {}
    for r in sorted(rows(spark, small, "fleet_releases"), key=lambda r: (r.published_at, r.release_id)):
        releases.setdefault((r.snapshot_year, r.snapshot_month), r.release_id)
    cohorts = {}
    for period, release in releases.items():
        cohorts[period] = Counter()
        for _, _, maker, _, made, count, _ in silver[release]:
            if made is not None:
                cohorts[period][maker, made] += count or 0
    before, after = Counter(), Counter()
    for (year, month), found in cohorts.items():
        for (maker, made), count in found.items():
            if (year + 1, month) in cohorts and year - made >= 1:
                before[maker, year - made] += count
                after[maker, year - made] += cohorts[year + 1, month][maker, made]
    want = {key: (count, after[key]) for key, count in before.items() if count > 0}
    found = timeline.maker_survival(spark, small).collect()
    assert {(r.montadora, r.idade): (r.frota_inicial, r.frota_final) for r in found} == want and want
    for row in found:
        ages = [want.get((row.montadora, age)) for age in range(1, row.idade + 1)]
        assert row.retencao == row.frota_final / row.frota_inicial
        if None in ages:
            assert row.sobrevivencia is None
        else:
            assert row.sobrevivencia == pytest.approx(math.prod(b / a for a, b in ages))


def test_municipalities_equal_the_plain_model(spark, small):
    active = {r.uf_original: r.uf_canonica for r in rows(spark, small, "dim_uf") if r.ativo}
    lines = Counter()
    for line in rows(spark, small, "fleet_bronze"):
        uf = active.get(pm.norm(line.uf))
        if uf is not None and line.municipio is not None:
            lines[uf, line.municipio] += 1

    def name_of(value):
        try:
            value = value.encode("latin-1").decode("utf-8")
        except UnicodeError:
            pass
        return re.sub(r"\s+", " ", pm.norm(value))

    def town_of(name):
        return "".join(c for c in name if c.isalnum()).upper()

    carried = defaultdict(Counter)
    for (uf, value), count in lines.items():
        carried[uf, town_of(name_of(value))][name_of(value)] += count
    want = {}
    for (uf, value), count in lines.items():
        town = town_of(name_of(value))
        names = carried[uf, town]
        want[uf, value] = (min(names, key=lambda n: (-names[n], n)) if town else None, count)
    found = municipalities.municipality_dimension(spark, small).collect()
    assert {(r.uf, r.municipio_original): (r.municipio_canonico, r.lines) for r in found} == want
    assert len(found) == len(want)


def test_spellings_of_one_town(spark):
    made_up = [("OLHO D'AGUA", 4), ("Olho d Água", 2), ("OLHO-DAGUA", 2), (" olho  d água ", 1), ("--", 4), ("", 1)]
    spellings = spark.createDataFrame([("JP", *s) for s in made_up], "uf string, municipio_original string, lines long")
    found = {r.municipio_original: r.municipio_canonico for r in municipalities.canonical_names(spellings).collect()}
    assert found == {s: "OLHO D'AGUA" if "o" in s.lower() else None for s, _ in made_up} | {"--": None, "": None}


def test_repeated_state_keys_fail(spark, small, workdir):
    spark.read.parquet(f"{small}/fleet_bronze.parquet").limit(10).write.parquet(f"{workdir}/fleet_bronze.parquet")
    states = spark.read.parquet(f"{small}/dim_uf.parquet")
    states.union(states).write.parquet(f"{workdir}/dim_uf.parquet")
    with pytest.raises(ContractError):
        municipalities.municipality_dimension(spark, workdir)
