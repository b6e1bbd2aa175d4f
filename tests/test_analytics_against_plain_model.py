"""Snapshot analytics and release histories against the plain-Python model."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import fleet
from fleetlake.plans.releases import latest_release
from fleetlake.sources.tables import FleetTables

import plain_model as pm


@pytest.fixture(scope="module")
def model(spark, small):
    t = FleetTables(spark, small)
    dim = [(r.uf_original, r.uf_canonica, r.ativo) for r in t.dim_uf.collect()]
    rules = [(r.rule_order, r.padrao_match, r.montadora_canonica) for r in t.dim_montadoras.collect()]
    releases = {r.release_id: r.asDict() for r in t.fleet_releases.collect()}
    lines = {}
    for r in t.fleet_bronze.collect():
        lines.setdefault(r.release_id, []).append(r.asDict())
    silver = {
        rid: pm.silver(lines.get(rid, []), dim, rules, rel["snapshot_year"])
        for rid, rel in releases.items()
    }
    latest = latest_release(t.fleet_releases).release_id
    return silver, releases, latest


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12))


def _totals(rows, key):
    acc = {}
    for r in rows:
        k = key(r)
        acc[k] = acc.get(k, 0) + (r[5] or 0)
    return acc


def _shares(totals, group):
    denom = {}
    for k, v in totals.items():
        denom[group(k)] = denom.get(group(k), 0) + v
    return {k: (v, (v / denom[group(k)]) if denom[group(k)] else None) for k, v in totals.items()}


def _check(got, want):
    assert set(got) == set(want)
    for k, (t, s) in want.items():
        assert got[k][0] == t and _close(got[k][1], s), k


def test_within_group_shares(spark, small, model):
    silver, _, latest = model
    rows = silver[latest]
    with_uf = [r for r in rows if r[0] is not None]
    want = _shares(_totals(with_uf, lambda r: (r[0], r[2])), lambda k: k[0])
    got = {(r.uf, r.montadora): (r.total_veiculos, r.participacao_pct) for r in fleet.maker_share_by_state(spark, small).collect()}
    _check(got, want)
    want = _shares(_totals(rows, lambda r: (r[2], r[3])), lambda k: k[0])
    got = {(r.montadora, r.modelo): (r.total_veiculos, r.participacao_pct) for r in fleet.model_share_within_maker(spark, small).collect()}
    _check(got, want)
    want = _shares(_totals(with_uf, lambda r: (r[0], r[6])), lambda k: k[0])
    got = {(r.uf, r.idade_veiculo): (r.total_veiculos, r.participacao_pct) for r in fleet.age_distribution_by_state(spark, small).collect()}
    _check(got, want)
    want = _shares(_totals(rows, lambda r: r[4]), lambda k: 0)
    got = {r.ano_fabricacao: (r.total_veiculos, r.participacao_pct) for r in fleet.fleet_by_manufacture_year(spark, small).collect()}
    _check(got, want)


def test_top_models_and_oldest_municipalities(spark, small, model):
    silver, _, latest = model
    with_uf = [r for r in silver[latest] if r[0] is not None]
    shares = _shares(_totals(with_uf, lambda r: (r[0], r[3])), lambda k: k[0])
    want = {}
    for uf in {k[0] for k in shares}:
        ranked = sorted(((m, v) for (u, m), v in shares.items() if u == uf), key=lambda x: (-x[1][0], x[0]))
        for i, (m, (t, s)) in enumerate(ranked[:10], start=1):
            want[(uf, i)] = (m, t, s)
    got = {(r.uf, r.ranking_modelo): (r.modelo, r.total_veiculos, r.participacao_pct) for r in fleet.top_models_by_state(spark, small).collect()}
    assert set(got) == set(want)
    for k, (m, t, s) in want.items():
        assert got[k][:2] == (m, t) and _close(got[k][2], s)

    acc = {}
    for r in with_uf:
        t, w = acc.get((r[0], r[1]), (0, 0))
        acc[(r[0], r[1])] = (t + (r[5] or 0), w + (r[6] * r[5] if r[6] is not None and r[5] is not None else 0))
    means = {k: (t, w / t) for k, (t, w) in acc.items() if t}
    want = {}
    for uf in {k[0] for k in means}:
        ranked = sorted(
            ((mun, v) for (u, mun), v in means.items() if u == uf),
            key=lambda x: (-x[1][1], x[0] is None, x[0] or ""),
        )
        for i, (mun, (t, mean)) in enumerate(ranked[:5], start=1):
            want[(uf, i)] = (mun, t, mean)
    got = {(r.uf, r.ranking): (r.municipio, r.total_veiculos, r.idade_media) for r in fleet.oldest_municipalities_by_state(spark, small).collect()}
    assert set(got) == set(want)
    for k, (mun, t, mean) in want.items():
        assert got[k][:2] == (mun, t) and _close(got[k][2], mean)


def test_age_quantiles_within_bounds(spark, small, model):
    silver, _, latest = model
    rows = [r for r in silver[latest] if r[0] is not None and r[6] is not None and r[5] is not None and r[5] > 0]
    got = {r.uf: (r.idade_p50, r.idade_p90) for r in fleet.approx_age_quantiles_by_state(spark, small).collect()}
    assert set(got) == {r[0] for r in rows}
    for uf, values in got.items():
        mine = [(r[6], r[5]) for r in rows if r[0] == uf]
        total = sum(q for _, q in mine)
        for v, q in zip(values, (0.5, 0.9)):
            assert v in {a for a, _ in mine}
            assert sum(w for a, w in mine if a < v) <= (q + 0.01) * total
            assert sum(w for a, w in mine if a <= v) >= (q - 0.01) * total


def test_totals_by_state_match_model(spark, small):
    from fleetlake.streaming.fleet_totals import totals_by_state

    t = FleetTables(spark, small)
    dim = [(r.uf_original, r.uf_canonica, r.ativo) for r in t.dim_uf.collect()]
    rules = [(r.rule_order, r.padrao_match, r.montadora_canonica) for r in t.dim_montadoras.collect()]
    lines = {}
    for r in t.fleet_bronze.collect():
        lines.setdefault(r.release_id, []).append(r.asDict())
    want = {}
    for rid, mine in lines.items():
        for row in pm.silver(mine, dim, rules, 2024):
            if row[0] is not None:
                want[(rid, row[0])] = want.get((rid, row[0]), 0) + (row[5] or 0)
    got = {(r.release_id, r.uf): r.total_veiculos for r in totals_by_state(t.fleet_bronze, t.dim_uf, t.dim_montadoras).collect()}
    assert got == want
