"""Silver and Gold on the landed tables against the plain-Python model of the rules."""

import math
import os

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.contracts import ContractError
from fleetlake.plans import fleet
from fleetlake.plans.releases import latest_release
from fleetlake.sources.tables import FleetTables

import plain_model as pm


def _inputs(spark, root, release_id):
    t = FleetTables(spark, root)
    lines = [
        r.asDict()
        for r in t.fleet_bronze.where(F.col("release_id") == release_id).collect()
    ]
    dim = [(r.uf_original, r.uf_canonica, r.ativo) for r in t.dim_uf.collect()]
    rules = [(r.rule_order, r.padrao_match, r.montadora_canonica) for r in t.dim_montadoras.collect()]
    return t, lines, dim, rules


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folders = {os.path.basename(f): f for f in _folders(data_root)}
    if request.param not in folders:
        pytest.skip(f"{request.param} folder not available")
    root = folders[request.param]
    t = FleetTables(spark, root)
    rel = latest_release(t.fleet_releases)
    _, lines, dim, rules = _inputs(spark, root, rel.release_id)
    active = [o for o, _c, a in dim if a is True]
    if len(active) != len(set(active)):
        return root, rel, None
    expected = pm.silver(lines, dim, rules, rel.snapshot_year)
    return root, rel, expected


def _usable(case):
    if case[2] is None:
        pytest.skip("the state dimension repeats an active key; Silver refuses it")


def test_ambiguous_dimension_is_refused(spark, case):
    root, rel, expected = case
    if expected is not None:
        pytest.skip("dimension is usable")
    with pytest.raises(ContractError):
        fleet.silver_conform(spark, root, rel.release_id)


def test_silver_matches_model(spark, case):
    _usable(case)
    root, rel, expected = case
    got = [tuple(r) for r in fleet.silver_conform(spark, root, rel.release_id).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_state_profile_matches_model(spark, case):
    _usable(case)
    root, rel, expected = case
    want = pm.state_profile(expected)
    got = {r.uf: (r.total_veiculos, r.idade_media) for r in fleet.state_profile(spark, root, rel.release_id).collect()}
    assert set(got) == set(want)
    for uf, (t, m) in want.items():
        assert got[uf][0] == t
        assert (got[uf][1] is None and m is None) or math.isclose(got[uf][1], m, rel_tol=1e-12)


def test_model_concentration_matches_model(spark, case):
    _usable(case)
    root, rel, expected = case
    want = pm.pareto(expected)
    got = [tuple(r) for r in fleet.model_concentration(spark, root, rel.release_id).collect()]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want):
        assert (g[3] is None and w[3] is None) or math.isclose(g[3], w[3], rel_tol=1e-12)


def test_maker_share_sums_to_one(spark, case):
    _usable(case)
    root, rel, _ = case
    shares = [r.participacao_pct for r in fleet.maker_share(spark, root, rel.release_id).collect()]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-9)


def _pair_model(spark, root):
    from fleetlake.plans.releases import predecessor_release

    t = FleetTables(spark, root)
    cur = latest_release(t.fleet_releases)
    prev = predecessor_release(t.fleet_releases, cur)
    out = []
    for rel in (cur, prev):
        _, lines, dim, rules = _inputs(spark, root, rel.release_id)
        out.append(pm.silver(lines, dim, rules, rel.snapshot_year))
    return out


def _sums(rows, key):
    acc = {}
    for r in rows:
        k = key(r)
        acc[k] = acc.get(k, 0) + (r[5] or 0)
    return acc


def test_pair_deltas_match_model(spark, small):
    cur, prev = _pair_model(spark, small)
    a = _sums([r for r in cur if r[0] is not None], lambda r: r[0])
    b = _sums([r for r in prev if r[0] is not None], lambda r: r[0])
    want = {k: (v, b.get(k, 0), v - b.get(k, 0)) for k, v in a.items()}
    got = {r.uf: tuple(r)[1:] for r in fleet.snapshot_delta(spark, small).collect()}
    assert got == want

    a = _sums(cur, lambda r: r[2])
    b = _sums(prev, lambda r: r[2])
    want = {k: (a.get(k, 0), b.get(k, 0), a.get(k, 0) - b.get(k, 0)) for k in set(a) | set(b)}
    got = {r.montadora: tuple(r)[1:] for r in fleet.maker_delta(spark, small).collect()}
    assert got == want

    key = lambda r: (r[0], r[1], r[2], r[3], r[4])
    a, b = _sums(cur, key), _sums(prev, key)
    want = {}
    for k in set(a) | set(b):
        if k not in b:
            want[k] = (a[k], None, "added")
        elif k not in a:
            want[k] = (None, b[k], "removed")
        elif a[k] != b[k]:
            want[k] = (a[k], b[k], "changed")
    got = {tuple(r)[:5]: tuple(r)[5:] for r in fleet.silver_snapshot_compare(spark, small).collect()}
    assert got == want


def test_odd_lines_follow_the_row_rules(spark, data_root, small):
    """Lines with nulls, repeats and repeated keys, against usable dimensions."""
    from fleetlake.plans.silver import check_dimensions, conform_lines

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("odd folder not available")
    t = FleetTables(spark, small)
    lines_df = spark.read.parquet(f"{odd}/fleet_bronze.parquet")
    n_rules = check_dimensions(t.dim_uf, t.dim_montadoras)
    got = conform_lines(lines_df, t.dim_uf, t.dim_montadoras, 2024, n_rules).collect()
    dim = [(r.uf_original, r.uf_canonica, r.ativo) for r in t.dim_uf.collect()]
    rules = [(r.rule_order, r.padrao_match, r.montadora_canonica) for r in t.dim_montadoras.collect()]
    want = pm.silver([r.asDict() for r in lines_df.collect()], dim, rules, 2024)
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_maker_age_profile_matches_model(spark, case):
    _usable(case)
    root, rel, expected = case
    acc = {}
    for _uf, _m, maker, _mo, _y, q, age in expected:
        t, w = acc.get(maker, (0, 0))
        acc[maker] = (t + (q or 0), w + (age * q if age is not None and q is not None else 0))
    got = {r.montadora: (r.total_veiculos, r.idade_media) for r in fleet.maker_age_profile(spark, root, rel.release_id).collect()}
    assert set(got) == set(acc)
    for maker, (t, w) in acc.items():
        assert got[maker][0] == t
        if t == 0:
            assert got[maker][1] is None
        else:
            assert math.isclose(got[maker][1], w / t, rel_tol=1e-12)
