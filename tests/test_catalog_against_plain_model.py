"""Catalog jobs over the landed portal replies against Python's JSON parser."""

import json
import os

import pytest

from fleetlake.plans import ingest


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{request.param} folder not available")
    return root


def _model(spark, folder):
    replies = {r.reply_id: r for r in spark.read.parquet(f"{folder}/portal_replies.parquet").collect()}
    ok, quarantined = [], {}
    for rid, r in replies.items():
        try:
            body = json.loads(r.body)
        except ValueError:
            quarantined[rid] = "invalid_json"
            continue
        if not isinstance(body, dict) or body.get("success") is not True:
            quarantined[rid] = "unsuccessful"
            continue
        ok.append((r, body))
    resources = []
    for r, body in ok:
        for i, res in enumerate(((body.get("result") or {}).get("resources")) or []):
            resources.append(
                (r.reply_id, r.dataset, r.fetched_at, i, res.get("id"), res.get("name"),
                 res.get("url"), res.get("format"), res.get("created"))
            )
    return replies, ok, quarantined, resources


def test_resources_valid_and_latest(spark, folder):
    _, ok, quarantined, resources = _model(spark, folder)
    got = sorted(tuple(r) for r in ingest.catalog_resources(spark, folder).collect())
    assert got == sorted(resources)
    got_q = {r.reply_id: r.reason for r in ingest.catalog_quarantine(spark, folder).collect()}
    assert got_q == quarantined
    valid = [r for r in resources if r[6] and r[7]]
    assert sorted(tuple(r) for r in ingest.valid_resources(spark, folder).collect()) == sorted(valid)
    want = {}
    for r in valid:
        best = want.get(r[0])
        if best is None or (r[8] or "") > (best[8] or "") or ((r[8] or "") == (best[8] or "") and r[3] < best[3]):
            want[r[0]] = r
    got = {
        r.reply_id: (r.position, r.name, r.url, r.slug)
        for r in ingest.latest_resource(spark, folder).collect()
    }
    assert got == {
        k: (v[3], v[5], v[6], (v[5] if v[5] is not None else "frota_renavam").lower().replace(" ", "_"))
        for k, v in want.items()
    }
    no_valid = {r.reply_id for r, _ in ok} - {r[0] for r in valid}
    assert {r.reply_id for r in ingest.replies_without_resource(spark, folder).collect()} == no_valid


def test_catalog_changes(spark, folder):
    _, _ok, _q, resources = _model(spark, folder)
    by_reply = {}
    for r in resources:
        by_reply.setdefault(r[0], []).append(r)
    order = sorted({(r[1], r[2], r[0]) for r in resources})
    want = set()
    prev_urls = {}
    for ds, _t, rid in order:
        seen = prev_urls.get(ds, set())
        firsts = {}
        for r in sorted(by_reply[rid], key=lambda r: r[3]):
            if r[6] and r[6] not in firsts:
                firsts[r[6]] = r
        for url, r in firsts.items():
            if url not in seen:
                want.add((ds, rid, r[2], r[3], url, r[5], r[8]))
        prev_urls[ds] = {r[6] for r in by_reply[rid] if r[6]}
    got = {tuple(r) for r in ingest.catalog_changes(spark, folder).collect()}
    assert got == want
