"""Landed payload jobs and Bronze landing against a plain-Python payload parser."""

import hashlib
import os

import pytest

from fleetlake.plans import ingest

import plain_model as pm

COLS = ["uf", "municipio", "marca_modelo", "ano_fabricacao", "quantidade_veiculos"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{request.param} folder not available")
    return root


@pytest.fixture(scope="module")
def files(spark, folder):
    rows = spark.read.parquet(f"{folder}/landed_files.parquet").collect()
    return {r.file_id: (r.dataset, r.url, r.landed_at, bytes(r.content)) for r in rows}


def test_scan_and_checks(spark, folder, files):
    models = {fid: pm.scan_payload(f[3]) for fid, f in files.items()}
    want_rows = sorted(
        (fid, i, *[cells[c] for c in COLS])
        for fid, m in models.items()
        if not m[4]
        for i, cells in m[1]
    )
    got_rows = sorted(tuple(r) for r in ingest.scan_landed_payloads(spark, folder).collect())
    assert got_rows == want_rows
    checks = {r.file_id: (sorted(r.missing), r.ok) for r in ingest.require_columns(spark, folder).collect()}
    assert checks == {fid: (m[3], not m[3]) for fid, m in models.items()}
    malformed = sorted(
        (r.file_id, r.line_no, r.fields, r.expected, r.kind)
        for r in ingest.malformed_payload_lines(spark, folder).collect()
    )
    want = sorted(
        (fid, i, n, len(m[0]), "long" if n > len(m[0]) else "short")
        for fid, m in models.items()
        for i, n in m[2]
        if n != len(m[0])
    )
    assert malformed == want
    header = {(r.file_id, r.position): (r.raw_name, r.canonical) for r in ingest.header_mapping(spark, folder).collect()}
    want = {
        (fid, i): (h, pm.canonical(h)) for fid, m in models.items() for i, h in enumerate(m[0])
    }
    assert header == want


def test_bronze_ingest_statuses(spark, folder, files):
    import json

    replies = spark.read.parquet(f"{folder}/portal_replies.parquet").collect()
    ledger = spark.read.parquet(f"{folder}/load_ledger.parquet").collect()
    latest_hash = {}
    for e in sorted(ledger, key=lambda e: e.seq):
        latest_hash[e.dataset] = e.content_hash
    want = {}
    for ds in {r.dataset for r in replies}:
        reply = max((r for r in replies if r.dataset == ds), key=lambda r: (r.fetched_at, r.reply_id))
        try:
            body = json.loads(reply.body)
        except ValueError:
            body = None
        if not isinstance(body, dict) or body.get("success") is not True:
            want[ds] = ("catalog_failed", None, None, None, None, 0)
            continue
        resources = (body.get("result") or {}).get("resources") or []
        valid = [(i, r) for i, r in enumerate(resources) if r.get("url") and r.get("format")]
        if not valid:
            want[ds] = ("no_resource", None, None, None, None, 0)
            continue
        pos, res = max(valid, key=lambda p: ((p[1].get("created") or ""), -p[0]))
        name = res.get("name")
        slug = (name if name is not None else "frota_renavam").lower().replace(" ", "_")
        landed = [(f[2], fid, f) for fid, f in files.items() if f[1] == res["url"]]
        if not landed:
            want[ds] = ("not_landed", name, res["url"], None, None, 0)
            continue
        _, fid, f = max(landed, key=lambda x: (x[0], x[1]))
        h = hashlib.md5(f[3]).hexdigest()
        if latest_hash.get(ds) == h:
            want[ds] = ("unchanged", name, res["url"], h, None, 0)
            continue
        model = pm.scan_payload(f[3])
        if model[4]:
            want[ds] = ("rejected", name, res["url"], h, None, 0)
        else:
            want[ds] = ("landed", name, res["url"], h, slug, len(model[1]))
    got = {r.dataset: tuple(r)[1:] for r in ingest.bronze_ingest(spark, folder).collect()}
    assert got == want
