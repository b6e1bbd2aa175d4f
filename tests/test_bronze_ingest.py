"""Landing of raw Bronze tables in small catalogs. All replies and payloads are made up."""

import hashlib
import json
from datetime import datetime

from fleetlake.plans.ingest import bronze_ingest
from fleetlake.sources.payloads import raw_columns

HEADER = "UF;Município;Marca Modelo;Ano Fabricação Veículo CRV;Qtd. Veículos\r\n"
DAY = datetime(2024, 1, 1)


def catalog(spark, folder, payloads, committed=()):
    """Tables for datasets with one nameless resource each; ``committed`` ones are in the ledger."""
    replies, files, ledger = [], [], []
    for i, (dataset, line) in enumerate(payloads.items()):
        url = f"http://portal.test/{dataset}.csv"
        resource = {"id": dataset, "url": url, "format": "CSV", "created": "2024-01-01T00:00:00"}
        body = {"success": True, "result": {"name": dataset, "resources": [resource]}}
        replies.append((i, dataset, DAY, json.dumps(body)))
        content = (HEADER + line + "\r\n").encode()
        files.append((2 * i, dataset, url, datetime(2023, 1, 1), b"an older download"))
        files.append((2 * i + 1, dataset, url, DAY, content))
        if dataset in committed:
            ledger.append((i, dataset, 1, hashlib.md5(content).hexdigest(), f"{dataset}_2024_01", DAY))
    for name, rows, schema in (
        ("portal_replies", replies, "reply_id long, dataset string, fetched_at timestamp, body string"),
        ("landed_files", files, "file_id long, dataset string, url string, landed_at timestamp, content binary"),
        (
            "load_ledger",
            ledger,
            "entry_id long, dataset string, seq long, content_hash string, snapshot string, committed_at timestamp",
        ),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_nothing_lands_when_all_payloads_are_unchanged(spark, workdir):
    catalog(spark, workdir, {"a": "SP;X;FIAT/UNO;2010;3", "b": "RJ;Y;VW/GOL;2011;4"}, committed=("a", "b"))
    found = bronze_ingest(spark, workdir, f"{workdir}/bronze").collect()
    assert {r.dataset: (r.status, r.lines) for r in found} == {"a": ("unchanged", 0), "b": ("unchanged", 0)}


def test_datasets_with_one_slug_land_apart_and_replace_their_own_table(spark, workdir):
    catalog(spark, workdir, {"a": "SP;X;FIAT/UNO;2010;3", "b": "RJ;Y;VW/GOL;2011;4"})
    for _ in range(2):
        found = bronze_ingest(spark, workdir, f"{workdir}/bronze").collect()
        assert {r.status for r in found} == {"landed"} and len({r.bronze_name for r in found}) == 1
        stored = raw_columns(spark.read.parquet(f"{workdir}/bronze")).select("dataset", "uf").collect()
        assert sorted(map(tuple, stored)) == [("a", "SP"), ("b", "RJ")]
