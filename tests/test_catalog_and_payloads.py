"""Catalog replies and landed payloads built in the test."""

import datetime as dt
import io
import json
import zipfile

from pyspark.sql import functions as F
from fleetlake.sources import payloads as pl

REPLY_SCHEMA = "reply_id bigint, dataset string, fetched_at timestamp, body string"
T0 = dt.datetime(2025, 1, 1)

# made-up portal replies for the test
RESOURCES = [
    {"name": "Frota A", "url": "a.csv", "format": "CSV", "created": "2025-01-10T08:00:00"},
    {"name": "Frota B", "url": "b.zip", "format": "ZIP", "created": "2025-02-10T08:00:00"},
    {"name": "Frota C", "url": "c.csv", "format": "CSV", "created": "2025-02-10T08:00:00"},
    {"name": "Frota D", "url": "", "format": "CSV", "created": "2025-03-10T08:00:00"},
    {"name": "Frota E", "url": "e.csv", "format": "CSV"},
]


def _replies(spark):
    ok = json.dumps({"success": True, "result": {"resources": RESOURCES}})
    return spark.createDataFrame(
        [
            (1, "frota", T0, ok),
            (1, "frota", T0, ok),
            (2, "frota", T0, ok[: len(ok) // 2]),
            (3, "frota", T0, json.dumps({"success": "true", "result": {"resources": RESOURCES}})),
            (4, "frota", T0, json.dumps({"success": False, "error": {"message": "x"}})),
        ],
        REPLY_SCHEMA,
    )


HEADER = "UF;Município;Marca Modelo;Ano Fabricação Veículo CRV;Qtd. Veículos;Obs"
ROWS = [
    " são paulo ;Campinas;VW/GOL;2015; 10.0;",
    'SAO PAULO;"Santos; Centro";FIAT/UNO;NA;30;',
    ";;;;;",
    "Bahia;Ilhéus;FIAT",
]


def _zip(data: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("frota.csv", data)
        z.writestr("leia-me.txt", b"readme")
    return buf.getvalue()


def _payloads(spark, text):
    utf8 = text.encode("utf-8")
    latin = text.encode("latin-1")
    bom = b"\xef\xbb\xbf" + utf8
    blobs = [utf8, latin, bom, _zip(utf8), _zip(latin)]
    rows = [(i, "d", f"u{i}", T0, b) for i, b in enumerate(blobs)]
    return spark.createDataFrame(rows, "file_id bigint, dataset string, url string, landed_at timestamp, content binary")


def test_every_encoding_and_archive_gives_the_same_rows(spark):
    text = "\r\n".join([HEADER] + ROWS) + "\r\n"
    files = _payloads(spark, text)
    parsed = pl.parsed_lines(files)
    rows = pl.scan_landed_payloads(files, parsed).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_id, []).append(tuple(r)[1:])
    assert set(by_file) == {0, 1, 2, 3, 4}
    expected = sorted(
        [
            (1, " são paulo ", "Campinas", "VW/GOL", "2015", " 10.0"),
            (2, "SAO PAULO", "Santos; Centro", "FIAT/UNO", None, "30"),
            (3, None, None, None, None, None),
            (4, "Bahia", "Ilhéus", "FIAT", None, None),
        ]
    )
    for got in by_file.values():
        assert sorted(got) == expected
    names = {
        (r.file_id, r.position): r.canonical for r in pl.header_mapping(parsed).collect()
    }
    assert [names[(0, i)] for i in range(6)] == [
        "uf", "municipio", "marca_modelo", "ano_fabricacao", "quantidade_veiculos", "OBS"
    ]
    short = pl.malformed_lines(parsed).where(F.col("file_id") == 0).collect()
    assert [(r.line_no, r.fields, r.expected, r.kind) for r in short] == [(4, 3, 6, "short")]


def test_long_line_or_missing_column_rejects_the_file(spark):
    long_text = "\n".join([HEADER, "A;B;C;D;E;F;G"])
    missing = "\n".join(["UF;Município;Marca Modelo;Ano Fabricação Veículo CRV", "A;B;C;D"])
    empty_count = "\n".join([HEADER, "A;B;C;2000;;"])
    rows = [(i, "d", f"u{i}", T0, t.encode()) for i, t in enumerate([long_text, missing, empty_count])]
    files = spark.createDataFrame(rows, "file_id bigint, dataset string, url string, landed_at timestamp, content binary")
    parsed = pl.parsed_lines(files)
    checks = {r.file_id: r for r in pl.payload_checks(files, parsed).collect()}
    assert checks[0].reason.startswith("line with more fields")
    assert checks[1].missing == ["quantidade_veiculos"]
    assert checks[2].missing == ["quantidade_veiculos"]
    assert pl.scan_landed_payloads(files, parsed).count() == 0


def test_content_hash_is_md5_of_raw_bytes(spark):
    import hashlib

    files = _payloads(spark, "\n".join([HEADER] + ROWS))
    got = {r.file_id: (r.content_hash, r.bytes) for r in pl.content_hash(files).collect()}
    for r in files.collect():
        assert got[r.file_id] == (hashlib.md5(bytes(r.content)).hexdigest(), len(r.content))


def test_files_in_storage_parse_like_landed_payloads(spark, workdir):
    import os

    text = "\r\n".join([HEADER] + ROWS) + "\r\n"
    for name, data in (("a.csv", text.encode("latin-1")), ("b.zip", _zip(text.encode("utf-8")))):
        with open(os.path.join(workdir, name), "wb") as fh:
            fh.write(data)
    files = pl.read_payload_files(spark, workdir, dataset="d")
    rows = pl.scan_landed_payloads(files, pl.parsed_lines(files)).collect()
    assert len(rows) == 2 * len(ROWS)
    assert len({r.file_id for r in rows}) == 2
