"""Column functions against Python's own text and number handling."""

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.functions.numeric import parse_integral
from fleetlake.functions.text import fold_accents, normalize_text, repair_mojibake

import plain_model as pm


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_fold_accents_equals_unicodedata(spark):
    chars = [chr(c) for c in range(0x20, 0x2500) if not 0xD800 <= c < 0xE000]
    words = ["".join(chars[i : i + 7]) for i in range(0, len(chars), 7)]
    df = _one_col(spark, words + [None, "", "São João", "ÇÃO", " x "])
    got = df.select("s", fold_accents("s").alias("f")).collect()
    for row in got:
        want = None if row.s is None else pm.fold(row.s)
        assert row.f == want, repr(row.s)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_normalize_text_equals_python(spark, values):
    rows = _one_col(spark, values).select("s", normalize_text("s").alias("n")).collect()
    for row in rows:
        want = pm.norm(row.s)
        if any(ord(c) in (0x19B, 0x264, 0x1C8A) for c in row.s):
            continue  # case mappings newer than the JVM's Unicode tables
        assert row.n == want, repr(row.s)


def test_normalize_text_examples(spark):
    cases = {
        "  são paulo\t": "SAO PAULO",
        " SERRA AZUL\x1c": "SERRA AZUL",
        "1º": "1o",
        "straße": "STRASSE",
        "a  b": "A  B",
        "": "",
    }
    df = _one_col(spark, list(cases) + [None])
    got = {r.s: r.n for r in df.select("s", normalize_text("s").alias("n")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_repair_mojibake(spark):
    # made-up values for the test: UTF-8 bytes of accented text read as Latin-1
    good = "SÃO JOÃO"
    broken = good.encode("utf-8").decode("latin-1")
    df = _one_col(spark, [broken, good, "ASCII", "SÃO€", None])
    got = {r.s: r.r for r in df.select("s", repair_mojibake("s").alias("r")).collect()}
    assert got[broken] == good
    assert got[good] == good
    assert got["ASCII"] == "ASCII"
    assert got["SÃO€"] == "SÃO€"
    assert got[None] is None


@pytest.mark.parametrize(
    "text,year,count",
    [
        (" 12.0 ", 12, 12),
        ("12e0", 12, 12),
        ("12.5", None, None),
        ("-3", -3, -3),
        ("0", 0, 0),
        ("1.234", None, None),
        ("12,5", None, None),
        ("n/d", None, None),
        ("Sem Informação", None, None),
        ("19XX", None, None),
        ("NA", None, None),
        ("", None, None),
        (None, None, None),
        (".5e1", 5, 5),
        ("3000000000", None, 3000000000),
        ("1e30", None, None),
        ("NaN", None, None),
        ("Infinity", None, None),
    ],
)
def test_parse_integral(spark, text, year, count):
    df = _one_col(spark, [text]).select(
        parse_integral(normalize_text("s"), "int").alias("y"),
        parse_integral(normalize_text("s"), "bigint").alias("c"),
    )
    row = df.first()
    assert (row.y, row.c) == (year, count)
    assert (pm.parse_year(text), pm.parse_count(text)) == (year, count)
