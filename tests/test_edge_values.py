"""Values at the edges of the parsers, with expected results written by hand."""

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.numeric import parse_integral
from fleetlake.functions.text import repair_mojibake
from fleetlake.sources.payloads import raw_fields, unquote


@pytest.mark.parametrize(
    "text, expected",
    [
        ("9007199254740993.0", 9007199254740993),
        ("1E-400", None),
        ("1.00000000000000000001", None),
        ("1.5E1", 15),
        ("-0012.50E1", -125),
        ("0.0001E5", 10),
        ("0E999999999999", 0),
        ("1E99", None),
        ("9223372036854775808", None),
        ("12x", None),
    ],
)
def test_numbers_are_kept_exactly(spark, text, expected):
    assert spark.range(1).select(parse_integral(F.lit(text))).first()[0] == expected


def test_value_with_line_separator_at_its_end_is_unchanged(spark):
    rows = spark.createDataFrame([("abc ",), ("SÃ£o",)], "v string")
    assert [r[0] for r in rows.select(repair_mojibake("v")).collect()] == ["abc ", "São"]


def test_quoted_fields_of_any_length_and_content(spark):
    # Invented lines: a very long quoted field, a next-line character and doubled quotes.
    lines = ['1;"' + "x;" * 50_000 + '";2', '"a\u0085b";c', '"say ""hi""";']
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    found = [r[0] for r in rows.select(F.transform(raw_fields(F.col("line")), unquote)).collect()]
    assert found == [["1", "x;" * 50_000, "2"], ["a\u0085b", "c"], ['say "hi"', ""]]
