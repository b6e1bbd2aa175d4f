"""Rule classification with the index of needed text, against all rules on all labels."""

import random
import re

from pyspark.sql import functions as F

from fleetlake.operators.dimensions import needed_grams, rule_matches


def grams(spark, patterns):
    rows = spark.createDataFrame([(p,) for p in patterns], "p string")
    return {r.p: r.g for r in rows.select("p", needed_grams("p").alias("g")).collect()}


def test_needed_text_of_patterns(spark):
    assert grams(spark, [
        "MARLIN", "VT", "KESTREL|KST", r"M\.ROCHA", "(HALDEN|MARLIN) CARGO", "AB?C", "AB?CD", "AB{0}CDE", "A[|(]?XYZ",
        "(?i)marlin", r"\d+ABC", "((A|B)C)DEF", "ABC|.", "", "AB+C", r"\QA.B\E", "ÇÃO",
    ]) == {
        "MARLIN": ["MAR"], "VT": ["VT"], "KESTREL|KST": ["KES", "KST"], r"M\.ROCHA": ["ROC"],
        "(HALDEN|MARLIN) CARGO": [" CA"], "AB?C": None, "AB?CD": ["CD"], "AB{0}CDE": ["CDE"], "A[|(]?XYZ": ["XYZ"],
        "(?i)marlin": None, r"\d+ABC": None, "((A|B)C)DEF": None, "ABC|.": None, "": None, "AB+C": ["AB"],
        r"\QA.B\E": None, "ÇÃO": ["ÇÃO"],
    }


def test_thousands_of_rules(spark):
    draw = random.Random(4)
    names = ["".join(draw.choices("ABCÇÃ", k=draw.randint(1, 6))) for _ in range(3000)]
    shapes = ["{}", "{}|{}", "{} {}", "{}?{}", "({}|{})+ {}", "{}[A-C]{}", r"{}\.{}", r"{}\d*", "{}{{2}}{}", "^{}", "{}.*{}$"]
    rules = [
        (i, draw.choice(shapes).format(*draw.choices(names, k=3)), f"maker {i % 50}") for i in range(3000)
    ]
    labels = {" ".join(draw.choices(names, k=draw.randint(1, 4))).replace(" ", draw.choice(" ./2"), 1) for _ in range(150)} | {"", "A"}
    found = rule_matches(
        spark.createDataFrame([(label,) for label in labels], "label string"), "label",
        spark.createDataFrame(rules, "rule_order int, padrao_match string, montadora_canonica string"),
    ).where(F.col("__order").isNotNull())
    compiled = [(i, re.compile(r"\b" + pattern + r"\b")) for i, pattern, _ in rules]
    want = sorted((label, i) for label in labels for i, pattern in compiled if pattern.search(label))
    assert sorted((r.label, r["__order"]) for r in found.collect()) == want and len(want) > 1000
