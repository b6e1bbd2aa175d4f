"""Picking rows by a bitmap, and what the corpus pipeline keeps. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import quality, rows
from fleetlake.session import stage
from test_corpus_operators import documents, sentence


@pytest.mark.parametrize("bits", [1 << 26, 1 << 17])
def test_no_wanted_row_is_missed(spark, monkeypatch, bits):
    monkeypatch.setattr(rows, "FILTER_BITS", bits)
    table = spark.range(-3000, 3000).selectExpr("if(id = 0, null, id) id", "'x' a", "1 b")
    wanted = table.where("id % 7 = 1").select("id").union(table.where("id IS NULL").select("id"))
    found = rows.possibly_in(table, F.col("id"), wanted)
    assert found.columns == ["id", "a", "b", "possible"] and found.count() == 6000
    passed = {r.id for r in found.where("possible").collect()}
    assert {i for i in range(-3000, 3000) if i and (i % 7 if i > 0 else -(-i % 7)) == 1} <= passed
    assert len(passed) < 500 and None not in passed
    assert not rows.possibly_in(table, F.col("id"), wanted.limit(0)).where("possible").count()


def test_quality_with_a_column_of_that_name(spark):
    docs = documents(spark, [sentence(1), "short"]).withColumn("quality", F.lit("high"))
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    kept = quality.reject_low_quality(docs, labels)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]


def test_pipeline_rows(spark, workdir):
    draw = random.Random(2)
    good = [sentence(i, draw.randint(60, 200)) for i in range(120)]
    item = sentence(999, 40)
    texts = [*good, *good[:30], "too short", None, f"{sentence(500, 30)} {item} {sentence(501, 30)}"]
    docs = documents(spark, texts).select("doc_id", "text", "lang", "source")
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 120, 5)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept, steps = docs, {}
    for name, function in corpus_pipeline.STAGES:
        kept = stage(function(spark, kept, workdir), name)
        steps[name] = sorted(r.doc_id for r in kept.select("doc_id").collect())
    leaked = len(texts) - 1
    assert steps["quality"] == [*range(150), leaked]
    assert steps["near_duplicates"] == [*range(120), leaked]
    assert steps["decontamination"] == [*range(120)]
    assert set(steps["mixing"]) <= set(range(120)) and steps["sharding"] == steps["mixing"]
    assert max(map(steps["mixing"].count, range(120))) <= 3
