"""Maker suggestions: held-out accuracy on labels the rules do classify."""

from pyspark.sql import functions as F

from fleetlake.plans.suggest import labelled_vocabulary, maker_suggestion, suggest_makers
from fleetlake.sources.tables import FleetTables


def test_held_out_accuracy(spark, small):
    vocab = labelled_vocabulary(FleetTables(spark, small)).where(F.col("maker").isNotNull())
    held = F.pmod(F.xxhash64("label"), F.lit(5)) == 0
    training = vocab.where(~held)
    test = vocab.where(held)
    predicted = suggest_makers(training, test.select("label", "lines"))
    scored = test.join(predicted, "label", "left").collect()
    assert scored, "no held-out labels"
    hits = sum(1 for r in scored if r.suggested == r.maker)
    accuracy = hits / len(scored)
    assert accuracy >= 0.8, accuracy


def test_suggestions_cover_unclassified_labels(spark, small):
    out = maker_suggestion(spark, small).collect()
    for r in out:
        assert r.marca_modelo is None or isinstance(r.marca_modelo, str)
        if r.suggested_montadora is not None:
            assert 0 < r.confidence <= 1
