"""A dimension of municipalities: one canonical name for all spellings of a town."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.text import repair_mojibake
from fleetlake.operators.cleaning import normalize_columns
from fleetlake.operators.dimensions import lookup_canonical
from fleetlake.session import stage
from fleetlake.sources.tables import FleetTables


def canonical_names(spellings: DataFrame) -> DataFrame:
    """Add ``municipio_canonico`` to rows of ``uf``, ``municipio_original`` and ``lines``.

    Spellings of a state mean the same town if their repaired and normalised names have the same
    letters and digits.  The town takes the name that most lines carry, the smallest if several do.
    A name without letters and digits means no town and gives null.
    """
    repaired = spellings.withColumn("repaired", repair_mojibake("municipio_original"))
    named = normalize_columns(repaired, {"name": "repaired"}, keep=spellings.columns)
    named = named.withColumn("name", F.regexp_replace("name", r"(?U)\s+", " "))
    # Folding leaves a few letters in lower case, so case is removed once more.
    town = F.upper(F.regexp_replace("name", r"[^\p{L}\p{Nd}]+", ""))
    named = stage(named.withColumn("town", town), "municipality-names")
    names = named.where("town != ''").groupBy("uf", "town", "name").agg(F.sum("lines").alias("carried"))
    best = names.groupBy("uf", "town").agg(
        F.min_by("name", F.struct(-F.col("carried"), F.col("name"))).alias("municipio_canonico")
    )
    return named.join(best, ["uf", "town"], "left").select(
        "uf", "municipio_original", "municipio_canonico", "lines"
    )


def municipality_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a municipality in the Bronze lines of all releases, with its town's name.

    Lines without a municipality or a known state are left out.  Fails if an active state key repeats.
    """
    t = FleetTables(spark, root)
    # Lines are counted by their raw values first, so each spelling is normalised once.
    raw = (
        t.fleet_bronze.where("uf IS NOT NULL AND municipio IS NOT NULL")
        .groupBy(F.col("uf").alias("raw_uf"), F.col("municipio").alias("municipio_original"))
        .agg(F.count("*").alias("raw_lines"))
    )
    states = normalize_columns(raw, {"state": "raw_uf"}, keep=["municipio_original", "raw_lines"])
    known = lookup_canonical(states, t.dim_uf, "state", "uf").where("uf IS NOT NULL")
    return canonical_names(known.groupBy("uf", "municipio_original").agg(F.sum("raw_lines").alias("lines")))
