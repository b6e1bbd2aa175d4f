"""Line-level and dimension audits over all Bronze lines.

These jobs explain what Silver does to the raw lines: how text normalises, which states and
labels fail to map, which numbers fail to parse, which lines repeat or land late, and one
quality line per release.  Where a report only needs counts per raw value, the lines are
first aggregated by the raw value (a partial aggregate collapses hot values map-side) and the
expensive normalisation then runs once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.numeric import parse_integral
from fleetlake.functions.text import fold_accents, normalize_text, repair_mojibake
from fleetlake.operators.cleaning import all_null, normalize_columns
from fleetlake.operators.contracts import assert_unique_key, duplicate_keys
from fleetlake.operators.dimensions import (
    classify_by_rules,
    extract_residual,
    lookup_canonical,
    rule_matches,
    validate_rules,
)
from fleetlake.plans.silver import (
    REQUIRED_FIELDS,
    SOURCE_FIELDS,
    label_dictionary,
    non_empty_lines,
    required_field_counts,
)
from fleetlake.session import spread, stage
from fleetlake.sources.tables import FleetTables

TEXT_FIELDS = ("uf", "municipio", "marca_modelo")

# Reference SQL (DuckDB) for the audits whose result SQL states directly.
DUPLICATE_LINES_SQL = """
SELECT release_id, line_no, CAST(count(*) AS BIGINT) AS copies
FROM fleet_bronze
GROUP BY release_id, line_no
HAVING count(*) > 1
"""

LATE_LINES_SQL = """
WITH nxt AS (
  SELECT r.release_id,
         (SELECT min(r2.published_at) FROM fleet_releases r2
          WHERE r2.published_at > r.published_at) AS next_published_at
  FROM fleet_releases r
)
SELECT n.release_id,
       CAST(count(b.release_id) FILTER (
         WHERE n.next_published_at IS NOT NULL AND b.landed_at > n.next_published_at
       ) AS BIGINT) AS late_lines,
       max(b.landed_at) AS last_landed_at
FROM nxt n LEFT JOIN fleet_bronze b ON b.release_id = n.release_id
GROUP BY n.release_id
"""

EMPTY_COLUMNS_SQL = """
WITH c AS (
  SELECT release_id,
         count(uf) AS n_uf, count(municipio) AS n_municipio, count(marca_modelo) AS n_marca_modelo,
         count(ano_fabricacao_veiculo_crv) AS n_ano, count(qtd_veiculos) AS n_qtd, count(obs) AS n_obs
  FROM fleet_bronze GROUP BY release_id
), e AS (
  SELECT r.release_id,
         list_sort(list_filter([
           CASE WHEN coalesce(c.n_ano, 0) = 0 THEN 'ano_fabricacao_veiculo_crv' END,
           CASE WHEN coalesce(c.n_marca_modelo, 0) = 0 THEN 'marca_modelo' END,
           CASE WHEN coalesce(c.n_municipio, 0) = 0 THEN 'municipio' END,
           CASE WHEN coalesce(c.n_obs, 0) = 0 THEN 'obs' END,
           CASE WHEN coalesce(c.n_qtd, 0) = 0 THEN 'qtd_veiculos' END,
           CASE WHEN coalesce(c.n_uf, 0) = 0 THEN 'uf' END
         ], lambda x: x IS NOT NULL)) AS empty
  FROM fleet_releases r LEFT JOIN c ON c.release_id = r.release_id
)
SELECT release_id, empty, len(list_filter(empty, lambda x: x <> 'obs')) > 0 AS fails_required
FROM e
"""

DUPLICATE_ACTIVE_KEYS_SQL = """
SELECT uf_original, CAST(count(*) AS BIGINT) AS rows
FROM dim_uf
WHERE ativo
GROUP BY uf_original
HAVING count(*) > 1
"""


def _distinct_values(bronze: DataFrame, columns=TEXT_FIELDS) -> DataFrame:
    """Distinct non-null (column_name, value) pairs of the given text columns."""
    parts = [
        bronze.select(F.lit(c).alias("column_name"), F.col(c).alias("value")).where(
            F.col("value").isNotNull()
        )
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def normalize_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every Bronze line with its six text fields trimmed, upper-cased and accent-folded."""
    b = FleetTables(spark, root).fleet_bronze
    return normalize_columns(b, {c: c for c in SOURCE_FIELDS}, keep=["release_id", "line_no"])


def fold_accents_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw state, municipality and label values with their accent-folded text."""
    v = _distinct_values(FleetTables(spark, root).fleet_bronze)
    return v.withColumn("folded", fold_accents("value"))


def repair_encoding_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw values with their mojibake repair and whether it changed them."""
    v = _distinct_values(FleetTables(spark, root).fleet_bronze)
    repaired = v.withColumn("repaired", repair_mojibake("value"))
    return repaired.withColumn("changed", F.col("repaired") != F.col("value"))


def lookup_canonical_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line's normalised state spelling and canonical code (null when unmatched)."""
    t = FleetTables(spark, root)
    lines = normalize_columns(
        t.fleet_bronze, {"uf_normalized": "uf"}, keep=["release_id", "line_no"]
    )
    return lookup_canonical(lines, t.dim_uf, "uf_normalized", "uf").select(
        "release_id", "line_no", "uf_normalized", "uf"
    )


def assert_unique_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Active state-dimension keys that repeat; empty means the dimension is usable."""
    return duplicate_keys(FleetTables(spark, root).dim_uf, "uf_original", "ativo")


def _normalised_labels(bronze: DataFrame) -> DataFrame:
    raw = bronze.select("marca_modelo").where(F.col("marca_modelo").isNotNull()).distinct()
    return raw.select(normalize_text("marca_modelo").alias("marca_modelo")).distinct()


def classify_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct normalised label with the maker of its winning rule (null if none)."""
    t = FleetTables(spark, root)
    return classify_by_rules(_normalised_labels(t.fleet_bronze), t.dim_montadoras)


def extract_residual_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each classified label with its maker and the residual model name."""
    classified = classify_labels(spark, root).where(F.col("montadora").isNotNull())
    return extract_residual(classified).select("marca_modelo", "montadora", "modelo")


def coerce_numeric_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line's year and count parsed into integers (null when not integral)."""
    b = FleetTables(spark, root).fleet_bronze
    texts = normalize_columns(
        b,
        {"__year": "ano_fabricacao_veiculo_crv", "__count": "qtd_veiculos"},
        keep=["release_id", "line_no"],
    )
    return texts.select(
        "release_id",
        "line_no",
        parse_integral(F.col("__year"), "int").alias("ano_fabricacao"),
        parse_integral(F.col("__count"), "bigint").alias("quantidade_veiculos"),
    )


def unparseable_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised year and count texts that do not parse, with their line counts."""
    b = FleetTables(spark, root).fleet_bronze
    parts = []
    for source, name, kind in (
        ("ano_fabricacao_veiculo_crv", "ano_fabricacao", "int"),
        ("qtd_veiculos", "quantidade_veiculos", "bigint"),
    ):
        counted = (
            b.where(F.col(source).isNotNull())
            .groupBy(F.col(source).alias("raw"))
            .agg(F.count(F.lit(1)).alias("lines"))
        )
        norm = counted.select(
            F.lit(name).alias("column_name"),
            normalize_text("raw").alias("value"),
            "lines",
        )
        parts.append(norm.where(parse_integral(F.col("value"), kind).isNull()))
    return (
        parts[0].unionByName(parts[1])
        .groupBy("column_name", "value")
        .agg(F.sum("lines").cast("bigint").alias("lines"))
    )


def empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per release, the source columns null in every line and whether a required one is."""
    t = FleetTables(spark, root)
    counts = t.fleet_bronze.groupBy("release_id").agg(
        *[F.count(F.col(c)).alias(f"n_{c}") for c in SOURCE_FIELDS]
    )
    rel = t.fleet_releases.select("release_id").join(counts, "release_id", "left")
    empties = F.filter(
        F.array(
            *[
                F.when(F.coalesce(F.col(f"n_{c}"), F.lit(0)) == 0, F.lit(c))
                for c in SOURCE_FIELDS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    rel = rel.select("release_id", F.array_sort(empties).alias("empty"))
    fails = F.arrays_overlap(F.col("empty"), F.array(*[F.lit(c) for c in REQUIRED_FIELDS]))
    return rel.withColumn("fails_required", F.coalesce(fails, F.lit(False)))


def _line_measures(bronze: DataFrame) -> DataFrame:
    """Non-empty lines with their parsed count, for line and vehicle tallies."""
    texts = normalize_columns(
        non_empty_lines(bronze), {"__count": "qtd_veiculos"}, keep=["release_id", "uf", "marca_modelo"]
    )
    return texts.select(
        "release_id",
        "uf",
        "marca_modelo",
        parse_integral(F.col("__count"), "bigint").alias("__vehicles"),
    )


def unclassified_labels(spark: SparkSession, root: str) -> DataFrame:
    """Normalised labels no rule matches (one row for the null label), with the lines and
    vehicles Silver drops because of them."""
    t = FleetTables(spark, root)
    n_rules = validate_rules(t.dim_montadoras)
    per_raw = _line_measures(t.fleet_bronze).groupBy(F.col("marca_modelo").alias("raw_label")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("__vehicles").alias("vehicles")
    )
    known = label_dictionary(t.fleet_bronze, t.dim_montadoras, n_rules).select("raw_label")
    dropped = per_raw.join(known, "raw_label", "left_anti")
    return (
        dropped.select(normalize_text("raw_label").alias("marca_modelo"), "lines", "vehicles")
        .groupBy("marca_modelo")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.coalesce(F.sum("vehicles"), F.lit(0)).cast("bigint").alias("vehicles"),
        )
    )


def unmapped_states(spark: SparkSession, root: str) -> DataFrame:
    """Normalised state spellings no active dimension row maps, with lines and vehicles."""
    t = FleetTables(spark, root)
    assert_unique_key(t.dim_uf, "uf_original", "ativo")
    per_raw = (
        _line_measures(t.fleet_bronze)
        .where(F.col("uf").isNotNull())
        .groupBy(F.col("uf").alias("raw_uf"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("__vehicles").alias("vehicles"))
        .withColumn("uf_normalized", normalize_text("raw_uf"))
    )
    mapped = lookup_canonical(per_raw, t.dim_uf, "uf_normalized", "__uf", check_unique=False)
    return (
        mapped.where(F.col("__uf").isNull())
        .groupBy("uf_normalized")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.coalesce(F.sum("vehicles"), F.lit(0)).cast("bigint").alias("vehicles"),
        )
    )


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: labels it matches, labels it wins, and Bronze lines carrying those wins."""
    t = FleetTables(spark, root)
    rules = t.dim_montadoras
    n_rules = validate_rules(rules)
    per_raw = (
        t.fleet_bronze.where(F.col("marca_modelo").isNotNull())
        .groupBy(F.col("marca_modelo").alias("raw_label"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    per_label = (
        per_raw.select(normalize_text("raw_label").alias("label"), "lines")
        .groupBy("label")
        .agg(F.sum("lines").alias("lines"))
    )
    matches = rule_matches(per_label, "label", rules).where(F.col("__order").isNotNull())
    winner = matches.groupBy("label").agg(F.max("__order").alias("__winner"))
    scored = matches.join(winner, "label").withColumn(
        "__won", F.col("__order") == F.col("__winner")
    )
    per_rule = scored.groupBy(F.col("__order").alias("rule_order")).agg(
        F.count(F.lit(1)).alias("labels_matched"),
        F.count(F.when(F.col("__won"), 1)).alias("labels_won"),
        F.coalesce(F.sum(F.when(F.col("__won"), F.col("lines"))), F.lit(0)).alias("lines_won"),
    )
    out = rules.join(per_rule, "rule_order", "left")
    return out.select(
        "rule_order",
        "padrao_match",
        "montadora_canonica",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("labels_matched", "labels_won", "lines_won")
        ],
    )


def line_copies(lines: DataFrame) -> DataFrame:
    """(release, line) pairs with their number of copies.

    Nearly every pair is there once, so adding up before the shuffle would only fill memory.
    """
    keys = ["release_id", "line_no"]
    dealt = spread(lines.select(*keys), keys, lines.count())
    return dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_bronze_lines(spark: SparkSession, root: str) -> DataFrame:
    """(release, line) pairs landed more than once, with their number of copies."""
    return line_copies(FleetTables(spark, root).fleet_bronze).where(F.col("copies") > 1)


def next_publication(releases: DataFrame) -> DataFrame:
    """Each release with the smallest ``published_at`` greater than its own (null if none).

    The catalog is one row per release; the window runs over its distinct publication times.
    """
    times = releases.select("published_at").distinct()
    nxt = times.withColumn(
        "next_published_at", F.lead("published_at").over(Window.orderBy("published_at"))
    )
    return releases.select("release_id", "published_at").join(nxt, "published_at", "left")


def late_bronze_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per release, the lines that landed after the next release was published."""
    t = FleetTables(spark, root)
    per_time = t.fleet_bronze.groupBy("release_id", "landed_at").agg(
        F.count(F.lit(1)).alias("lines")
    )
    rel = next_publication(t.fleet_releases)
    joined = rel.join(per_time, "release_id", "left")
    late = F.when(
        F.col("next_published_at").isNotNull() & (F.col("landed_at") > F.col("next_published_at")),
        F.col("lines"),
    )
    return joined.groupBy("release_id").agg(
        F.coalesce(F.sum(late), F.lit(0)).cast("bigint").alias("late_lines"),
        F.max("landed_at").alias("last_landed_at"),
    )


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1)).cast("bigint")


def release_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One data-quality line per release: size, repeats, empties, lost states, unclassified
    labels, unparseable numbers, Silver size and containment violations."""
    t = FleetTables(spark, root)
    b = t.fleet_bronze
    assert_unique_key(t.dim_uf, "uf_original", "ativo")
    n_rules = validate_rules(t.dim_montadoras)
    empty = all_null(list(SOURCE_FIELDS))
    size = b.groupBy("release_id").agg(
        F.count(F.lit(1)).alias("lines"), _count_if(empty).alias("empty_lines")
    )
    distinct = line_copies(b).groupBy("release_id").agg(F.count("line_no").alias("__distinct_lines"))
    texts = normalize_columns(
        non_empty_lines(b).withColumnRenamed("marca_modelo", "raw_label"),
        {
            "__uf_norm": "uf",
            "__year_text": "ano_fabricacao_veiculo_crv",
            "__count_text": "qtd_veiculos",
        },
        keep=["release_id", "raw_label", "ano_fabricacao_veiculo_crv", "qtd_veiculos"],
    )
    rows = texts.select(
        "release_id",
        "__uf_norm",
        "raw_label",
        F.col("ano_fabricacao_veiculo_crv").isNotNull().alias("__has_year"),
        parse_integral(F.col("__year_text"), "int").alias("__year"),
        F.col("qtd_veiculos").isNotNull().alias("__has_count"),
        parse_integral(F.col("__count_text"), "bigint").alias("__count"),
    )
    rows = lookup_canonical(rows, t.dim_uf, "__uf_norm", "__uf", check_unique=False)
    labels = stage(label_dictionary(b, t.dim_montadoras, n_rules), "labels")
    rows = rows.join(labels, "raw_label", "left")
    classified = F.col("montadora").isNotNull()
    contained = classified & (F.instr(F.col("modelo"), F.col("montadora")) > 0)
    quality = rows.groupBy("release_id").agg(
        _count_if(F.col("__uf").isNull()).alias("null_uf"),
        _count_if(~classified).alias("unclassified"),
        _count_if(F.col("__has_year") & F.col("__year").isNull()).alias("bad_year"),
        _count_if(F.col("__has_count") & F.col("__count").isNull()).alias("bad_count"),
        _count_if(classified).alias("__silver_rows"),
        _count_if(contained).alias("__containment"),
    )
    checks = required_field_counts(b, ["release_id"]).select("release_id", "fails_required")
    out = (
        t.fleet_releases.select("release_id")
        .join(size, "release_id", "left")
        .join(distinct, "release_id", "left")
        .join(quality, "release_id", "left")
        .join(checks, "release_id", "left")
    )
    ok = ~F.coalesce(F.col("fails_required"), F.lit(True))
    zero = F.lit(0).cast("bigint")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), zero).cast("bigint")

    return out.select(
        "release_id",
        z("lines").alias("lines"),
        (z("lines") - z("__distinct_lines")).alias("repeated_lines"),
        z("empty_lines").alias("empty_lines"),
        z("null_uf").alias("null_uf"),
        z("unclassified").alias("unclassified"),
        z("bad_year").alias("bad_year"),
        z("bad_count").alias("bad_count"),
        F.when(ok, z("__silver_rows")).otherwise(zero).alias("silver_rows"),
        F.when(ok, z("__containment")).otherwise(zero).alias("containment"),
    )
