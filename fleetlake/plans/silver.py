"""Silver conformance of fleet releases.

A Bronze line is a vehicle count for one state, municipality, make/model label and year of
manufacture.  Silver keeps the classified lines with canonical values:

* text is trimmed, upper-cased and accent-folded (in that order);
* the state spelling is replaced by its canonical code from the active state dimension
  (unmatched spellings become null and the line stays);
* the label is classified by the maker rules and the model is what remains of the label
  once the maker is removed; lines no rule classifies are dropped;
* year and count are parsed into integers, and the vehicle age is derived.

Plan shape.  Labels are handled as a dictionary: the distinct raw labels are normalised and
classified once (labels x rules), and the fact rows join that small table on the raw label.
Catalyst/AQE broadcast the dictionary and the state dimension when they are small and fall
back to skew-aware shuffle joins otherwise.  Release-level checks (required columns, unique
dimension keys, valid rules) are small aggregate actions run before the main plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numeric import parse_integral, snapshot_age
from fleetlake.functions.text import normalize_text
from fleetlake.operators.cleaning import all_null, normalize_columns
from fleetlake.operators.contracts import ContractError, assert_unique_key, enforce_schema
from fleetlake.operators.dimensions import (
    extract_residual,
    lookup_canonical,
    rule_matches,
    validate_rules,
)
from fleetlake.session import stage

# Source text fields of a Bronze line, in file order; the first five are required.
SOURCE_FIELDS = (
    "uf",
    "municipio",
    "marca_modelo",
    "ano_fabricacao_veiculo_crv",
    "qtd_veiculos",
    "obs",
)
REQUIRED_FIELDS = SOURCE_FIELDS[:5]

# The Silver table contract: names, order and types.
SILVER_CONTRACT = (
    ("uf", "string"),
    ("municipio", "string"),
    ("montadora", "string"),
    ("modelo", "string"),
    ("ano_fabricacao", "int"),
    ("quantidade_veiculos", "bigint"),
    ("idade_veiculo", "int"),
)
SILVER_COLUMNS = tuple(name for name, _ in SILVER_CONTRACT)


def non_empty_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least one non-null source field."""
    return lines.where(~all_null(list(SOURCE_FIELDS)))


# --- release-level checks -----------------------------------------------------------------

def required_field_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Non-null counts of each required field (optionally per group, e.g. per release).

    Adds ``fails_required``: some required field is null in every line of the group.
    """
    aggs = [F.count(F.col(c)).alias(f"n_{c}") for c in REQUIRED_FIELDS]
    counted = lines.groupBy(*by).agg(*aggs) if by else lines.agg(*aggs)
    fails = F.lit(False)
    for c in REQUIRED_FIELDS:
        fails = fails | (F.col(f"n_{c}") == 0)
    return counted.withColumn("fails_required", fails)


def assert_required_fields(lines: DataFrame, what: str = "release") -> None:
    """Fail when a required source field is null in every line (or there are no lines)."""
    row = required_field_counts(lines).first()
    missing = [c for c in REQUIRED_FIELDS if row[f"n_{c}"] == 0]
    if missing:
        raise ContractError(f"{what}: required columns are empty or missing: {missing}")


def check_dimensions(dim_uf: DataFrame, rules: DataFrame) -> int:
    """Fail on an ambiguous state dimension or an invalid rule set; return the rule count."""
    assert_unique_key(dim_uf, "uf_original", "ativo")
    return validate_rules(rules)


# --- the row plan ---------------------------------------------------------------------------

def label_dictionary(lines: DataFrame, rules: DataFrame, n_rules: int) -> DataFrame:
    """Classified distinct raw labels: ``raw_label, montadora, modelo``.

    Unclassified labels are left out, which is what drops their lines from Silver.
    """
    raw = lines.select(F.col("marca_modelo").alias("raw_label")).where(
        F.col("raw_label").isNotNull()
    ).distinct()
    normalised = raw.select("raw_label", normalize_text("raw_label").alias("label"))
    matched = rule_matches(normalised, "label", rules)
    best = matched.groupBy("raw_label", "label").agg(
        F.max_by("__maker", "__order").alias("montadora")
    )
    classified = best.where(F.col("montadora").isNotNull())
    return extract_residual(classified, label="label", maker="montadora", out="modelo").select(
        "raw_label", "montadora", "modelo"
    )


def conform_lines(
    lines: DataFrame,
    dim_uf: DataFrame,
    rules: DataFrame,
    snapshot_year: Column | int,
    n_rules: int,
    keep: Sequence[str] = (),
    labels: DataFrame | None = None,
) -> DataFrame:
    """Silver rows for the given Bronze lines (checks are the caller's business).

    ``snapshot_year`` is a literal year or a column of ``lines`` (one year per release).
    ``keep`` names extra line columns carried through (e.g. ``release_id``).  ``labels`` is
    the label dictionary of these lines; by default it is built and staged first, so that
    the planner joins it knowing its real size.
    """
    if labels is None:
        labels = stage(label_dictionary(lines, rules, n_rules), "labels")
    year = F.lit(snapshot_year) if isinstance(snapshot_year, int) else snapshot_year
    texts = ("uf", "municipio", "ano_fabricacao_veiculo_crv", "qtd_veiculos")
    with_year = non_empty_lines(lines).select(
        *[F.col(c) for c in keep],
        *texts,
        F.col("marca_modelo").alias("raw_label"),
        year.cast("int").alias("__snapshot_year"),
    )
    folded = normalize_columns(
        with_year,
        {f"__n_{c}": c for c in texts},
        keep=[*keep, "raw_label", "__snapshot_year"],
    )
    # Numbers are parsed in a projection of their own, which compiles to whole-stage code.
    rows = folded.select(
        *[F.col(c) for c in keep],
        F.col("__n_uf").alias("__uf_norm"),
        F.col("__n_municipio").alias("municipio"),
        "raw_label",
        parse_integral(F.col("__n_ano_fabricacao_veiculo_crv"), "int").alias("ano_fabricacao"),
        parse_integral(F.col("__n_qtd_veiculos"), "bigint").alias("quantidade_veiculos"),
        "__snapshot_year",
    )
    rows = lookup_canonical(rows, dim_uf, "__uf_norm", "uf", check_unique=False)
    rows = rows.join(labels, "raw_label", "inner")
    rows = rows.withColumn(
        "idade_veiculo", snapshot_age(F.col("__snapshot_year"), F.col("ano_fabricacao"))
    )
    return rows.select(
        *[F.col(c) for c in keep],
        *[F.col(name).cast(dtype).alias(name) for name, dtype in SILVER_CONTRACT],
    )


def silver_rows(
    lines: DataFrame,
    dim_uf: DataFrame,
    rules: DataFrame,
    snapshot_year: int,
    what: str = "release",
) -> DataFrame:
    """Checked Silver for one release's Bronze lines, in the contract's column order.

    Fails when a required field is null in every line, when an active state key repeats,
    or when the rules are invalid; repeated lines stay and count again.
    """
    n_rules = check_dimensions(dim_uf, rules)
    assert_required_fields(lines, what)
    rows = conform_lines(lines, dim_uf, rules, snapshot_year, n_rules)
    return enforce_schema(rows, SILVER_CONTRACT)
