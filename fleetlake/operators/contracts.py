"""Data-contract checks.  Each check returns its violations as rows; ``fail`` variants raise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import contains_literal


class ContractError(RuntimeError):
    """A data contract does not hold; the message names what is wrong."""


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Raise unless every required column is present; checked on the schema, no job runs."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ContractError(
            f"required columns missing: {missing}; present columns: {df.columns}"
        )
    return df


def enforce_schema(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Select the contract's columns in order, cast to the contract's types."""
    require_columns(df, [name for name, _ in contract])
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in contract])


def duplicate_keys(dim: DataFrame, key: str, active: str | None = None) -> DataFrame:
    """Keys that occur more than once among active rows (``active`` true; false/null ignored).

    Returns ``key`` and ``rows``; an empty result means lookups on ``key`` are unambiguous.
    """
    rows = dim.where(F.col(active) == F.lit(True)) if active else dim
    return (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def assert_unique_key(dim: DataFrame, key: str, active: str | None = None) -> None:
    """Raise when an active key repeats, even one that no fact uses."""
    bad = duplicate_keys(dim, key, active).limit(5).collect()
    if bad:
        listed = ", ".join(f"{r[key]!r} x{r['rows']}" for r in bad)
        raise ContractError(f"dimension key {key!r} is not unique among active rows: {listed}")


def containment_violations(
    df: DataFrame, haystack: str, needle: str, weight: str | None = None
) -> DataFrame:
    """Groups of rows whose ``haystack`` still contains ``needle`` as a substring.

    One row per distinct (needle, haystack) pair with ``lines`` and, given a weight
    column, ``vehicles`` (sum, nulls skipped, 0 when all null).
    """
    hits = df.where(contains_literal(haystack, needle))
    aggs = [F.count(F.lit(1)).alias("lines")]
    if weight:
        aggs.append(F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("vehicles"))
    return hits.groupBy(needle, haystack).agg(*aggs)


def check_containment(
    df: DataFrame, haystack: str, needle: str, weight: str | None = None, mode: str = "report"
) -> DataFrame:
    """Report violations (default) or, in ``fail`` mode, raise when any exists."""
    if mode not in ("report", "fail"):
        raise ValueError("mode must be 'report' or 'fail'")
    found = containment_violations(df, haystack, needle, weight)
    if mode == "fail":
        first = found.limit(1).collect()
        if first:
            r = first[0]
            raise ContractError(
                f"{haystack!r} still contains {needle!r}: {r[haystack]!r} under {r[needle]!r}"
            )
    return found
