"""Structural cleanup: header tidying, empty rows and columns, canonical column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import (
    bronze_column_name,
    canonical_column_name,
    fold_accents,
    strip_edges,
)


def _ref(name: str) -> Column:
    """Reference a column whose name may contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_null(columns: Sequence[str]) -> Column:
    """True when every listed column is null in the row."""
    if not columns:
        return F.lit(True)
    cond = _ref(columns[0]).isNull()
    for name in columns[1:]:
        cond = cond & _ref(name).isNull()
    return cond


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that are null in every one of ``columns`` (default: all columns)."""
    columns = list(columns) if columns is not None else df.columns
    return df.where(~all_null(columns))


def empty_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Names among ``columns`` that are null in every row, found with one aggregate."""
    columns = list(columns) if columns is not None else df.columns
    if not columns:
        return []
    row = df.agg(*[F.count(_ref(c)).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    return [c for i, c in enumerate(columns) if row[f"c{i}"] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row (one aggregate action, then a projection)."""
    gone = set(empty_columns(df))
    return df.select(*[_ref(c) for c in df.columns if c not in gone])


def _rename_all(df: DataFrame, names: list[str]) -> DataFrame:
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {old!r} would both be named {new!r}"
            )
        seen[new] = old
    return df.toDF(*names)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Tidy headers: strip, lower-case, turn each space into ``_``; accents and dots stay."""
    return _rename_all(df, [bronze_column_name(c) for c in df.columns])


def canonical_columns(df: DataFrame) -> DataFrame:
    """Upper-case, fold accents and delete dots in headers, then map the five source names.

    Other names pass through in their computed form; two columns mapping to one name are
    rejected instead of silently shadowing each other.
    """
    return _rename_all(df, [canonical_column_name(c) for c in df.columns])


def normalize_columns(
    df: DataFrame, sources: dict[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` plus each ``out`` = normalised text of ``sources[out]``.

    Normalisation is edge trimming, upper-casing and accent folding.  It is planned as two
    projections: the first (trim, upper-case) compiles to whole-stage code; the second
    holds only the accent fold, which calls ICU and cannot be compiled, so that the
    interpreted operator stays as thin as possible.
    """
    trimmed = df.select(
        *[_ref(c) for c in keep],
        *[F.upper(strip_edges(_ref(src))).alias(f"__trim_{out}") for out, src in sources.items()],
    )
    return trimmed.select(
        *[_ref(c) for c in keep],
        *[fold_accents(F.col(f"__trim_{out}")).alias(out) for out in sources],
    )
