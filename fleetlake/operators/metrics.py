"""Aggregation operators: weighted totals and means, shares, rankings and deltas.

Every aggregate is a sum, so all of them are computed as partial (map-side) aggregates,
shuffled on their keys and finished; inputs are any table with a summable weight column
(``vehicles``) and a summable weighted-value column (``age_weight``), which can be Silver
rows or an already rolled-up table.  Sums stay integral and are divided once at the end,
so results do not depend on partitioning.

Conventions kept from the fleet metrics: a sum of only nulls is 0; a division by a zero
total is null; shares are fractions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import stage


def total_of(weight: str = "vehicles") -> Column:
    """Sum of the weight, nulls skipped, 0 when every value is null."""
    return F.coalesce(F.sum(F.col(weight)), F.lit(0)).cast("bigint")


def group_total(
    df: DataFrame, keys: Sequence[str], weight: str = "vehicles", out: str = "total_veiculos"
) -> DataFrame:
    """One row per key combination (null keys form their own group) with the weight's sum."""
    return df.groupBy(*keys).agg(total_of(weight).alias(out))


def weighted_mean(
    df: DataFrame,
    keys: Sequence[str],
    weight: str = "vehicles",
    weighted_value: str = "age_weight",
    out_total: str = "total_veiculos",
    out_mean: str = "idade_media",
) -> DataFrame:
    """Total weight and ``sum(weighted_value) / sum(weight)`` per key combination.

    Rows whose value is unknown carry a null ``weighted_value``: they add weight to the
    denominator only.  The mean is null when the total weight is 0.
    """
    return (
        df.groupBy(*keys)
        .agg(total_of(weight).alias(out_total), total_of(weighted_value).alias("__wsum"))
        .withColumn(out_mean, F.try_divide(F.col("__wsum"), F.col(out_total)).cast("double"))
        .drop("__wsum")
    )


def grand_total(df: DataFrame, weight: str) -> Column:
    """Scalar subquery with the sum of ``weight`` over all rows (0 when all null)."""
    return df.select(total_of(weight)).scalar()


def share_of_total(
    grouped: DataFrame,
    total: str = "total_veiculos",
    out: str = "participacao_pct",
    grand: Column | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``total / G``: G is ``grand`` (a scalar) or, with ``within``, the group's total.

    Null when the denominator is 0.  With ``within`` each group is summed and joined back, so
    that no task has to hold a large one; null group values match each other.
    """
    if within:
        sums = grouped.groupBy(*[F.col(c).alias(f"__of_{c}") for c in within]).agg(
            F.sum(total).alias("__group_total")
        )
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in within])
        share = F.try_divide(F.col(total), F.col("__group_total")).cast("double").alias(out)
        return grouped.join(sums, same).select(*grouped.columns, share)
    if grand is not None:
        denom = grand
    else:
        denom = grand_total(grouped, total)
    return grouped.withColumn(out, F.try_divide(F.col(total), denom).cast("double"))


def pareto(
    totals: DataFrame,
    key: str,
    total: str = "total_veiculos",
    rank_out: str = "ranking_modelo",
    share_out: str = "participacao_pct",
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank keys 1..n by ``total`` descending (ties by key ascending) with cumulative share.

    A global window would move every row into one task.  Instead the rows are cut into ranges of
    that order, each is counted and summed, and a window over these few sums says what comes
    before each range; within the ranges windows run in parallel.  Keys take part in the order,
    so rows of equal totals are cut like any others.  The ranges are stored first, because
    a repeated task could cut them elsewhere.

    With ``by`` (e.g. a release id) the curve is computed independently per group.  The share
    refers to the sum of all totals, and is null where that is 0.
    """
    by = list(by)
    order = [F.col(total).desc(), F.col(key).asc()]
    ranges = stage(
        totals.repartitionByRange(*[F.col(c).asc() for c in by], *order).withColumn(
            "__range", F.spark_partition_id()
        ),
        "ranges",
    )
    sums = ranges.groupBy(*by, "__range").agg(F.count(F.lit(1)).alias("__rows"), F.sum(total).alias("__sum"))
    group = Window.partitionBy(*by)
    before = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        *by,
        "__range",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rows_before"),
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__sum_before"),
        F.sum("__sum").over(group).alias("__grand"),
    )
    inside = Window.partitionBy(*by, "__range").orderBy(*order)
    running = F.sum(total).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ranges.withColumn("__place", F.row_number().over(inside)).withColumn("__running", running)
    return ranked.join(sums, [*by, "__range"]).select(
        *totals.columns,
        (F.col("__rows_before") + F.col("__place")).cast("bigint").alias(rank_out),
        F.try_divide(F.col("__sum_before") + F.col("__running"), F.col("__grand")).cast("double").alias(share_out),
    )


def top_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_out: str = "ranking",
) -> DataFrame:
    """Number rows 1..n within each partition by ``order`` and keep ranks up to ``limit``.

    ``row_number() <= k`` is planned as a group limit, so each task keeps at most ``k``
    rows per partition before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_out, F.row_number().over(w)).where(F.col(rank_out) <= limit)


def delta(
    current: DataFrame,
    previous: DataFrame,
    keys: Sequence[str],
    weight: str = "vehicles",
    keep_previous_only: bool = False,
) -> DataFrame:
    """Current and previous totals per key and their difference.

    Both sides are aggregated before the join.  Keys present only in ``previous`` are
    omitted unless ``keep_previous_only``; a missing side counts as 0.  Null keys match
    null keys.
    """
    cur = group_total(current, keys, weight, "frota_atual")
    prev = group_total(previous, keys, weight, "frota_anterior").select(
        *[F.col(k).alias(f"__prev_{k}") for k in keys], "frota_anterior"
    )
    how = "full" if keep_previous_only else "left"
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__prev_{k}"))
        cond = term if cond is None else cond & term
    joined = cur.join(prev, cond, how)
    key_cols = [F.coalesce(F.col(k), F.col(f"__prev_{k}")).alias(k) for k in keys]
    atual = F.coalesce(F.col("frota_atual"), F.lit(0)).cast("bigint")
    anterior = F.coalesce(F.col("frota_anterior"), F.lit(0)).cast("bigint")
    return joined.select(
        *key_cols,
        atual.alias("frota_atual"),
        anterior.alias("frota_anterior"),
        (atual - anterior).alias("entrada_liquida"),
    )


def delta_by_side(
    df: DataFrame,
    keys: Sequence[str],
    is_current: Column,
    weight: str = "vehicles",
    keep: str = "current",
) -> DataFrame:
    """Current and previous totals per key from rows of both snapshots, in one aggregate.

    ``is_current`` tells the side of each row (true: current, false: previous).  Null keys
    group together.  ``keep`` selects the groups returned: ``current`` (present in the
    current rows), ``either`` (present on either side) or ``changed`` (present on one side
    only, or with different totals; adds ``kind`` and leaves a missing side's total null).
    One shuffle on the keys, with map-side partial sums; no join.
    """
    cur_w = F.when(is_current, F.col(weight))
    prev_w = F.when(~is_current, F.col(weight))
    agg = df.groupBy(*keys).agg(
        F.count(F.when(is_current, 1)).alias("__in_cur"),
        F.count(F.when(~is_current, 1)).alias("__in_prev"),
        F.coalesce(F.sum(cur_w), F.lit(0)).cast("bigint").alias("__cur"),
        F.coalesce(F.sum(prev_w), F.lit(0)).cast("bigint").alias("__prev"),
    )
    in_cur, in_prev = F.col("__in_cur") > 0, F.col("__in_prev") > 0
    if keep == "changed":
        kind = (
            F.when(~in_prev, F.lit("added"))
            .when(~in_cur, F.lit("removed"))
            .otherwise(F.lit("changed"))
        )
        return agg.where(~in_cur | ~in_prev | (F.col("__cur") != F.col("__prev"))).select(
            *keys,
            F.when(in_cur, F.col("__cur")).alias("frota_atual"),
            F.when(in_prev, F.col("__prev")).alias("frota_anterior"),
            kind.alias("kind"),
        )
    wanted = in_cur if keep == "current" else (in_cur | in_prev)
    return agg.where(wanted).select(
        *keys,
        F.col("__cur").alias("frota_atual"),
        F.col("__prev").alias("frota_anterior"),
        (F.col("__cur") - F.col("__prev")).alias("entrada_liquida"),
    )


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Weighted quantiles per group: the smallest value whose cumulative weight reaches q*W.

    Rows are first summed into a (group, value) histogram, which is small because values
    repeat; a window per group then accumulates weights in value order.  The answer is an
    exact weighted quantile, so it is within any stated rank error.
    """
    hist = df.groupBy(*keys, value).agg(F.sum(F.col(weight)).alias("__w"))
    w_all = Window.partitionBy(*keys)
    w_cum = Window.partitionBy(*keys).orderBy(F.col(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.withColumn("__cum", F.sum("__w").over(w_cum)).withColumn(
        "__total", F.sum("__w").over(w_all)
    )
    aggs = [
        F.min(F.when(F.col("__cum") >= F.lit(q) * F.col("__total"), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return hist.groupBy(*keys).agg(*aggs)
