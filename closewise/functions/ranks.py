"""Company-wide ranks without a single-task window.

A window ordered over a whole month puts every manager of that month in one
task.  Instead the values are first reduced to their distinct values with a
count (partial aggregation collapses a hot value to one row), the distinct
values are range-partitioned across the cluster, each range computes local
positions with a window bounded by its own size, and the totals of the
earlier ranges are added as an offset.  The result is joined back to the rows.

``rank`` (gaps after ties) is 1 + the number of rows strictly ahead;
``dense_rank`` is 1 + the number of distinct values strictly ahead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RankSpec:
    """How one metric is ranked."""

    metric: str
    descending: bool = False
    nulls_first: bool = False
    dense: bool = False


def ordered_offsets(values: DataFrame, group_cols: list, order: list, weight: str | None,
                    keep: Callable[[DataFrame], DataFrame], partitions: int = 0) -> DataFrame:
    """Add ``_before`` (sum of ``weight`` over rows strictly earlier in the group's
    order) and ``_dense_before`` (number of rows strictly earlier).

    ``values`` must hold each order key at most once per group.  ``order`` is a
    list of sort columns (with direction).  The work is spread over
    ``partitions`` range partitions (0: as many as adaptive execution sizes
    from the data); no group is gathered into one task.

    The range bounds come from sampling, and the partition ids are read by two
    branches (range totals and in-range positions).  ``keep`` stores the
    assignment once (``session.materialize``), so both branches see the same
    ids even if the plan is executed more than once.
    """
    w = F.col(weight) if weight else F.lit(1)
    by = [*[F.col(g).asc_nulls_first() for g in group_cols], *order]
    # With no fixed count, adaptive execution sizes (coalesces) the ranges from the data.
    spread = values.repartitionByRange(partitions, *by) if partitions else values.repartitionByRange(*by)
    ranged = (spread
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_w", w.cast("long")))
    ranged = keep(ranged)
    # a row for each range and group
    totals = ranged.groupBy(*group_cols, "_pid").agg(
        F.sum("_w").alias("_pw"), F.count(F.lit(1)).alias("_pc")).coalesce(1)
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_pid",
        F.coalesce(F.sum("_pw").over(earlier), F.lit(0)).alias("_off_w"),
        F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_off_c"),
    )
    local = Window.partitionBy(*group_cols, "_pid").orderBy(*order)
    positioned = (ranged
                  .withColumn("_lw", F.coalesce(F.sum("_w").over(local.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0)))
                  .withColumn("_lc", F.row_number().over(local) - 1))
    joined = positioned.join(offsets, [*group_cols, "_pid"], "inner")
    return (joined
            .withColumn("_before", (F.col("_off_w") + F.col("_lw")).cast("long"))
            .withColumn("_dense_before", (F.col("_off_c") + F.col("_lc")).cast("long"))
            .drop("_pid", "_w", "_pw", "_pc", "_off_w", "_off_c", "_lw", "_lc"))


def rank_long(long_df: DataFrame, group_cols: list, metric_col: str, value_col: str, specs: list,
              keep: Callable[[DataFrame], DataFrame], partitions: int = 0, out: str = "rank") -> DataFrame:
    """Rank ``value_col`` within (``group_cols``, metric) for rows in long form.

    Each row of ``long_df`` is one (entity, metric, value).  ``specs`` gives
    the direction, NULL placement and rank kind of every metric.  NULLs tie
    with each other.  Returns ``long_df`` with an int column ``out``.
    """
    by_metric = {s.metric: s for s in specs}
    value = F.col(value_col).cast("double")
    # Sort key: NULL class first (0) or last (2), then the value, negated when descending.
    null_class = F.lit(1)
    key = value
    for spec in specs:
        is_metric = F.col(metric_col) == spec.metric
        null_class = F.when(is_metric & value.isNull(), F.lit(0 if spec.nulls_first else 2)).otherwise(null_class)
        if spec.descending:
            key = F.when(is_metric, -value).otherwise(key)
    keyed = long_df.withColumn("_nc", null_class).withColumn("_key", F.coalesce(key, F.lit(0.0)))
    groups = [*group_cols, metric_col]
    distinct = keyed.groupBy(*groups, "_nc", "_key").agg(F.count(F.lit(1)).alias("_n"))
    placed = ordered_offsets(distinct, groups, [F.col("_nc").asc(), F.col("_key").asc()], "_n", keep, partitions)
    dense_metrics = [m for m, s in by_metric.items() if s.dense]
    placed = placed.select(
        *groups, "_nc", "_key",
        F.when(F.col(metric_col).isin(dense_metrics) if dense_metrics else F.lit(False),
               F.col("_dense_before") + 1)
        .otherwise(F.col("_before") + 1).cast("int").alias(out),
    )
    return keyed.join(placed, [*groups, "_nc", "_key"], "inner").drop("_nc", "_key")


def rank_wide(df: DataFrame, id_cols: list, group_cols: list, specs: list,
              keep: Callable[[DataFrame], DataFrame], partitions: int = 0, suffix_map: dict | None = None) -> DataFrame:
    """Rank several metric columns of ``df`` at once.

    The metrics are unpivoted, ranked together by ``rank_long`` and pivoted
    back; output has ``id_cols``, ``group_cols`` and one int rank column per
    spec named ``suffix_map[metric]`` (default ``rank_<metric>``).
    """
    names = suffix_map or {s.metric: f"rank_{s.metric}" for s in specs}
    long_df = df.select(
        *id_cols, *group_cols,
        F.explode(F.array(*[F.struct(F.lit(s.metric).alias("_metric"), F.col(s.metric).cast("double").alias("_value"))
                            for s in specs])).alias("_m"),
    ).select(*id_cols, *group_cols, "_m._metric", "_m._value")
    ranked = rank_long(long_df, group_cols, "_metric", "_value", specs, keep, partitions, out="_rank")
    wide = ranked.groupBy(*group_cols, *id_cols).agg(
        *[F.max(F.when(F.col("_metric") == s.metric, F.col("_rank"))).alias(names[s.metric]) for s in specs]
    )
    return wide


def row_numbers(df: DataFrame, order: list, out: str, keep: Callable[[DataFrame], DataFrame],
                partitions: int = 0) -> DataFrame:
    """Number the rows 1..n in ``order`` (which must be total), spread over ranges."""
    placed = ordered_offsets(df.withColumn("_g", F.lit(0)), ["_g"], order, None, keep, partitions)
    return placed.withColumn(out, (F.col("_dense_before") + 1).cast("int")).drop("_g", "_before", "_dense_before")


__all__ = ["RankSpec", "ordered_offsets", "rank_long", "rank_wide", "row_numbers"]
