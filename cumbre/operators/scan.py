"""Running totals over an ordered key, spread over many tasks.

A running total per group written as one window (`partitionBy(group)
.orderBy(key)`) sorts every row of a group in a single task; with a few large
groups that task holds most of the table.  Here the rows are range-partitioned
on (group, key) instead, so a group's ordered rows are cut into contiguous
slices of balanced size.  Each slice computes its own running totals, the
slice totals (one row per slice and group, at most partitions + groups rows)
get an exclusive prefix per group, and every row adds the offset of its slice.

The slice number comes from the range partitioning, so the sliced table is
checkpointed before it is used twice: every later read sees the same slices,
also after a lost executor forces a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group: Sequence[str], key: str, values: Sequence[str],
                   descending: bool = False, slices: int | None = None) -> DataFrame:
    """`df` with `<v>_cum` (sum of `v` over the rows of the group up to and
    including this row's key) and `<v>_total` (sum over the whole group) for
    every column in `values`.  `key` must be unique within a group."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(key).desc() if descending else F.col(key).asc()
    sliced = (
        df.repartitionByRange(n, *[F.col(g) for g in group], order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_slice", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumns({f"_run_{v}": F.sum(v).over(within) for v in values})

    totals = sliced.groupBy(*group, "_slice").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in group], F.col("_slice").alias("_g_slice"),
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
        *[F.sum(f"_t_{v}").over(whole).alias(f"{v}_total") for v in values],
    )
    on = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group] + [F.col("_slice") == F.col("_g_slice")]
    out = local.join(offsets, on)
    return out.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.col(f"_run_{v}")).alias(f"{v}_cum") for v in values],
        *[F.col(f"{v}_total") for v in values],
    )


def exact_percentiles(df: DataFrame, group: Sequence[str], col: str, quantiles: Sequence[float],
                      out: str = "edges") -> DataFrame:
    """(group..., out): the exact percentiles of `col` per group as an array
    in the order of `quantiles`, interpolated linearly between the values at
    ranks floor and ceil of q * (n - 1), like `percentile` / `quantile_cont`.

    Values are counted per distinct value and ranked with `running_totals`,
    so no task holds all values of a group; the wanted ranks (two per
    quantile and group) are then looked up by a join on the group whose
    other side is small enough for adaptive execution to broadcast it."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*group, col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, group, col, ["_n"])
    sizes = counts.groupBy(*group).agg(F.sum("_n").alias("_size"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    wanted = (
        sizes.select(*group, "_size", F.posexplode(qs).alias("_qi", "_q"))
        .withColumn("_pos", F.col("_q") * (F.col("_size") - 1))
        .withColumn("_rank", F.explode(F.array_distinct(F.array(F.floor("_pos"), F.ceil("_pos")))))
        .select(*[F.col(g).alias(f"_w_{g}") for g in group], "_qi", "_pos", "_rank")
    )
    on = [F.col(g).eqNullSafe(F.col(f"_w_{g}")) for g in group] + [
        F.col("_rank") >= F.col("_n_cum") - F.col("_n"), F.col("_rank") < F.col("_n_cum")
    ]
    hits = ranked.join(wanted, on).select(*[F.col(f"_w_{g}").alias(g) for g in group], "_qi", "_pos", "_rank", col)
    lo = F.max(F.when(F.col("_rank") == F.floor("_pos"), F.col(col)))
    hi = F.max(F.when(F.col("_rank") == F.ceil("_pos"), F.col(col)))
    per_q = hits.groupBy(*group, "_qi").agg(lo.alias("_lo"), hi.alias("_hi"), F.first("_pos").alias("_pos"))
    value = F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo"))
    return per_q.groupBy(*group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_qi", value.alias("_v")))), lambda s: s["_v"]).alias(out)
    )
