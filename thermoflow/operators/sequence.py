"""Ordered scans per key that stay parallel when one key holds many rows.

Rolling aggregates, jump alerts and watermarks all walk a key's rows in
arrival order.  A plain ``Window.partitionBy(key).orderBy(seq)`` puts every
row of a key in one task, and a key may hold a third of the data.  Instead,
the order column of a key with more than ``rows_per_split`` rows is cut into
ranges of about that many.  Each (key, range) is scanned as its own window
partition, a small summary of each carries counts, last values and maxima across
range borders, and one join on (key, range) stitches the two together.  Keys that
fit in one range carry nothing and have no summary.  The plan is the same at every
size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows in one range of a busy key, where its rows are spread evenly.
DEFAULT_ROWS_PER_SPLIT = 100_000

SPLIT = "_split"


def with_ranges(df: DataFrame, keys: Sequence[str], order: str,
                rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Add ``_split``, the number of the row's range in its key's order.

    Ranges follow from the number of rows, not from the values of ``order``, which
    may lie far apart: keys of up to ``rows_per_split`` rows have one range, number -1,
    others ranges of equal width from 0 on.  Rows tied on ``order`` share a range."""
    at = F.col(order).cast("double")
    busy = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.min(at).alias("_low"), F.max(at).alias("_high"))
            .where(F.col("_rows") > rows_per_split)
            .select(*keys, "_low", F.greatest((F.col("_high") - F.col("_low")) * rows_per_split / F.col("_rows"), F.lit(1.0)).alias("_width")))
    # At most one busy key for every ``rows_per_split`` rows.
    placed = df.join(F.broadcast(busy), list(keys) if keys else F.lit(True), "left")
    number = F.coalesce(F.floor((at - F.col("_low")) / F.col("_width")), F.lit(0))
    return placed.withColumn(SPLIT, F.when(F.col("_width").isNotNull(), number).otherwise(-1).cast("long")).drop("_low", "_width")


def ordered_scan(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                 lag_of: str | None = None, max_of: str | None = None,
                 first_of: Sequence[str] = (), flags: Sequence[str] = (),
                 sums: Sequence[str] = (),
                 exclusive_max: bool = False, copy_numbers: bool = False, numbered: bool = False,
                 rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Walk each key's rows in ``order_cols`` order and add:

    * ``_n``: 1-based position of the row within its key;
    * ``_prev``: ``lag_of`` of the key's previous row (null for the first);
    * ``_max``: greatest ``max_of`` over the key's rows up to this one;
      with ``exclusive_max``, over rows whose ``order_cols[0]`` is strictly
      smaller (a range frame, so rows tied on it never see each other);
      NaN ranks above every number;
    * ``_copy``: with ``copy_numbers``, 1, 2, ... among rows tied on
      ``order_cols[0]`` (identical copies of one message);
    * ``_first_<c>``: column ``c`` of the key's first row, for c in ``first_of``;
    * ``_cum_<flag>``: running count of true ``flag`` values, this row included;
    * ``_sum_<c>``: running sum of numeric column ``c``, this row included.

    ``order_cols[0]`` must be numeric; later columns only break ties.  With
    ``numbered`` it is a position such as ``_n`` of an earlier scan, from which the
    ranges follow without counting rows.
    """
    split_df = (df.withColumn(SPLIT, F.expr(f"`{order_cols[0]}` div {int(rows_per_split)}")) if numbered
                else with_ranges(df, keys, order_cols[0], rows_per_split))
    part = list(keys) + [SPLIT]
    for c in part:
        split_df = split_df.where(F.col(c).isNotNull())
    w = Window.partitionBy(*part).orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*part).orderBy(order_cols[0]).rangeBetween(
        Window.unboundedPreceding, -1)
    order_key = F.struct(*[F.col(c) for c in order_cols])

    local = split_df.withColumn("_ln", F.row_number().over(w))
    if copy_numbers:
        # Partitioned by a superset of the scan's keys, so it reuses the
        # scan's shuffle.
        tie = Window.partitionBy(*part, order_cols[0]).orderBy(*order_cols)
        local = local.withColumn("_copy", F.row_number().over(tie))
    agg = [F.count(F.lit(1)).alias("_cnt")]
    if lag_of is not None:
        local = local.withColumn("_lprev", F.lag(lag_of).over(w))
        agg.append(F.max_by(F.col(lag_of), order_key).alias("_last"))
    if max_of is not None:
        local = local.withColumn("_lmax", F.max(max_of).over(before if exclusive_max else upto))
        agg.append(F.max(max_of).alias("_smax"))
    if first_of:
        for c in first_of:
            local = local.withColumn(f"_lfirst_{c}", F.first(c).over(upto))
        agg.append(F.min_by(F.struct(*[F.col(c) for c in first_of]), order_key).alias("_sfirst"))
    for flag in flags:
        local = local.withColumn(f"_lcum_{flag}", F.sum(F.col(flag).cast("long")).over(upto))
        agg.append(F.sum(F.col(flag).cast("long")).alias(f"_s_{flag}"))
    for c in sums:
        local = local.withColumn(f"_lsum_{c}", F.sum(c).over(upto))
        agg.append(F.sum(c).alias(f"_ss_{c}"))

    # Only a key with several ranges has something to carry from one to the next.
    summary = (local if numbered else local.where(F.col(SPLIT) >= 0)).groupBy(*part).agg(*agg)
    sw = Window.partitionBy(*keys).orderBy(SPLIT) if keys else Window.orderBy(SPLIT)
    prior = sw.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.col(c) for c in part]
    carried.append(F.sum("_cnt").over(prior).alias("_before"))
    if lag_of is not None:
        carried.append(F.lag("_last").over(sw).alias("_plast"))
    if max_of is not None:
        carried.append(F.max("_smax").over(prior).alias("_pmax"))
    if first_of:
        whole = sw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        carried.append(F.first("_sfirst").over(whole).alias("_kfirst"))
    for flag in flags:
        carried.append(F.sum(f"_s_{flag}").over(prior).alias(f"_p_{flag}"))
    for c in sums:
        carried.append(F.sum(f"_ss_{c}").over(prior).alias(f"_ps_{c}"))
    summary = summary.select(*carried)

    out = local.join(summary, part, "left").withColumn("_n", F.coalesce("_before", F.lit(0)) + F.col("_ln"))
    drop = ["_before", "_ln", SPLIT]
    if lag_of is not None:
        out = out.withColumn("_prev", F.when(F.col("_ln") == 1, F.col("_plast"))
                             .otherwise(F.col("_lprev")))
        drop += ["_lprev", "_plast"]
    if max_of is not None:
        out = out.withColumn("_max", F.greatest(F.col("_lmax"), F.col("_pmax")))
        drop += ["_lmax", "_pmax"]
    if first_of:
        for c in first_of:
            out = out.withColumn(f"_first_{c}", F.when(F.col("_kfirst").isNull(), F.col(f"_lfirst_{c}")).otherwise(F.col("_kfirst")[c]))
            drop.append(f"_lfirst_{c}")
        drop.append("_kfirst")
    for flag in flags:
        out = out.withColumn(f"_cum_{flag}", F.col(f"_lcum_{flag}") + F.coalesce(f"_p_{flag}", F.lit(0)))
        drop += [f"_lcum_{flag}", f"_p_{flag}"]
    for c in sums:
        out = out.withColumn(f"_sum_{c}", F.col(f"_lsum_{c}") + F.coalesce(f"_ps_{c}", F.lit(0)))
        drop += [f"_lsum_{c}", f"_ps_{c}"]
    return out.drop(*drop)
