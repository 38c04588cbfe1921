"""Exact running totals and ranks without sending a whole group to one task.

A window ordered over every row of a group puts that group in one task.  The
helpers here range-partition each group into buckets whose cut points come
from a one-pass quantile sketch, take the running total inside each bucket in
parallel, and add the totals of all earlier buckets, which form a small table.
The result is exact: the sketch only decides where the buckets split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows that one task may order by itself before a group is split into buckets.
ROWS_PER_BUCKET = 1 << 21
MAX_BUCKETS = 4096
# Leading bits of a hash that name its range.
HASH_RANGE_BITS = 10


def bucket_cuts(df: DataFrame, keys: Sequence[str], order_col: str, rows_per_bucket: int) -> DataFrame | None:
    """Per key: cut points for range buckets, or None when every key fits one task."""
    spark = df.sparkSession
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    biggest = stats.agg(F.max("_n")).first()[0]
    if biggest is None or biggest <= rows_per_bucket:
        return None
    buckets = min(MAX_BUCKETS, int(math.ceil(biggest / rows_per_bucket)))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*keys).agg(
        F.percentile_approx(F.col(order_col).cast("double"), fractions, 20 * buckets).alias("_cuts")
    )
    # keys × buckets doubles: small, bounded by MAX_BUCKETS per key.
    return spark.createDataFrame(cuts.collect(), cuts.schema)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: dict[str, str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add inclusive running sums per ``keys`` in ascending ``order_cols`` order.

    ``sums`` maps an output column to the column it sums.  The order must be
    total (add a unique tie-break column), or rows with equal order values get
    an arbitrary but consistent split of their running total.
    """
    return _running(df, keys, order_cols, sums, rows_per_bucket, F.sum, lambda own, earlier: own + F.coalesce(earlier, F.lit(0)))


def running_minima(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    minima: dict[str, str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add inclusive running minima per ``keys``, as ``running_totals`` adds sums."""
    return _running(df, keys, order_cols, minima, rows_per_bucket, F.min, F.least)


def _running(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: dict[str, str],
    rows_per_bucket: int,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Running aggregates inside buckets, combined with those of all earlier buckets."""
    if not keys:  # one group: name it, since every step below joins and partitions by keys
        whole = _running(df.withColumn("_group", F.lit(0)), ["_group"], order_cols, sums, rows_per_bucket, aggregate, combine)
        return whole.drop("_group")
    keys = list(keys)
    order_cols = list(order_cols)
    lead = order_cols[0]
    cuts = bucket_cuts(df.select(*keys, lead), keys, lead, rows_per_bucket)
    if cuts is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = df
        for name, src in sums.items():
            out = out.withColumn(name, aggregate(F.col(src)).over(w))
        return out
    tagged = df.join(cuts, keys, "left").withColumn(
        "_bucket",
        F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(lead).cast("double"))), F.lit(0)),
    ).drop("_cuts")
    totals = tagged.groupBy(*keys, "_bucket").agg(*[aggregate(F.col(src)).alias(f"_t_{name}") for name, src in sums.items()])
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", *[aggregate(F.col(f"_t_{name}")).over(wb).alias(f"_o_{name}") for name in sums]
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = tagged.join(offsets, [*keys, "_bucket"], "left")
    for name, src in sums.items():
        out = out.withColumn(name, combine(aggregate(F.col(src)).over(w), F.col(f"_o_{name}")))
    return out.drop("_bucket", *[f"_o_{name}" for name in sums])


def rank_by_hash(df: DataFrame, key: str, hash_col: str, id_col: str, name: str = "rank") -> tuple[DataFrame, dict]:
    """1-based position of each row within ``key`` in the order of a 64-bit hash (ties by id), and the rows per key.

    Hashes are spread evenly, so their leading bits deal each key into ranges of about equally many rows.
    """
    ranged = df.withColumn("_range", F.shiftright(hash_col, 64 - HASH_RANGE_BITS).cast("int"))
    sizes: dict = {}
    earlier = []
    # At most 2 ** HASH_RANGE_BITS rows per key.
    for r in sorted(ranged.groupBy(key, "_range").count().collect(), key=lambda r: r["_range"]):
        earlier.append((r[key], r["_range"], sizes.get(r[key], 0)))
        sizes[r[key]] = sizes.get(r[key], 0) + r["count"]
    schema = T.StructType([T.StructField("_key", df.schema[key].dataType), T.StructField("_from", T.IntegerType()), T.StructField("_earlier", T.LongType())])
    # An Arrow table, unlike rows, needs no Python worker.
    offsets = pa.table(dict(zip(schema.names, zip(*earlier) if earlier else ((), (), ()))))
    offsets = F.broadcast(df.sparkSession.createDataFrame(offsets, schema))
    inside = F.row_number().over(Window.partitionBy(key, "_range").orderBy(hash_col, id_col))
    ranked = ranged.withColumn("_inside", inside).join(offsets, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_from")))
    return ranked.select(*df.columns, (F.col("_earlier") + F.col("_inside")).alias(name)), sizes


def exact_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    name: str = "rank",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """1-based position of each row within ``keys`` in ``order_cols`` order (a total order)."""
    out = running_totals(df.withColumn("_one", F.lit(1)), keys, order_cols, {name: "_one"}, rows_per_bucket)
    return out.drop("_one")
