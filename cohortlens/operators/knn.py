"""Exact k-nearest-neighbour imputation, searched region by region.

Distance between a row with a missing target and a donor (a row that has the
target) runs over the other coordinates, unscaled: with m coordinates present
in both, dist² = (D/m)·Σ(a − b)², D the number of features.  Pairs with m = 0
are not neighbours; ties go to the smaller donor id.

Comparing every row with every donor is quadratic, so space is cut into regions
of about equally many rows along the wide numeric "blocking" coordinates:

* A donor goes to the region it lies in, or to all that fit it where it lacks a
  blocking coordinate.  Each row with a missing target is first answered in one
  region.
* Its k-th distance there bounds the search: the row also goes to the other
  regions that reach as near, and the answers are merged.
* Within a region donors lie in small boxes that lack the same coordinates.
  Rows that lie close together are compared with the nearest boxes first, until
  no further box can hold a nearer donor.
* Donors with identical coordinates keep only their k smallest ids, and rows
  with identical coordinates are answered once, so hot groups of copies never
  multiply the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cohortlens.storage import materialize

#: Rows of a region, on average.
REGION_ROWS = 20_000
#: The cuts between regions are medians of about so many sampled rows per region, and of so many in all at most.
SAMPLED_ROWS, MAX_SAMPLED_ROWS = 64, 500_000
#: Donors in a box, and rows that are compared with boxes together.
BOX_ROWS, BLOCK_ROWS = 128, 64
#: Rows that are placed at once, and placed rows in one batch.
PLACED_ROWS, BATCH_ROWS = 1_000, 10_000
# Slices of a row's candidate set ranked in parallel before the final top-k.
TOP_K_SALTS = 16


def _nearest(scored: DataFrame, k: int, salts: int = TOP_K_SALTS) -> DataFrame:
    """The k candidates of smallest (dist², donor id) per (target, row), in two ranking steps.

    With ``salts`` > 1 the first step ranks within (row, hash of donor id)
    slices, so a row with a huge candidate set is spread over many tasks; the
    second ranks the at most k·salts survivors of each row.  The global k
    nearest are among the survivors, so the result is exact.
    """
    first = scored
    if salts > 1:
        salt = F.pmod(F.xxhash64("_did"), F.lit(salts))
        w_slice = Window.partitionBy("_ti", "_qid", "_salt").orderBy("_d2", "_did")
        first = (
            scored.withColumn("_salt", salt)
            .withColumn("_r", F.row_number().over(w_slice))
            .where(F.col("_r") <= k)
            .drop("_salt", "_r")
        )
    w_top = Window.partitionBy("_ti", "_qid").orderBy("_d2", "_did")
    return first.withColumn("_r", F.row_number().over(w_top)).where(F.col("_r") <= k)


@dataclass(frozen=True)
class Regions:
    """A binary tree of cuts; node i has the children 2i + 1 (below its cut) and 2i + 2, and the last level are the regions."""

    levels: int
    coordinate: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, levels: int) -> Regions:
        """Cut the widest coordinate at its median, level by level."""
        coordinate, cut = np.zeros(2**levels - 1, np.int64), np.zeros(2**levels - 1)
        rows = {0: x}
        for node in range(2**levels - 1):
            part = rows.pop(node)
            spread = [np.subtract(*np.percentile(v, [95, 5])) if len(v := c[~np.isnan(c)]) else -1.0 for c in part.T]
            j = int(np.argmax(spread))
            v = np.sort(part[:, j][~np.isnan(part[:, j])])
            if len(v):
                middle = v[len(v) // 2]
                above = v[v > middle]
                cut[node] = above[0] if middle == v[0] and len(above) else middle
            coordinate[node] = j
            below = part[:, j] < cut[node]
            rows[2 * node + 1], rows[2 * node + 2] = part[below], part[~below]
        return cls(levels, coordinate, cut)

    def reached(self, x: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, region) for all regions whose squared distance from a row is at most ``reach``; below 0, those that the row fits.

        A coordinate that a row lacks (NaN) fits both sides of a cut.
        """
        row, node, gap = np.arange(len(x)), np.zeros(len(x), np.int64), np.zeros(x.shape)
        for _ in range(self.levels):
            j, cut = self.coordinate[node], self.cut[node]
            value = x[row, j]
            far = gap.copy()
            far[np.arange(len(row)), j] = np.where(np.isnan(value), 0.0, value - cut)
            also = np.isnan(value) | ((far**2).sum(1) <= reach[row])
            near = 2 * node + np.where(value < cut, 1, 2)
            other = 4 * node + 3 - near
            row, node, gap = np.concatenate((row, row[also])), np.concatenate((near, other[also])), np.concatenate((gap, far[also]))
        order = np.argsort(row, kind="stable")
        return row[order], node[order] - (2**self.levels - 1)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(column), np.float64).reshape(-1, width)


def _place(rows: DataFrame, choose: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``rows`` with the column _region, once for each (row, region) that ``choose`` gives."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PLACED_ROWS):
                part = batch.slice(start, PLACED_ROWS)
                row, region = choose(part)
                for at in range(0, len(row), BATCH_ROWS):
                    taken = part.take(pa.array(row[at : at + BATCH_ROWS]))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(region[at : at + BATCH_ROWS], pa.int32())], [*taken.schema.names, "_region"])

    return rows.mapInArrow(work, StructType([*rows.schema.fields, StructField("_region", IntegerType())]))


def _per_region(donors: DataFrame, rows: DataFrame, regions: int, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search`` over the donors and rows of each region.

    A region is little data but much work, so there are as many tasks as regions, and Spark does not merge them.
    """
    near, asking = (side.repartition(regions, "_region").groupBy("_region") for side in (donors, rows))
    return near.cogroup(asking).applyInArrow(search, schema)


def _boxes(x: np.ndarray, size: int, width: float = np.inf) -> list[np.ndarray]:
    """Row numbers in groups of at most ``size`` that lack the same coordinates and lie close together.

    Groups of over eight rows are also halved while they are wider than ``width``.
    """
    lacks = np.isnan(x)
    _, pattern = np.unique(np.packbits(lacks, axis=1), axis=0, return_inverse=True)
    order = np.argsort(pattern.ravel(), kind="stable")
    out = []
    for alike in np.split(order, np.cumsum(np.bincount(pattern.ravel()))[:-1]) if len(x) else []:
        has = np.flatnonzero(~lacks[alike[0]])
        # A part is kept as coordinates by rows, so that its extent comes from contiguous numbers.
        todo = [(alike, np.ascontiguousarray(x[alike][:, has].T) if len(has) else np.zeros((1, len(alike))))]
        while todo:
            rows, part = todo.pop()
            if len(rows) <= min(size, 8):
                out.append(rows)
                continue
            extent = part.max(1) - part.min(1)
            widest = extent.argmax()
            if len(rows) > size or extent[widest] > width:
                half = len(rows) // 2
                by_value = np.argpartition(part[widest], half)
                todo += [(rows[side], part[:, side]) for side in (by_value[:half], by_value[half:])]
            else:
                out.append(rows)
    return out


def _search(
    donors: np.ndarray, x: np.ndarray, reach: np.ndarray, k: int, width: float, boxes: list[np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of x, donor, dist²) of the k nearest donors no further than ``reach``; ties go to the donor that comes first.

    ``boxes`` are those of the donors to look at, by default of all.
    """
    n_features = x.shape[1]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    boxes = _boxes(donors, BOX_ROWS) if boxes is None else boxes
    if not boxes:
        return found[0]
    order = np.concatenate(boxes)
    end = np.cumsum([len(b) for b in boxes])
    start = end - [len(b) for b in boxes]
    low, high = (f.reduceat(donors[order], start, axis=0) for f in (np.minimum, np.maximum))
    has = ~np.isnan(low)
    present = (~np.isnan(donors[order])).astype(np.float64)
    value = np.where(present > 0, donors[order], 0.0)
    # Squares are summed by one matrix product, around the donors' mean to lose few digits; what may be near is then measured exactly.
    centre = value.sum(0) / np.maximum(present.sum(0), 1.0)
    moved = (value - centre) * present
    factors = np.hstack((present, moved, moved**2))
    farthest = (moved**2).sum(1).max()
    for block in _boxes(x, BLOCK_ROWS, width):
        q = x[block]
        dims = np.flatnonzero(~np.isnan(q[0]))
        shared = has[:, dims].sum(1)
        gap = np.nan_to_num(np.maximum(np.maximum(low[:, dims] - q[:, dims].max(0), q[:, dims].min(0) - high[:, dims]), 0.0))
        least = np.where(shared > 0, n_features / np.maximum(shared, 1) * (gap**2).sum(1) * (1 - 1e-9), np.nan)
        ranked = np.argsort(least)[: np.count_nonzero(shared)]
        bound, at, step = reach[block].copy(), 0, 4
        row, donor, dist = found[0]
        own = np.zeros_like(q)
        own[:, dims] = q[:, dims] - centre[dims]
        known = np.zeros_like(q)
        known[:, dims] = 1.0
        weights = np.hstack((own**2, -2 * own, known)).T
        slack = 1e-12 * n_features * ((own**2).sum(1).max() + farthest)
        while at < len(ranked) and least[ranked[at]] <= bound.max():
            near = ranked[at : at + step]
            near = near[least[near] <= bound.max()]
            at, step = at + step, min(2 * step, 16)
            c = np.concatenate([np.arange(start[i], end[i]) for i in near])
            scale = n_features / np.repeat(shared[near], end[near] - start[near])
            about = factors[c] @ weights
            about *= scale[:, None]
            limit = np.minimum(bound, np.partition(about, k - 1, axis=0)[k - 1] + slack) if len(c) >= k and np.isinf(bound).any() else bound
            # Far faster than to look for both indices at once.
            which, new = np.divmod(np.flatnonzero(~(about > limit + slack)), len(q))
            at_donor = c[which]
            term = q[new][:, dims] - value[at_donor][:, dims]
            term *= term
            term *= present[at_donor][:, dims]
            # A running total adds in feature order, so that equal distances come out equal everywhere.
            d2 = term.cumsum(1)[:, -1] * scale[which]
            near_enough = d2 <= bound[new]
            row, donor, dist = (np.concatenate((old, more[near_enough])) for old, more in ((row, new), (donor, order[at_donor]), (dist, d2)))
            best = np.lexsort((donor, dist, row))
            rank = np.arange(len(row)) - np.searchsorted(row[best], row[best])
            best, rank = best[rank < k], rank[rank < k]
            row, donor, dist = row[best], donor[best], dist[best]
            bound[row[rank == k - 1]] = np.minimum(bound[row[rank == k - 1]], dist[rank == k - 1])
        found.append((block[row], donor, dist))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def knn_fill(
    df: DataFrame,
    id_col: str,
    target: str,
    features: Sequence[str],
    blocking: Sequence[str],
    k: int = 5,
    base_width: float = 8.0,
) -> DataFrame:
    """(id, filled, neighbours) for every row whose ``target`` is null (see ``knn_fill_many``)."""
    return knn_fill_many(df, id_col, [target], features, blocking, k, base_width).drop("target", "values")


def knn_fill_many(
    df: DataFrame,
    id_col: str,
    targets: Sequence[str],
    features: Sequence[str],
    blocking: Sequence[str],
    k: int = 5,
    base_width: float = 8.0,
) -> DataFrame:
    """(id, target, filled, neighbours, values) for every row and target that is null, all targets in one search.

    ``features`` are all distance features (coded as numbers), the targets among
    them; ``blocking`` are wide numeric features along which regions are cut.  A row's own
    missing target never counts in a distance, so every target shares the same
    coordinates and regions.  filled is the mean target of the k nearest donors, or of all donors
    when none is usable; values are those donors' own.  Rows further apart than ``base_width`` in a
    coordinate are searched for separately; it changes the time, not the result.
    """
    targets, coords = list(targets), list(features)
    width, at = len(coords), [coords.index(t) for t in targets]
    # A coordinate that no row to fill has would send each of them to all regions along it.
    block = [i for i, c in enumerate(coords) if c in blocking and [c] != targets] or [i for i in range(width) if [coords[i]] != targets]

    base = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in coords])
    stats = base.agg(F.count(F.lit(1)).alias("n"), *[F.avg(t).alias(f"m{i}") for i, t in enumerate(targets)]).first()
    levels = max(0, int(np.ceil(np.log2(max(stats["n"], 1) / REGION_ROWS))))
    sampled = min(SAMPLED_ROWS * 2**levels, MAX_SAMPLED_ROWS) / max(stats["n"], 1)
    sample = base.select(*[coords[i] for i in block]).sample(min(1.0, sampled), 1).toPandas() if levels else None
    regions = Regions.fit(sample.to_numpy(np.float64) if levels else np.zeros((0, len(block))), levels)

    vectors = base.select(F.col(id_col).alias("_id"), F.array(*[F.coalesce(c, F.lit(float("nan"))) for c in coords]).alias("_x"))
    # Sorting by a number first is much faster than comparing arrays.
    vectors = vectors.withColumn("_hash", F.xxhash64("_x"))
    missing = F.explode(F.array(*[F.when(F.isnan(F.col("_x")[i]), F.lit(n)) for n, i in enumerate(at)])).alias("_ti")
    to_fill = vectors.where(reduce(or_, (F.isnan(F.col("_x")[i]) for i in at)))
    unique = materialize(to_fill.groupBy("_hash", "_x").agg(F.min("_id").alias("_qid")))

    def fitting(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x = _matrix(batch["_x"], width)[:, block]
        return regions.reached(x, np.full(len(x), -1.0))

    def one_fitting(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        row, region = fitting(batch)
        count = np.bincount(row, minlength=len(batch))
        pick = np.cumsum(count) - count + np.arange(len(batch)) % count
        return row[pick], region[pick]

    def others_in_reach(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x = _matrix(batch["_x"], width)
        reach = np.asarray(batch["_reach"]) * (~np.isnan(x)).sum(1) / width * (1 + 1e-9)
        row, region = regions.reached(x[:, block], np.nan_to_num(reach, nan=np.inf, posinf=np.inf))
        other = region != np.asarray(batch["_home"])[row]
        return row[other], region[other]

    def search(donors: pa.Table, rows: pa.Table) -> pa.Table:
        donors = donors.sort_by("_id")
        d, x = _matrix(donors["_x"], width), _matrix(rows["_x"], width)
        target, reach = np.asarray(rows["_ti"]), np.asarray(rows["_reach"])
        parts = []
        # Donors in a box lack the same coordinates, so one set of boxes serves all targets; a wide target would make them long in the other coordinates.
        boxes = None if set(at) & set(block) else _boxes(d, BOX_ROWS)
        for n in np.unique(target):
            mine = np.flatnonzero(target == n)
            if boxes is None:
                having = np.flatnonzero(~np.isnan(d[:, at[n]]))
                row, donor, dist = _search(d[having], x[mine], reach[mine], k, base_width)
                donor = having[donor]
            else:
                row, donor, dist = _search(d, x[mine], reach[mine], k, base_width, [b for b in boxes if not np.isnan(d[b[0], at[n]])])
            parts.append((mine[row], donor, dist, d[donor, at[n]]))
        row, donor, dist, value = (np.concatenate(p) for p in zip(*parts, strict=True)) if parts else (np.zeros(0, t) for t in (int, int, float, float))
        # Each row comes back with its donors, nearest first, so that nothing has to be joined to it again.
        best = np.argsort(row, kind="stable")
        near = pa.StructArray.from_arrays([pa.array(dist[best]), donors["_id"].take(pa.array(donor[best])).combine_chunks(), pa.array(value[best])], ["_d2", "_did", "_t"])
        ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(x)))))
        near = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), near)
        return pa.table({"_ti": rows["_ti"], "_qid": rows["_qid"], "_x": rows["_x"].cast(pa.list_(pa.float64())), "_region": rows["_region"], "_near": near})

    id_type = df.schema[id_col].dataType.simpleString()
    first_ids = Window.partitionBy("_hash", "_x").orderBy("_id")
    donors = vectors.withColumn("_r", F.row_number().over(first_ids)).where(F.col("_r") <= k).drop("_r", "_hash")
    donors = materialize(_place(donors, fitting))

    def answers(rows: DataFrame) -> DataFrame:
        return _per_region(donors, rows, 2**levels, search, f"_ti int, _qid {id_type}, _x array<double>, _region int, _near array<struct<_d2: double, _did: {id_type}, _t: double>>")

    asked = unique.select("_qid", "_x", missing, F.lit(float("inf")).alias("_reach")).where("_ti is not null")
    asked = materialize(_place(asked, one_fitting))
    found = materialize(answers(asked))
    if levels:
        reach = F.coalesce(F.get("_near", F.lit(k - 1))["_d2"], F.lit(float("inf")))
        again = found.select("_ti", "_qid", "_x", F.col("_region").alias("_home"), reach.alias("_reach"))
        every = found.unionByName(answers(_place(again, others_in_reach)))
        # A donor without a blocking coordinate is met in several regions.
        nearest = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_near")))), 1, k)
        found = every.groupBy("_ti", "_qid").agg(nearest.alias("_near"))
    values = F.transform("_near", lambda donor: donor["_t"])
    per_q = found.select("_ti", "_qid", F.size("_near").alias("_n"), values.alias("_values"))
    total = F.aggregate("_values", F.lit(0.0), lambda a, b: a + b)
    mean = F.when(F.col("_n") > 0, total / F.col("_n"))

    names = F.array(*[F.lit(t) for t in targets])
    means = F.array(*[F.lit(stats[f"m{i}"]).cast("double") for i in range(len(targets))])
    filled = to_fill.join(unique, ["_hash", "_x"]).select("_id", "_qid", missing).where("_ti is not null").join(per_q, ["_ti", "_qid"], "left")
    return filled.select(
        F.col("_id").alias(id_col),
        F.element_at(names, F.col("_ti") + 1).alias("target"),
        F.coalesce(mean, F.element_at(means, F.col("_ti") + 1)).alias("filled"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("neighbours"),
        F.coalesce("_values", F.array().cast("array<double>")).alias("values"),
    )
