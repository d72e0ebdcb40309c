"""K-means from many starts at once.

The best of many restarts takes hundreds of passes over the points when every
fit runs on its own. Here one pass moves the centres of all fits that have not
settled yet, so the number of passes is that of the slowest fit, however many
fits there are. Most of the way goes over a summary of all points, which is
small however many there are; only the last steps need the points themselves.
Of these, most are taken with the few points that lie between two centres, as
the others stay where they are while centres hardly move.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks run the Python helpers of this module; ship them with the task so
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Points that a task looks at together.
BLOCK = 1024
#: Cells, at most, of the grid that sums up the points.
CELLS = 1 << 21
#: Points, roughly, that all fits together keep apart as lying between two centres, however many there are.
BORDER = 1 << 17


@dataclass
class Fit:
    """Centres, the squared distances of all points to them in total, and the mean silhouette by squared distance."""

    centers: np.ndarray
    cost: float = float("inf")
    silhouette: float = float("nan")


def point_blocks(points: DataFrame, coords: Sequence[str]) -> RDD:
    """The coordinates of all points as arrays of up to ``BLOCK`` rows, kept for repeated passes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, BLOCK) for i in range(0, whole.num_rows, BLOCK)):
                rows = np.column_stack([column.to_numpy() for column in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["rows"])

    packed = points.select(*coords).mapInArrow(pack, "rows binary").rdd
    n = len(coords)
    return packed.map(lambda r: np.frombuffer(r["rows"]).reshape(-1, n)).persist(StorageLevel.MEMORY_AND_DISK)


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances, centres by points."""
    return np.column_stack([-2 * centers, (centers ** 2).sum(axis=1), np.ones(len(centers))]) @ np.column_stack(
        [x, np.ones(len(x)), (x ** 2).sum(axis=1)]).T


def _over_blocks(blocks: RDD, measure) -> np.ndarray:
    """The sum of ``measure`` over all blocks, added up in the order of the partitions."""
    def add(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        total = sum(measure(x) for x in arrays)
        return iter([total] if isinstance(total, np.ndarray) else [])

    return np.sum(blocks.mapPartitions(add).collect(), axis=0)


def _members(blocks: RDD, fits: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Per fit and cluster: points, sum of each coordinate, of squared lengths and of squared distances to the centre."""
    sizes = [len(f) for f in fits]
    cuts = np.cumsum([0, *sizes])
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    stacked = np.concatenate(fits)

    def measure(x: np.ndarray) -> np.ndarray:
        distances = _distances(x, stacked)
        least = np.stack([distances[a:b].min(axis=0) for a, b in spans])
        mine = distances == np.repeat(least, sizes, axis=0)
        if np.count_nonzero(mine) > len(spans) * len(x):
            # A point halfway between two centres belongs to the first.
            mine = np.concatenate([distances[a:b].argmin(axis=0) == np.arange(b - a)[:, None] for a, b in spans])
        values = np.column_stack([np.ones(len(x)), x, (x ** 2).sum(axis=1)])
        sums = mine.astype(float) @ values
        # Squared distances to a centre in total, from the sums over its points.
        spread = sums[:, -1] - 2 * (stacked * sums[:, 1:-1]).sum(axis=1) + sums[:, 0] * (stacked ** 2).sum(axis=1)
        return np.column_stack([sums, spread])

    return np.split(_over_blocks(blocks, measure), cuts[1:-1])


def _walked(centers: np.ndarray, reach: float, parts: Iterable[tuple[np.ndarray, np.ndarray]], max_iter: int, tol: float) -> np.ndarray:
    """Where k-means steps take ``centers`` until the next would settle them, or one of them is further away than ``reach``.

    ``parts`` holds the sums over points that keep their cluster within that reach, and the other points with their numbers.
    """
    sums, borders = zip(*parts, strict=True)
    kept, border = np.sum(sums, axis=0), np.concatenate(borders)
    values = np.column_stack([border[:, 0], border[:, :1] * border[:, 1:]])
    start = centers
    for _ in range(max_iter):
        own = _distances(border[:, 1:], centers).argmin(axis=0)
        total = kept + np.column_stack([np.bincount(own, column, len(centers)) for column in values.T])
        moved = np.where(total[:, :1] > 0, total[:, 1:] / np.maximum(total[:, :1], 1), centers)
        if ((moved - centers) ** 2).sum(axis=1).max() <= tol ** 2:
            break
        centers = moved
        if ((centers - start) ** 2).sum(axis=1).max() > reach ** 2:
            break
    return centers


def _walk(blocks: RDD, fits: Sequence[np.ndarray], reaches: Sequence[float], max_iter: int, tol: float) -> list[np.ndarray]:
    """The centres of all ``fits`` after as many k-means steps as one pass allows; see :func:`_walked`.

    A point changes its cluster only if the nearest centre is nearer than the
    next by less than twice the way that centres went.
    """
    def split(part: int, arrays: Iterator[np.ndarray]) -> Iterator[tuple[int, tuple[int, np.ndarray, np.ndarray]]]:
        kept = [np.zeros((len(f), f.shape[1] + 1)) for f in fits]
        borders = [[f[:0]] for f in fits]
        for x in arrays:
            values = np.column_stack([np.ones(len(x)), x])
            for i, (centers, reach) in enumerate(zip(fits, reaches, strict=True)):
                distances = _distances(x, centers)
                own = distances.argmin(axis=0)
                first = distances[own, np.arange(len(x))]
                distances[own, np.arange(len(x))] = np.inf
                lead = np.sqrt(np.maximum(distances.min(axis=0), 0)) - np.sqrt(np.maximum(first, 0))
                near = lead <= 2 * reach
                borders[i].append(x[near])
                kept[i] += (own == np.arange(len(centers))[:, None])[:, ~near].astype(float) @ values[~near]
        for i, border in enumerate(borders):
            places, copies = np.unique(np.concatenate(border), axis=0, return_counts=True)
            yield i, (part, kept[i], np.column_stack([copies, places]))

    def walk(found: tuple[int, Iterable]) -> tuple[int, np.ndarray]:
        i, parts = found
        ordered = [part[1:] for part in sorted(parts, key=lambda part: part[0])]
        return i, _walked(fits[i], reaches[i], ordered, max_iter, tol)

    tasks = min(len(fits), blocks.context.defaultParallelism)
    return [centers for _, centers in sorted(blocks.mapPartitionsWithIndex(split).groupByKey(tasks).map(walk).collect(),
                                             key=lambda found: found[0])]


def _silhouettes(blocks: RDD, fits: Sequence[np.ndarray], members: Sequence[np.ndarray]) -> np.ndarray:
    """Mean silhouette of each fit; mean squared distances to a cluster follow from its sums."""
    def measure(x: np.ndarray) -> np.ndarray:
        squares = (x ** 2).sum(axis=1)
        total = np.zeros(len(fits))
        for i, (centers, sums) in enumerate(zip(fits, members, strict=True)):
            size = sums[:, 0]
            filled = np.maximum(size, 1)[:, None]
            mean = np.maximum(squares + (sums[:, -2:-1] - 2 * (sums[:, 1:-2] @ x.T)) / filled, 0)
            own = _distances(x, centers).argmin(axis=0)
            place = np.arange(len(x))
            inside = mean[own, place] * size[own] / np.maximum(size[own] - 1, 1)
            mean[size == 0] = np.inf
            mean[own, place] = np.inf
            outside = mean.min(axis=0)
            larger = np.maximum(inside, outside)
            scored = (size[own] > 1) & np.isfinite(outside) & (larger > 0)
            total[i] = ((outside[scored] - inside[scored]) / larger[scored]).sum()
        return total

    return _over_blocks(blocks, measure) / max(members[0][:, 0].sum(), 1)


def cell_sums(points: DataFrame, coords: Sequence[str]) -> np.ndarray:
    """The points summed up by the cells of an even grid: per cell their number and the sum of each coordinate."""
    steps = int(CELLS ** (1 / len(coords)))
    ends = points.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in coords for f in (F.min, F.max)))
    cells = [F.least(F.floor(F.coalesce(F.try_divide(F.col(c) - F.col(f"min_{c}"), F.col(f"max_{c}") - F.col(f"min_{c}")), F.lit(0.0))
                             * steps), F.lit(steps - 1)).alias(f"cell_{c}") for c in coords]
    summed = points.crossJoin(F.broadcast(ends)).groupBy(*cells).agg(
        F.count(F.lit(1)).cast("double").alias("points"), *(F.sum(c).alias(f"sum_{c}") for c in coords))
    table = summed.select("points", *(f"sum_{c}" for c in coords)).toArrow()
    return np.column_stack([column.to_numpy() for column in table.columns])


def _settled(cells: np.ndarray, centers: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """Where ``centers`` settle if all points of a cell lie at their mean."""
    places = cells[:, 1:] / cells[:, :1]
    for _ in range(max_iter):
        own = _distances(places, centers).argmin(axis=0)
        size, *sums = (np.bincount(own, column, len(centers)) for column in cells.T)
        moved = np.where(size[:, None] > 0, np.column_stack(sums) / np.maximum(size, 1)[:, None], centers)
        step = ((moved - centers) ** 2).sum(axis=1).max()
        centers = moved
        if step <= tol ** 2:
            break
    return centers


def approach(points: DataFrame, coords: Sequence[str], starts: Sequence[np.ndarray], max_iter: int = 1000,
             tol: float = 1e-7) -> list[np.ndarray]:
    """Each of ``starts`` moved close to where it settles, so that few passes over the points remain; one task each."""
    context = points.sparkSession.sparkContext
    cells = context.broadcast(cell_sums(points, coords))
    return context.parallelize(starts, len(starts)).map(lambda start: _settled(cells.value, start, max_iter, tol)).collect()


def _met(fit: Fit, others: Sequence[Fit], tol: float) -> Fit | None:
    """The first of ``others`` with the same centres, in whatever order."""
    def ordered(centers: np.ndarray) -> np.ndarray:
        return centers[np.lexsort(centers.T)]

    return next((o for o in others if o.centers.shape == fit.centers.shape
                 and np.abs(ordered(o.centers) - ordered(fit.centers)).max() <= tol), None)


def fit_all(blocks: RDD, starts: Sequence[np.ndarray], max_iter: int = 300, tol: float = 1e-4) -> list[Fit]:
    """A k-means fit from each of ``starts``; a fit settles when no centre moves by more than ``tol``.

    Fits that meet take the same way from there on, so only the first of them is followed.
    Between passes that move the centres of all fits once, one pass takes each as many steps further as it can.
    """
    fits = [Fit(np.asarray(s, dtype=float)) for s in starts]
    moving, joined = fits, []
    for _ in range(max_iter):
        if not moving:
            break
        still = []
        for fit, sums in zip(moving, _members(blocks, [f.centers for f in moving]), strict=True):
            size = sums[:, :1]
            centers = np.where(size > 0, sums[:, 1:-2] / np.maximum(size, 1), fit.centers)
            settled = ((centers - fit.centers) ** 2).sum(axis=1).max() <= tol ** 2
            fit.centers, fit.cost = centers, float(sums[:, -1].sum())
            if settled:
                continue
            leader = _met(fit, still, tol)
            if leader:
                joined.append((fit, leader))
            else:
                still.append(fit)
        if still:
            n = size.sum()
            reaches = [math.sqrt(max(fit.cost, 0) / n) * min(1 / 4, BORDER / n / len(still)) for fit in still]
            for fit, centers in zip(still, _walk(blocks, [f.centers for f in still], reaches, max_iter, tol), strict=True):
                fit.centers = centers
        moving = still
    for fit, leader in reversed(joined):
        fit.centers, fit.cost = leader.centers, leader.cost
    return fits


def score(blocks: RDD, fits: Sequence[Fit]) -> None:
    """Fill in the silhouettes of ``fits``."""
    centers = [f.centers for f in fits]
    for fit, value in zip(fits, _silhouettes(blocks, centers, _members(blocks, centers)), strict=True):
        fit.silhouette = float(value)


def random_starts(points: DataFrame, key: str, coords: Sequence[str], n: int, seeds: Sequence[int]) -> list[np.ndarray]:
    """For each seed ``n`` random points in random order, without repeated places."""
    drawn = None
    for seed in seeds:
        chance = F.xxhash64(key, F.lit(seed))
        some = points.select(F.lit(seed).alias("seed"), chance.alias("chance"), *coords).orderBy("chance", *coords).limit(n)
        drawn = some if drawn is None else drawn.unionByName(some)
    rows = sorted(tuple(r) for r in drawn.collect())
    return [np.array(list(dict.fromkeys(r[2:] for r in rows if r[0] == seed))) for seed in seeds]


def spread_starts(vectors: DataFrame, k: int, seeds: Sequence[int]) -> list[np.ndarray]:
    """For each seed ``k`` starting points far apart, as k-means|| draws them from the ``features`` of ``vectors``.

    Each draw takes several short jobs, so the draws run side by side.
    """
    def draw(seed: int) -> np.ndarray:
        return np.array(KMeans(k=k, initMode="k-means||", seed=seed, maxIter=0, solver="row").fit(vectors).clusterCenters())

    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(draw, seeds))
