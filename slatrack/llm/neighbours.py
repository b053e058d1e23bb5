"""Approximate nearest neighbours with a permutation index.

A vector is described by the order in which it sees a set of pivots, nearest
first: near vectors see them in much the same order. Each vector is posted in
the lists of its few nearest pivots. A query reads the lists of its own
nearest pivots only, ranks what it finds there by footrule distance between
the orders, and compares the best by their exact inner product.

How many lists to read and how far to go down the ranking depends on the data.
Both are measured on a small sample of queries, whose true neighbours are found
by comparing them with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatrack.llm.components import stored


@dataclass(frozen=True)
class NeighbourParams:
    """`density`, `most_pivots`: pivots for each square root of the number of
    vectors, and at most. `listed`: how many pivots an order names.
    `posted`: lists that hold a vector. `sample`: queries that the index is
    fitted on. `reach`: share of their true neighbours that the lists must hold,
    and then the ranking. `size`, `queries`: postings and queries that a task
    handles at once."""

    density: float = 4.0
    most_pivots: int = 4096
    listed: int = 32
    posted: int = 4
    sample: int = 64
    reach: float = 0.97
    size: int = 8192
    queries: int = 8192


@dataclass(frozen=True)
class Effort:
    """`lists`: lists that a query reads. `agreement`: least agreement with its order.
    `score`: least inner product worth returning."""

    lists: int
    agreement: int = 0
    score: float = -np.inf


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and one that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = np.asarray(values.flatten())
    flat = flat.astype(np.float64) if flat.dtype == np.float32 else flat
    return flat.reshape(len(values), -1) if len(values) else np.zeros((0, 0))


def earliness(order: np.ndarray, pivots: int, listed: int) -> np.ndarray:
    """For each pivot, how early a query's order names it; 0 if it isn't among the first `listed`."""
    early = np.zeros(pivots, np.float32)
    early[order[:listed]] = np.arange(listed, listed - len(order[:listed]), -1)
    return early


def agreement(early: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """How well orders, one in each row, agree with a query's.

    The footrule distance is a constant less twice this sum.
    """
    listed = orders.shape[1]
    own = np.arange(listed, 0, -1, dtype=np.float32)
    return np.minimum(early.take(orders, mode="wrap"), own) @ np.ones(listed, np.float32)


class PivotLists:
    """For each pivot of one cell, the vectors posted under it."""

    def __init__(self, posted: np.ndarray, cell: int, cells: int):
        rows, places = np.nonzero(posted % cells == cell)
        pivots = posted[rows, places]
        by_pivot = np.argsort(pivots, kind="stable")
        self.rows, self.cell, self.cells = rows[by_pivot], cell, cells
        self.pivots = pivots[by_pivot]

    def read(self, order: np.ndarray) -> np.ndarray:
        """The vectors, in their order, posted under any of the pivots named."""
        own = order[order % self.cells == self.cell]
        begins, ends = (np.searchsorted(self.pivots, own, side=side) for side in ("left", "right"))
        return np.unique(np.concatenate([self.rows[lo:hi] for lo, hi in zip(begins, ends, strict=True)]
                                        + [self.rows[:0]]))


def with_orders(rows: DataFrame, pivots: np.ndarray, listed: int) -> DataFrame:
    """Append `order`, the pivots nearest first: all of them for queries, else the first `listed`."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                part = whole.slice(at, 2048)
                near = -(matrix(part["vector"]) @ pivots.T)
                first = np.argpartition(near, listed - 1, axis=1)[:, :listed]
                first = np.take_along_axis(first, np.take_along_axis(near, first, 1).argsort(axis=1), 1)
                orders: list[np.ndarray] = list(first.astype(np.int16))
                for i in np.flatnonzero(np.asarray(part["query"])):
                    rest = near[i].argsort(kind="stable").astype(np.int16)
                    orders[i] = np.append(orders[i], rest[~np.isin(rest, orders[i])])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(orders, pa.list_(pa.int16()))], [*part.schema.names, "order"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(work, f"{kinds}, order array<smallint>")


def fit_effort(index: DataFrame, pivots: int, k: int, params: NeighbourParams) -> Effort:
    """What a bounded sample of queries needs to find its true neighbours among all vectors."""
    listed, posted = min(params.listed, pivots), params.posted
    asked = index.where("query").orderBy(F.xxhash64(F.lit(1), "key"), "key").limit(params.sample).toArrow()
    if not len(asked):
        return Effort(1)
    keys, vectors, orders = np.asarray(asked["key"]), matrix(asked["vector"]), matrix(asked["order"])
    places = np.argsort(orders, axis=1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            held = np.asarray(part["key"])
            own = np.stack([o[:listed] for o in part["order"].to_numpy(zero_copy_only=False)]).astype(np.int64)
            scores = vectors @ matrix(part["vector"]).T
            for i, key in enumerate(keys):
                scores[i, held == key] = -np.inf
                best = np.argsort(-scores[i], kind="stable")[:k]
                best = best[scores[i, best] > -np.inf]
                yield pa.RecordBatch.from_pydict({
                    "sample": np.full(len(best), i), "score": scores[i, best],
                    "list": places[i][own[best, :posted]].min(axis=1),
                    "agreement": agreement(earliness(orders[i], pivots, listed), own[best]).astype(np.int64),
                })

    near = index.mapInArrow(work, "sample long, score double, list long, agreement long")
    rank = F.row_number().over(Window.partitionBy("sample").orderBy(F.desc("score"), "list"))
    needs = near.withColumn("rank", rank).where(F.col("rank") <= k).agg(
        F.percentile("list", F.lit(params.reach)).alias("list"),
        F.percentile("agreement", F.lit(1 - params.reach)).alias("agreement"),
        F.min(F.when(F.col("rank") == k, F.col("score"))).alias("score")).first()
    return Effort(int(np.ceil(needs["list"] or 0)) + 1, int(needs["agreement"] or 0),
                  -np.inf if needs["score"] is None else needs["score"])


def search(index: DataFrame, asked: DataFrame, pivots: int, effort: Effort, k: int,
           params: NeighbourParams) -> DataFrame:
    """query_id, key and score of the `k` nearest keys that each row of `asked` finds in its lists."""
    listed, posted = min(params.listed, pivots), params.posted
    # Short lists share a task as one cell, long ones are cut into parts; every part meets every block of its queries.
    cells = min(pivots, -(-index.count() * posted // params.size) or 1)

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        asks = np.asarray(table["asks"])
        held, queries = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
        keys, vectors = np.asarray(held["key"]), matrix(held["vector"])
        orders = matrix(held["order"]).astype(np.int64)
        found: dict[str, list] = {"query_id": [], "key": [], "score": []}
        lists = PivotLists(orders[:, :posted], table["cell"][0].as_py(), cells) if len(held) else None
        for query, vector, order in zip(np.asarray(queries["key"]), matrix(queries["vector"]),
                                        queries["order"].to_numpy(), strict=True):
            near = lists.read(order[:effort.lists]) if lists else np.zeros(0, np.int64)
            near = near[keys[near] != query]
            if not len(near):
                continue
            near = near[agreement(earliness(order, pivots, listed), orders[near]) >= effort.agreement]
            if not len(near):
                continue
            scores = (vectors[near] * vector).sum(axis=1)
            # A key counts once, by its nearest vector.
            first = np.flatnonzero(np.append(True, keys[near][1:] != keys[near][:-1]))
            scores = np.maximum.reduceat(scores, first)
            best = np.argsort(-scores, kind="stable")[:k]
            best = best[scores[best] >= effort.score]
            found["query_id"].append(np.full(len(best), query))
            found["key"].append(keys[near[first[best]]])
            found["score"].append(scores[best])
        return pa.table({n: np.concatenate([*v, np.zeros(0, keys.dtype if n != "score" else float)])
                         for n, v in found.items()})

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def dealt(rows: DataFrame, lists: int, named: int, asks: bool) -> DataFrame:
        cell = F.array_distinct(F.transform(F.slice("order", 1, lists), lambda p: p % F.lit(cells)))
        return rows.select("key", "vector", F.slice("order", 1, named).alias("order"), F.lit(asks).alias("asks"),
                           F.explode(cell).alias("cell"))

    held = dealt(index, posted, listed, False)
    asking = dealt(asked, effort.lists, max(listed, effort.lists), True)
    # One row for each cell, of which there are no more than pivots.
    sizes = F.broadcast(held.select("cell", "asks").union(asking.select("cell", "asks")).groupBy("cell").agg(
        F.greatest(F.lit(1), F.ceil(F.count_if(~F.col("asks")) / params.size)).alias("parts"),
        F.greatest(F.lit(1), F.ceil(F.count_if("asks") / params.queries)).alias("blocks")))
    spot = F.xxhash64("key", "vector")
    columns = ["key", "vector", "order", "asks", "cell"]
    held = held.join(sizes, "cell").select(*columns, F.pmod(spot, "parts").alias("part"), each("blocks").alias("block"))
    asking = asking.join(sizes, "cell").select(*columns, each("parts").alias("part"), F.pmod(spot, "blocks").alias("block"))
    kind = index.schema["key"].dataType.simpleString()
    found = held.union(asking).groupBy("cell", "part", "block").applyInArrow(
        answer, f"query_id {kind}, key {kind}, score double")
    best = found.groupBy("query_id", "key").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding", params: NeighbourParams = NeighbourParams()) -> DataFrame:
    """For each row that `is_query` marks, the `k` nearest of all other rows by inner product.

    Returns query_id, rank (from 1), `key` and score; ties go to the smaller
    key. Rows without a key, and vectors that are null, all zero or hold a
    null or non-finite component, take no part, nor do vectors of another
    length than most. A key with several vectors is as near as its nearest.
    A query that finds fewer than `k` others worth returning takes all that its
    lists hold, and if these are still too few, reads all lists.
    """
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    rows = (vectors.select(F.col(key).alias("key"),
                           F.col(vector).cast("array<float>" if single else "array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("query"))
            .where(F.col("key").isNotNull() & usable(F.col("vector"))))
    facts = rows.agg(F.count("*").alias("n"), F.mode(F.size("vector")).alias("length")).first()
    rows = (rows.where(F.size("vector") == (facts["length"] or 0))
            .groupBy("key", "vector").agg(F.bool_or("query").alias("query")))
    # A bounded sample by hash; repeated vectors would be useless as pivots.
    wanted = min(params.most_pivots, int(np.ceil(params.density * facts["n"] ** 0.5)))
    drawn = rows.orderBy(F.xxhash64("key"), "key").limit(2 * wanted).select("vector").collect()
    pivots = np.array(list(dict.fromkeys(tuple(r["vector"]) for r in drawn))[:wanted])
    count = len(pivots)
    if not count:
        return rows.select(F.col("key").alias("query_id"), F.lit(1).alias("rank"), F.col("key").alias(key),
                           F.lit(0.0).alias("score"))
    index = stored(with_orders(rows, pivots, min(params.listed, count)))
    asked, results = index.where("query"), []
    fitted = fit_effort(index, count, k, params)
    everything = Effort(count)
    for effort in (fitted, replace(fitted, agreement=0, score=-np.inf), everything):
        found = stored(search(index, asked, count, effort, k, params))
        full = found.where(F.col("rank") == k).select("query_id")
        short = asked.join(full, F.col("key") == F.col("query_id"), "left_anti")
        if effort is everything or short.isEmpty():
            break
        results.append(found.join(full, "query_id", "left_semi"))
        asked = short
    for earlier in results:
        found = found.unionByName(earlier)
    return found.select("query_id", "rank", F.col("key").alias(key), "score")
