"""Near duplicates: an exact Jaccard join of documents as sets of word n-grams.

One minus the Jaccard similarity is a metric, so distances to a pivot bound
the distances between documents.

1. Documents with equal sets are one point. Each point is posted under its
   rarest n-grams, so many that two linked points share at least one.
2. The points posted under an n-gram take one of themselves as their pivot.
   A pivot's region holds all points that chose it; a point near several
   pivots is replicated to each of their regions.
3. Counts of n-grams by a few cells of their hash make a second, coarser metric
   that never exceeds the number of n-grams two sets differ in. It splits each
   region into smaller ones with pivots of their own, and drops points that it
   holds apart from all others, before any set is moved.
4. Within a region, points within the limit of the pivot are linked to it and
   need no comparison among themselves. Every other point is compared with
   those whose distance to the pivot lies within the limit of its own. A
   region too large for one task is split into blocks, and each pair of blocks
   is joined in the same way.
5. The links' connected components are the groups of near duplicates.

How rare an n-gram is comes from a table of counts over all documents, of
fixed size. It decides only the order, and with it the cost, never the result.
Sets and n-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatrack.llm.components import connected_components, stored
from slatrack.llm.text import ascii_lower, gram_hashes, map_texts, mix, slices, utf8, word_hashes

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass(frozen=True)
class JaccardParams:
    """`width`: words in an n-gram. `percent`: similarity from which two
    documents are linked. `bits`: log2 of the cells that count n-grams.
    `filter_bits`: log2 of the bits that mark points with a possible partner.
    `block`: n-grams of all points that are compared at once, each point
    counting as 256 more."""

    width: int = 5
    percent: int = 80
    bits: int = 20
    filter_bits: int = 24
    block: int = 2_000_000


def gram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its n-grams of `width` words.

    Only A-Z is lowered. A text with fewer words is one n-gram, and one
    without words has none.
    """
    data, offsets = utf8(texts)
    words, at = word_hashes(ascii_lower(data), offsets, _SPACE)
    grams = gram_hashes(words, width)
    return [np.unique(grams[lo:hi - width + 1]) if hi - lo >= width
            else gram_hashes(words[lo:hi], hi - lo)[:hi - lo]
            for lo, hi in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def _set_id(grams: np.ndarray) -> int:
    """A 64-bit id of the set; null sets have id 0."""
    return int(mix(grams).sum(dtype=np.uint64).astype(np.int64)) if len(grams) else 0


def _profile(grams: np.ndarray, bits: int = 8) -> bytes:
    """How many n-grams fall into each cell of their hash, up to 255."""
    cells = (grams & np.uint64((1 << bits) - 1)).astype(np.int64)
    return np.minimum(np.bincount(cells, minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _merged(parts: DataFrame, size: int, kind: type, how: np.ufunc) -> np.ndarray:
    """All rows' arrays in one, combined level by level so that no task sees many."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for value in batch["cells"]:
                how(total, np.frombuffer(value.as_buffer(), kind), out=total)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["cells"])

    count = parts.rdd.getNumPartitions()
    while count > 8:
        count = -(-count // 8)
        parts = parts.repartition(count).mapInArrow(add, "cells binary")
    total = np.zeros(size, kind)
    for row in parts.toLocalIterator():
        how(total, np.frombuffer(row["cells"], kind), out=total)
    return total


def _frequency_classes(texts: DataFrame, params: JaccardParams) -> np.ndarray:
    """For each cell of n-gram hashes, how frequent its n-grams are, on a log scale."""
    size = 1 << params.bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.float32)
        for batch in batches:
            for part in slices(batch, "text"):
                grams = np.concatenate([*gram_sets(part["text"], params.width), np.zeros(0, np.uint64)])
                total += np.bincount((grams >> np.uint64(64 - params.bits)).astype(np.int64), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["cells"])

    total = _merged(texts.mapInArrow(count, "cells binary"), size, np.float32, np.add)
    return (2 * np.log2(total + 1)).astype(np.uint8)


def _posts(texts: DataFrame, classes: np.ndarray, params: JaccardParams) -> DataFrame:
    """gram, point: the rarest n-grams of each set, as many as it may lack in a linked one, and one more."""
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posted = set()
            for part in slices(batch, "text"):
                keys, points, sizes = [np.zeros(0, np.uint64)], [], []
                for grams in gram_sets(part["text"], params.width):
                    point = _set_id(grams)
                    if len(grams) and point not in posted:
                        posted.add(point)
                        rank = shared.value[(grams >> np.uint64(64 - params.bits)).astype(np.int64)]
                        size = len(grams) - -(-params.percent * len(grams) // 100) + 1
                        keys.append(grams[np.argsort(rank, kind="stable")[:size]])
                        points.append(point)
                        sizes.append(size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.repeat(np.array(points, np.int64), sizes))], names=["gram", "point"])

    return texts.mapInArrow(post, "gram bigint, point bigint")


def _sets_of(texts: DataFrame, points: DataFrame, params: JaccardParams) -> DataFrame:
    """point, grams: the sets of the given points.

    A bit array of fixed size keeps most other sets from being shuffled.
    """
    size = 1 << (params.filter_bits - 3)
    shift = np.uint64(64 - params.filter_bits)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint8)
        for batch in batches:
            at = np.asarray(batch["point"]).view(np.uint64) >> shift
            np.bitwise_or.at(total, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["cells"])

    marks = texts.sparkSession.sparkContext.broadcast(
        _merged(points.mapInArrow(mark, "cells binary"), size, np.uint8, np.bitwise_or))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for part in slices(batch, "text"):
                found = {}
                for grams in gram_sets(part["text"], params.width):
                    point = _set_id(grams)
                    at = (point & 0xFFFFFFFFFFFFFFFF) >> int(shift)
                    if len(grams) and point not in seen and marks.value[at >> 3] >> (at & 7) & 1:
                        found[point] = grams.tobytes()
                seen.update(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())],
                    names=["point", "grams"])

    return (texts.mapInArrow(pick, "point bigint, grams binary").join(points, "point", "left_semi")
            .dropDuplicates(["point"]))


def _overlaps(rows: np.ndarray, all_rows: np.ndarray, owner: np.ndarray, gram: np.ndarray,
              width: int, step: int = 2048) -> np.ndarray:
    """How many n-grams each of `rows` shares with each of `all_rows`."""
    total = np.zeros((len(rows), len(all_rows)), np.float32)
    # Points without a shared n-gram are not among the owners.
    place = np.full(max(x.max(initial=0) for x in (owner, rows, all_rows)) + 1, -1)
    place[all_rows] = np.arange(len(all_rows))
    mine = np.full(len(place), -1)
    mine[rows] = np.arange(len(rows))
    cuts = np.searchsorted(gram, np.arange(0, width + step, step))
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        own, column = owner[lo:hi], gram[lo:hi] % step
        table, left = np.zeros((len(all_rows), step), np.float32), np.zeros((len(rows), step), np.float32)
        ok = place[own] >= 0
        table[place[own[ok]], column[ok]] = 1
        ok = mine[own] >= 0
        left[mine[own[ok]], column[ok]] = 1
        total += left @ table.T
    return total


def region_links(points: np.ndarray, sets: list[np.ndarray], pivot: int, percent: int,
                 rows: int = 512) -> list[tuple[int, int]]:
    """Links that connect the same points as all links of a region do.

    `pivot` is the place of the region's pivot in `points`.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams = np.concatenate(sets)
    mine = np.bincount(owner[np.isin(grams, sets[pivot])], minlength=len(sets))
    distance = 1 - mine / (sizes + sizes[pivot] - mine)
    limit = 1 - percent / 100 + 1e-9
    ball = 100 * mine >= percent * (sizes + sizes[pivot] - mine)
    root = np.where(ball, pivot, np.arange(len(sets)))
    links = [(pivot, i) for i in np.flatnonzero(ball).tolist() if i != pivot]
    order = np.argsort(distance, kind="stable")
    outside = order[~ball[order]]
    if not len(outside):
        return [(int(points[a]), int(points[b])) for a, b in links]
    # Only n-grams that two points share matter; number them, the most frequent first.
    _, gram, count = np.unique(grams, return_inverse=True, return_counts=True)
    kept = np.flatnonzero(count > 1)
    number = np.full(len(count), -1)
    number[kept[np.argsort(-count[kept], kind="stable")]] = np.arange(len(kept))
    gram = number[gram]
    sort = np.argsort(gram, kind="stable")
    sort = sort[gram[sort] >= 0]
    owner, gram, away = owner[sort], gram[sort], distance[order]
    for lo in range(0, len(outside), rows):
        some = outside[lo:lo + rows]
        window = order[np.searchsorted(away, distance[some[0]] - limit):
                       np.searchsorted(away, distance[some[-1]] + limit, side="right")]
        both = _overlaps(some, window, owner, gram, len(kept))
        linked = 100 * both >= percent * (sizes[some][:, None] + sizes[window] - both)
        for a, near in zip(some.tolist(), linked, strict=True):
            mates = window[near]
            links += [(a, b) for b in _unite(root, a, mates)]
    return [(int(points[a]), int(points[b])) for a, b in links]


def _in_blocks(regions: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Append i and j: the pairs of blocks of its region in which each point is compared.

    A region whose summed weight is within `limit` is one block. A larger one
    is split by a hash of the point, and its pivot goes to every pair.
    """
    blocks = regions.groupBy("pivot").agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
    own, n = F.pmod(F.xxhash64("point"), "blocks").cast("int"), F.col("blocks")
    others = F.transform(F.sequence(F.lit(0), n - 1),
                         lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    everywhere = F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.transform(
        F.sequence(i, n - 1), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    return (regions.join(blocks, "pivot")
            .withColumn("pair", F.explode(F.when(F.col("point") == F.col("pivot"), everywhere).otherwise(others)))
            .select(*regions.columns, "pair.i", "pair.j"))


def _unite(root: np.ndarray, a: int, mates: np.ndarray) -> list[int]:
    """Join the groups of `a` and `mates`; returns one mate for each group that was joined."""
    joined = []
    _, first = np.unique(root[mates], return_index=True)
    for b in mates[first].tolist():
        if root[a] != root[b]:
            root[root == root[a]] = root[b]
            joined.append(b)
    return joined


def may_link(profiles: np.ndarray, sizes: np.ndarray, percent: int, values: int = 8_000_000) -> np.ndarray:
    """A group for each point, such that points the coarse metric lets be linked share one."""
    root = np.arange(len(sizes))
    profiles = profiles.astype(np.int16)
    rows = max(1, values // max(profiles.size, 1))
    for lo in range(0, len(sizes), rows):
        some = slice(lo, min(lo + rows, len(sizes)))
        apart = np.abs(profiles[some, None] - profiles).sum(axis=2, dtype=np.int64)
        near = apart * (100 + percent) <= (100 - percent) * (sizes[some, None] + sizes)
        for i in np.flatnonzero(near.sum(axis=1) > 1).tolist():
            _unite(root, lo + i, np.flatnonzero(near[i]))
    return root


def _sifted(regions: DataFrame, params: JaccardParams) -> DataFrame:
    """pivot, point, size: smaller regions, of points that may be linked, around a pivot of their own.

    Points that meet in many regions end up in the same smaller one.
    """
    def sift(table: pa.Table) -> pa.Table:
        profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint8)
        points = np.asarray(table["point"])
        root = may_link(profiles.reshape(len(table), -1), np.asarray(table["size"]), params.percent)
        lowest = np.full(len(root), np.iinfo(np.int64).max)
        np.minimum.at(lowest, root, points)
        keep = np.bincount(root, minlength=len(root))[root] > 1
        return pa.table({"pivot": lowest[root][keep], "point": points[keep],
                         "size": np.asarray(table["size"])[keep]})

    return (_in_blocks(regions, F.lit(256), params.block)
            .groupBy("pivot", "i", "j").applyInArrow(sift, "pivot bigint, point bigint, size bigint")
            .distinct())


def _links(regions: DataFrame, sets: DataFrame, params: JaccardParams) -> DataFrame:
    """a, b: links between the points of each region."""
    def join(table: pa.Table) -> pa.Table:
        points = np.asarray(table["point"])
        grams = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["grams"]]
        pivot = int(np.flatnonzero(points == table["pivot"][0].as_py())[0])
        found = region_links(points, grams, pivot, params.percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return (_in_blocks(regions, F.col("size") + 256, params.block).join(sets, "point")
            .select("pivot", "i", "j", "point", "grams")
            .groupBy("pivot", "i", "j").applyInArrow(join, "a bigint, b bigint"))


def _groups(texts: DataFrame, points: DataFrame, params: JaccardParams) -> DataFrame:
    """point, label: the groups of all points that are linked with another."""
    posts = _posts(texts, _frequency_classes(texts, params), params)
    pivots = (posts.groupBy("gram").agg(F.min("point").alias("pivot"), F.max("point").alias("last"))
              .where("pivot != last").select("gram", "pivot"))
    members = stored(posts.join(pivots, "gram").select("pivot", "point").distinct())
    near = stored(_sifted(members.join(points, "point"), params))
    sets = _sets_of(texts, near.select("point").distinct(), params)
    return connected_components(_links(near, sets, params)).select(
        F.col("node").alias("point"), F.col("component").alias("label"))


def _labelled(docs: DataFrame, key: str, text: str, params: JaccardParams) -> DataFrame:
    """_key, _point, n_shingles of each document with words, and _label and _least of its group."""
    texts = docs.select(F.col(text).alias("text"))
    signed = stored(_signed(docs.select(F.col(key).alias("_key"), F.col(text).alias("text")),
                            "text", ["_key"], params))
    points = stored(signed.where("n_shingles > 0").groupBy("_point").agg(
        F.min("_key").alias("low"), F.first("n_shingles").alias("size"), F.first("_profile").alias("profile")))
    groups = _groups(texts, points.select(F.col("_point").alias("point"), "size", "profile"), params)
    of_point = stored(points.join(groups, F.col("_point") == F.col("point"), "left").select(
        "_point", "low", F.coalesce("label", "_point").alias("_label")))
    least = of_point.groupBy("_label").agg(F.min("low").alias("_least"))
    return signed.drop("_profile").join(
        of_point.select("_point", "_label").join(least, "_label"), "_point", "left")


def _signed(docs: DataFrame, text: str, keep: list[str], params: JaccardParams) -> DataFrame:
    """`keep`, and the id, size and profile (counts by hash cells) of each document's set."""
    fields = T.StructType([T.StructField("_point", T.LongType()), T.StructField("n_shingles", T.LongType()),
                           T.StructField("_profile", T.BinaryType())])

    def work(part: pa.RecordBatch) -> dict[str, list]:
        sets = gram_sets(part[text], params.width)
        return {"_point": [_set_id(s) for s in sets], "n_shingles": [len(s) for s in sets],
                "_profile": [_profile(s) for s in sets]}

    return map_texts(docs, text, fields, work, keep)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    params: JaccardParams = JaccardParams()) -> DataFrame:
    """For each row, `key`, `n_shingles` (the size of its set) and `component_id`.

    The latter is the smallest key in the document's group, reached over any
    number of links, itself included. Null texts and texts without words have
    an empty set and are linked with nothing. Rows that share a key are
    separate documents; a null key is never the smallest but in a group of its own.
    """
    return _labelled(docs, key, text, params).select(
        F.col("_key").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("_least")).otherwise(F.col("_key")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         params: JaccardParams = JaccardParams()) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest key.

    Of repeated rows one stays. Documents without words all stay. The texts are
    shuffled once, by key, so a large group of copies does not meet in one task.
    """
    first = (_labelled(docs, key, text, params).where("n_shingles > 0 and _key <=> _least")
             .groupBy("_label").agg(F.min("_point").alias("kept_point"), F.first("_key").alias("kept_key"))
             .select("kept_point", F.xxhash64("kept_key").alias("_hash")))
    whole = _signed(docs.withColumn("_hash", F.xxhash64(key)), text, [*docs.columns, "_hash"], params)
    alone = F.when(F.col("n_shingles") == 0, F.monotonically_increasing_id())
    return (whole.join(first, "_hash", "left").where("n_shingles = 0 or _point = kept_point")
            .withColumn("_alone", alone).dropDuplicates(["_hash", "_point", "_alone"]).select(*docs.columns))
