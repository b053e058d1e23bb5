"""A Merkle manifest of a dataset: every row's digest, the root, and each row's proof.

Time-forward processing: nodes are numbered so that children come before their
parents, and every node sends its digest to its parent through a priority queue
ordered by those numbers. A reversed sweep then hands every node's proof down
to its children, up to the rows. Outside a task the queue is Spark's sorted
shuffle: a tree is cut into blocks of a fixed number of levels, one task works
through a block with a heap, and only the block's top digest travels on. So no
task ever holds more than one block, however large a tree is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatrack.llm.components import stored
from slatrack.session import run_dir

ARITY = 3
BLOCK_LEVELS = 7  # levels that a task works through together, so up to 2187 nodes at their foot

_STEP = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])
_PROOF = T.ArrayType(_STEP)
_ARROW_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; null is a hyphen."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All sibling digests of a proof, level by level from left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def _levels(size: int, most: int) -> int:
    """Levels that a tree has above `size` nodes, up to `most`."""
    levels = 0
    while ARITY ** levels < size and levels < most:
        levels += 1
    return levels


def send_up(digests: list[str], levels: int) -> Iterator[tuple[tuple[int, int], list[str], str]]:
    """Every node above `digests` in order: its (level, place), its children's digests and its own."""
    queue = [((1, k // ARITY), k, digest) for k, digest in enumerate(digests)]  # sorted, so a heap
    while levels and queue:
        node, _, digest = heapq.heappop(queue)
        children = [digest]
        while queue and queue[0][0] == node:
            children.append(heapq.heappop(queue)[2])
        own = sha256("".join(children).encode()).hexdigest()
        yield node, children, own
        level, place = node
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // ARITY), place, own))


def hand_down(digests: list[str], levels: int, above: list[dict[str, str]]) -> list[list[dict[str, str]]]:
    """The proof of each of `digests`, given that of the node on top of them."""
    proofs = {(levels, 0): above}
    for (level, place), children, _ in reversed(list(send_up(digests, levels))):
        suffix = proofs.pop((level, place))
        for k in range(len(children)):
            step = {"left": "".join(children[:k]), "right": "".join(children[k + 1:])}
            proofs[level - 1, place * ARITY + k] = [step, *suffix]
    return [proofs[0, k] for k in range(len(digests))]


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `at`, a row's place in its `tree` (from 0), and `size`, the rows of that tree.

    Rows are sorted over all tasks, so that a tree may hold most of them. Only
    one row for each task and tree is needed to count what comes before.
    """
    sorted_rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("row", F.monotonically_increasing_id())
                         .withColumn("task", F.shiftright("row", 33)))
    tree, earlier = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("task")
    runs = (sorted_rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
            .select("tree", "task", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
                    F.sum("n").over(tree).alias("size")))
    return (sorted_rows.join(runs, ["tree", "task"]).withColumn("at", F.col("row") + F.col("shift"))
            .drop("row", "task", "shift"))


def _tops(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes and, layer by layer, the tops of their blocks, until each tree has one node."""
    block = ARITY ** levels

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        digests, size = table["digest"].to_pylist(), table["size"][0].as_py()
        last = digests[0]
        for _, _, last in send_up(digests, _levels(size, levels)):
            pass
        return pa.table({"tree": table["tree"][:1], "at": [table["at"][0].as_py() // block],
                         "size": [-(-size // block)], "digest": [last]})

    layers, most = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while len(layers) == 1 or most > 1:
        blocks = layers[-1].select("tree", "at", "size", "digest").groupBy("tree", F.floor(F.col("at") / block))
        layers.append(stored(blocks.applyInArrow(top, "tree string, at long, size long, digest string")))
        most = -(-most // block)
    return layers


def _proofs(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Add `proof` and `top` (its tree's root) to the nodes of the first layer.

    `above` holds the tree, at, proof and top of the last layer's nodes.
    """
    for layer in reversed(layers[:-1]):
        schema = T.StructType([*layer.schema, T.StructField("proof", _PROOF), T.StructField("top", T.StringType())])

        def handed(nodes: pa.Table, parent: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("at")
            proofs = hand_down(nodes["digest"].to_pylist(), _levels(nodes["size"][0].as_py(), levels),
                               parent["proof"][0].as_py())
            return (nodes.append_column("proof", pa.array(proofs, _ARROW_PROOF))
                    .append_column("top", pa.array(parent["top"].to_pylist() * len(nodes), pa.string())))

        blocks = layer.groupBy("tree", F.floor(F.col("at") / ARITY ** levels))
        above = blocks.cogroup(above.select("tree", "at", "proof", "top").groupBy("tree", "at")).applyInArrow(
            handed, schema)
    return above


def dataset_manifest(rows: DataFrame, fields: Sequence[str], tree: str = "source", order: str = "doc_id",
                     keep: Sequence[Column | str] = (), block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Digest every row, and prove that it belongs to the dataset.

    Each value of `tree` has a hash tree over its rows, ascending by `order`,
    and one more tree joins their roots, ascending by value. A node is the
    SHA-256 of up to three children's digests. Returns the columns `keep`, leaf
    (the digest of `fields`), subroot, root and proof: for every level the
digests to the `left` and to the `right` of the node. A task handles
    `block_levels` levels at a time.

    Nulls are values of their own and come first, in `tree` and in `order`.
    Rows with equal `order` are sorted by digest; repeated rows have a leaf
    each. Empty and long texts are digested whole. An empty table gives no
    rows. Other columns may have any name; a kept one that is named like a
    result is dropped.
    """
    spark = rows.sparkSession
    kept = rows.select(*keep).columns
    folder = run_dir(spark, "manifest")
    text = F.col(tree).cast("string")
    (rows.select(F.struct(F.lit(0).alias("_"), *keep).alias("kept"), F.col(order).alias("order"),
                 F.coalesce(F.concat(F.lit("="), text), F.lit("")).alias("tree"),  # null sorts first
                 leaf_digest(*(F.col(c) for c in fields)).alias("digest")).write.parquet(folder))
    layers = _tops(_numbered(spark.read.parquet(folder), ["order", "digest"]), block_levels)
    joined = _tops(_numbered(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest"),
                             ["part"]), block_levels)
    root = joined[-1].select("tree", "at", F.array().cast(_PROOF).alias("proof"), F.col("digest").alias("top"))
    parts = _proofs(joined, root, block_levels).select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("at"), "proof",
                                         F.col("digest").alias("top"))
    digest = joined[-1].first()
    made = {"leaf": F.col("digest"), "subroot": F.col("top"), "root": F.lit(digest and digest["digest"]),
            "proof": F.col("proof")}
    return _proofs(layers, parts, block_levels).select(*(F.col("kept")[c].alias(c) for c in kept if c.lower() not in made),
                                         *(v.cast("string").alias(c) if c == "root" else v.alias(c)
                                           for c, v in made.items()))
