"""A Merkle manifest of a dataset: one digest vouches for every row, and a short proof for each.

Rows are the leaves of one tree for each group, such as a source, and the roots of these are the
leaves of a last tree. Up to 16 neighbouring nodes hash to their parent, level by level.

The nodes are kept in a log. A builder takes an aligned run of 4,096 leaves and writes every node
as soon as it is complete, so parents follow their children (postorder). Where a node lies follows
from the sizes of the subtrees before it, so proofs are read from the log without an index. The
tops of the builders' subtrees are the leaves of the next log, until one node is left.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from hashlib import sha256
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplylens.llm.storage import stored

WIDTH = 16
LEVELS = 3
BUILDER_LEAVES = WIDTH**LEVELS
DIGEST = 64
SIDES = pa.struct([("left", pa.string()), ("right", pa.string())])


class Manifest(NamedTuple):
    leaves: DataFrame  # the given rows with their tree and place
    logs: list[DataFrame]  # of the groups' trees, lowest first
    roots: DataFrame  # of the groups, the leaves of the last tree
    root_logs: list[DataFrame]
    root: str | None


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row: for each column its length in bytes, a colon and its text; ``-`` for a null."""
    texts = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    return next(level for level in itertools.count() if WIDTH**level >= leaves)


def nodes_on(level: int, leaves: int) -> int:
    return -(-leaves // WIDTH**level)


def position(level: int, index: int, leaves: int, top: int) -> int:
    """Where node ``index`` of a level lies in the postorder of a tree with ``top`` levels above its leaves.

    It is the last of its own subtree. Before that lie all nodes of the subtrees to its left.
    """
    below = sum(min((index + 1) * WIDTH ** (level - m), nodes_on(m, leaves)) for m in range(level + 1))
    above = sum(index // WIDTH ** (m - level) for m in range(level + 1, top + 1))
    return below + above - 1


def completed(leaves: list[str], top: int) -> list[str]:
    """All nodes over ``leaves``, up to level ``top``, in the order in which they are complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(top + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        runs[level].append(digest)
        if len(runs[level]) == WIDTH and level < top:
            close(level)

    def close(level: int) -> None:
        digest = sha256("".join(runs[level]).encode()).hexdigest()
        runs[level] = []
        add(level + 1, digest)

    for leaf in leaves:
        add(0, leaf)
    for level in range(top):
        if runs[level]:
            close(level)
    return log


class Segment:
    """The part of a log that one builder wrote."""

    def __init__(self, block: int, tree_leaves: int, nodes: str):
        self.nodes = nodes
        self.leaves = min(tree_leaves - block * BUILDER_LEAVES, BUILDER_LEAVES)
        self.top = LEVELS if tree_leaves > BUILDER_LEAVES else height(self.leaves)
        self.sides: dict[tuple[int, int], tuple[str, str]] = {}

    def joined(self, level: int, indexes: range) -> str:
        starts = [DIGEST * position(level, i, self.leaves, self.top) for i in indexes]
        return "".join(self.nodes[start : start + DIGEST] for start in starts)

    def siblings(self, level: int, index: int) -> tuple[str, str]:
        """The digests to the left and to the right of a node in its run."""
        if (level, index) not in self.sides:
            first = index - index % WIDTH
            end = min(first + WIDTH, nodes_on(level, self.leaves))
            self.sides[level, index] = self.joined(level, range(first, index)), self.joined(level, range(index + 1, end))
        return self.sides[level, index]

    def path(self, leaf: int) -> list[tuple[str, str]]:
        return [self.siblings(level, leaf // WIDTH**level) for level in range(self.top)]


def placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``place``, the rank in their ``tree`` from 0, and ``tree_leaves``, its size.

    Rows are ordered in range slices, so that a large tree spreads over many tasks.
    """
    order = ["tree", *order]
    sliced = stored(
        nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()),
        "ordered-leaves",
    ).withColumn("slice", F.shiftright("number", 33))
    parts = sliced.groupBy("tree", "slice").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    offsets = parts.select(
        "tree",
        "slice",
        (F.sum("size").over(tree.orderBy("slice")) - F.col("size") - F.col("first")).alias("offset"),
        F.sum("size").over(tree).alias("tree_leaves"),
    )
    return sliced.join(offsets, ["tree", "slice"]).withColumn("place", F.col("number") + F.col("offset")).drop("slice", "number", "offset")


def write_logs(nodes: DataFrame) -> list[DataFrame]:
    """The logs of all trees, lowest first: a row for each builder with its nodes in postorder."""

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["tree", "block", "tree_leaves", "digest"]
        rows = (row for batch in batches for row in zip(*(batch[n].to_pylist() for n in names), strict=True))
        segments = (
            (*key, "".join(completed(leaves, LEVELS if key[2] > BUILDER_LEAVES else height(len(leaves)))))
            for key, run in itertools.groupby(rows, itemgetter(0, 1, 2))
            for leaves in [[row[3] for row in run]]
        )
        for some in itertools.batched(segments, 64):
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*some, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "block", "tree_leaves", "nodes"])

    logs = []
    largest = nodes.agg(F.max("tree_leaves")).first()[0] or 0
    while True:
        blocks = nodes.select("tree", F.expr(f"place div {BUILDER_LEAVES}").alias("block"), "tree_leaves", "digest", "place")
        ordered = blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").drop("place")
        log = stored(ordered.mapInArrow(built, "tree string, block long, tree_leaves long, nodes string"), "merkle-log")
        logs.append(log)
        if largest <= BUILDER_LEAVES:
            return logs
        largest = nodes_on(LEVELS, largest)
        nodes = tops(log)


def tops(log: DataFrame) -> DataFrame:
    """The last node of each builder, as the leaves of the next log."""
    return log.select(
        "tree",
        F.col("block").alias("place"),
        F.ceil(F.col("tree_leaves") / BUILDER_LEAVES).alias("tree_leaves"),
        F.right("nodes", F.lit(DIGEST)).alias("digest"),
    )


def build_manifest(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """The Merkle trees over ``rows``, whose column ``digest`` has the leaves' digests.

    Rows with the same ``group`` (a string; null is a group of its own) form a tree in the order
    of ``order``, then of their digests. The groups' roots form the last tree, the null group
    first, then by the bytes of their names. A tree of one leaf has that leaf as its root.
    Repeated rows keep a leaf each. An empty table has no root. Leave large columns out of
    ``rows``, since all of them go along into the manifest.
    """
    leaves = placed(
        rows.select(
            F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`")), F.lit("")).alias("tree"),
            F.col(f"`{order}`").alias("order"),
            F.col(f"`{digest}`").alias("digest"),
            F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        ),
        ["order", "digest"],
    )
    logs = write_logs(leaves)
    roots = placed(tops(logs[-1]).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    root_logs = write_logs(roots)
    last = tops(root_logs[-1]).first()
    return Manifest(leaves, logs, roots, root_logs, last and last["digest"])


def with_paths(leaves: DataFrame, log: DataFrame, above: DataFrame) -> DataFrame:
    """``leaves`` with ``path``, their siblings in ``log`` and further up, and their group's ``subroot``.

    ``above`` has these two for the top node of each builder. It, the builder's nodes and its
    leaves reach a task one after another, so only one builder's nodes are in memory.
    """
    columns = leaves.columns
    given = leaves.withColumn("block", F.expr(f"place div {BUILDER_LEAVES}"))
    nodes = log.select("tree", "block", F.lit(-1).cast("long").alias("place"), "tree_leaves", "nodes")
    upper = above.select("tree", F.col("place").alias("block"), F.lit(-2).cast("long").alias("place"), "path", "subroot")
    together = given.unionByName(nodes, allowMissingColumns=True).unionByName(upper, allowMissingColumns=True)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper, subroot, segment = [], None, None
        for batch in batches:
            paths, subroots = [], []
            for at, place in enumerate(batch["place"].to_pylist()):
                if place >= 0:
                    paths.append(segment.path(place % BUILDER_LEAVES) + upper)
                    subroots.append(subroot)
                elif place == -1:
                    segment = Segment(*(batch[c][at].as_py() for c in ("block", "tree_leaves", "nodes")))
                else:
                    upper = [(level["left"], level["right"]) for level in batch["path"][at].as_py()]
                    subroot = batch["subroot"][at].as_py()
            kept = batch.select(columns).filter(pc.greater_equal(batch["place"], 0))
            found_columns = [pa.array(paths, pa.list_(SIDES)), pa.array(subroots, pa.string())]
            yield pa.RecordBatch.from_arrays([*kept.columns, *found_columns], [*columns, "path", "subroot"])

    ordered = together.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    return ordered.mapInArrow(found, StructType([*leaves.schema, *above.select("path", "subroot").schema]))


def prove(manifest: Manifest) -> DataFrame:
    """For each row of the manifest the proof that its digest belongs to the root.

    Returns ``row`` (a struct of the given columns), ``digest``, ``subroot`` (the root of the row's
    group) and ``path``, which has for each level, upwards, the joined digests to the ``left`` and
    to the ``right`` of the row's own node.
    """
    spark = manifest.leaves.sparkSession
    start = [("", 0, [], None)]
    above = spark.createDataFrame(
        start, "tree string, place long, path array<struct<left: string, right: string>>, subroot string"
    )
    for leaves, logs in ((manifest.roots, manifest.root_logs), (manifest.leaves, manifest.logs)):
        for tier in reversed(range(len(logs))):
            above = with_paths(tops(logs[tier - 1]) if tier else leaves, logs[tier], above)
        if leaves is manifest.roots:
            above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    return above.select("row", "digest", "subroot", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a digest and its siblings lead to."""
    return F.aggregate(
        path, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]).cast("binary"), 256)
    )
