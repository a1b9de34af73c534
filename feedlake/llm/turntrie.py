"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns and cut into ranges. Each range builds a ternary search
tree over its own dictionary of turns. Only the openings of a range's first and last
conversation can go on in other ranges; these few nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.storage import read, task_count
from feedlake.session import run_dir

#: A base conversation is followed by this many ids less one whose conversations may open as it does.
FAMILY = 20
#: Turns with equal numbers are ordered by role and this many characters of text, then by digest.
TIE_CHARACTERS = 64
_BATCH = 20_000
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_TURNS = "array<struct<id:binary,words:int>>"
#: A finished node; or, with `spine` set, a part of a node on an outer path of the range.
_NODE = pa.schema(
    [
        ("spine", pa.int64()), ("depth", pa.int64()), ("turn", pa.binary()), ("words", pa.int64()), ("conv_id", pa.int64()),
        ("parent_conv_id", pa.int64()), ("parent_spine", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
        ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ]
)
_NODE_DDL = (
    "spine long, depth long, turn binary, words long, conv_id long, parent_conv_id long, parent_spine long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class TurnTree:
    """A ternary search tree over turn numbers. Node 0 is the root; a node's number is above its parent's."""

    def __init__(self) -> None:
        self.key, self.low, self.high, self.below, self.parent, self.depth = [-1], [-1], [-1], [-1], [-1], [0]
        self.words, self.members, self.first, self.children, self.leaves, self.saved = [0], [0], [None], [0], [0], [0]
        self.ends: dict[int, str] = {}

    def _add(self, key: int, parent: int, words: int) -> int:
        for column, value in (
            (self.key, key), (self.low, -1), (self.high, -1), (self.below, -1), (self.parent, parent), (self.depth, self.depth[parent] + 1),
            (self.words, words), (self.members, 0), (self.first, None), (self.children, 0), (self.leaves, 0), (self.saved, 0),
        ):
            column.append(value)
        return len(self.key) - 1

    def path(self, keys: list[int], words: list[int]) -> list[int]:
        """The nodes from the root along the turns, made where they are missing."""
        nodes = [0]
        for key, n in zip(keys, words, strict=True):
            parent = nodes[-1]
            at, branch, last = self.below[parent], self.below, parent
            while at >= 0 and self.key[at] != key:
                last, branch = at, self.low if key < self.key[at] else self.high
                at = branch[at]
            if at < 0:
                at = branch[last] = self._add(key, parent, n)
            nodes.append(at)
        return nodes

    def add(self, node: int, members: int, first: int | None, children: int = 0, leaves: int = 0, saved: int = 0) -> None:
        """Add members and what lies below a node to it."""
        self.members[node] += members
        self.children[node] += children
        self.leaves[node] += leaves
        self.saved[node] += saved
        if first is not None and (self.first[node] is None or first < self.first[node]):
            self.first[node] = first

    def accumulate(self, unfinished: frozenset[int] = frozenset()) -> None:
        """Carry every node's figures up to its parent, from the deepest nodes on; unfinished nodes keep theirs."""
        for node in range(len(self.key) - 1, -1, -1):
            if node in unfinished:
                continue
            self.leaves[node] += self.children[node] == 0
            self.saved[node] += (self.members[node] - 1) * self.words[node]
            if node:
                self.add(self.parent[node], self.members[node], self.first[node], 1, self.leaves[node], self.saved[node])

    def row(self, node: int, **more: object) -> dict:
        return {
            "depth": self.depth[node], "conv_id": self.first[node], "n_convs": self.members[node], "n_children": self.children[node],
            "n_leaves": self.leaves[node], "saved_tokens": self.saved[node], "ends_sha256": self.ends.get(node),
        } | more


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before its halves; sorted keys added in this order make a balanced tree."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH:
            yield pa.RecordBatch.from_pylist(held, _NODE)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, _NODE)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], int, int, str]]:
    """Each sequence of turns in sorted rows once, with its number of conversations, the smallest id, and the digest of all ids."""
    turns, n, first, digest = None, 0, 0, None
    for batch in batches:
        for own, conv_id in zip(batch.column("turns").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if own != turns:
                if turns is not None:
                    yield turns, n, first, digest.hexdigest()
                turns, n, first, digest = own, 0, conv_id, hashlib.sha256()
            digest.update(b"%d" % conv_id if n == 0 else b",%d" % conv_id)
            n += 1
    if turns is not None:
        yield turns, n, first, digest.hexdigest()


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sorted conversations, those on its outer paths unfinished."""
    found = list(_distinct(batches))
    if not found:
        return
    turn_ids = sorted({t["id"] for turns, *_ in found for t in turns})
    numbers = {turn: i for i, turn in enumerate(turn_ids)}
    tree = TurnTree()
    path = lambda turns: tree.path([numbers[t["id"]] for t in turns], [t["words"] for t in turns])
    for i in middle_first(len(found)):
        turns, n, first, digest = found[i]
        node = path(turns)[-1]
        tree.add(node, n, first)
        tree.ends[node] = digest
    left, right = path(found[0][0]), path(found[-1][0])
    spine = TaskContext.get().partitionId() * 2
    place = {node: spine + 1 for node in right} | {node: spine for node in left}
    tree.accumulate(frozenset(place))

    def rows() -> Iterator[dict]:
        for side, nodes in ((spine, left), (spine + 1, right)):
            for node in nodes:
                turn = turn_ids[tree.key[node]] if node else None
                own = tree.row(node) if place[node] == side else {"depth": tree.depth[node], "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
                yield own | {"spine": side, "turn": turn, "words": tree.words[node]}
        for node in range(len(tree.key)):
            if node not in place:
                parent = tree.parent[node]
                above = {"parent_spine": place[parent]} if parent in place else {"parent_conv_id": tree.first[parent]}
                yield tree.row(node, **above)

    yield from _batches(rows())


def _merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the outer paths of all ranges, given sorted by `spine` and depth.

    Returns each node once, without `spine`, and for every place on a path the node's `conv_id`.
    """
    paths: list[list[dict]] = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["depth"] == 0:
                paths.append([])
            paths[-1].append(row)
    numbers = {turn: i for i, turn in enumerate(sorted({r["turn"] for p in paths for r in p[1:]}))}
    tree, nodes = TurnTree(), {}
    for i in middle_first(len(paths)):
        turns = paths[i][1:]
        nodes[i] = tree.path([numbers[r["turn"]] for r in turns], [r["words"] for r in turns])
        for node, r in zip(nodes[i], paths[i], strict=True):
            tree.add(node, r["n_convs"], r["conv_id"], r["n_children"], r["n_leaves"], r["saved_tokens"])
            if r["ends_sha256"]:
                tree.ends[node] = r["ends_sha256"]
    tree.accumulate()

    def rows() -> Iterator[dict]:
        for node in range(len(tree.key) if paths else 0):
            yield tree.row(node, parent_conv_id=tree.first[tree.parent[node]] if node else None)
        for i, path in enumerate(paths):
            for node, r in zip(nodes[i], path, strict=True):
                yield {"spine": r["spine"], "depth": r["depth"], "conv_id": tree.first[node]}

    yield from _batches(rows())


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Every conversation's turns in order, as (conv_id, turns) with a digest and the number of words of each turn.

    Turns are ordered by `turn`, null first; equal ones by role, then by text. A null role or text
    is empty. Rows without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, TIE_CHARACTERS).alias("head"), digest.alias("id"), words.alias("words"))
    grouped = conversations.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).cast(_TURNS).alias("turns"))


def prefix_tree(sequences: DataFrame, work: str | None = None) -> DataFrame:
    """The nodes of the prefix tree of turn sequences, given as (conv_id, turns), one row per conversation.

    Returns for every distinct opening, from the empty one on: conv_id (the smallest member),
    depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (words that need not be stored again where members share this opening or a longer
    one) and ends_sha256 (digest of the members that end here). A conversation without turns is a
    member of the root alone. Without conversations there are no nodes.

    Any number of equal conversations pass through a task one by one; a task holds the distinct
    ones of its range. Nodes are first written to `work`, by default a new shared folder.
    """
    spark = sequences.sparkSession
    work = work or run_dir(spark, "turn-tree")
    ranges = sequences.select("turns", "conv_id").repartitionByRange(task_count(sequences), "turns").sortWithinPartitions("turns", "conv_id")
    ranges.mapInArrow(_range_nodes, _NODE_DDL).write.parquet(f"{work}/nodes")
    nodes = spark.read.schema(_NODE_DDL).parquet(f"{work}/nodes")
    # Two paths a range, so these rows are few; one task can finish them.
    outer = nodes.where(F.col("spine").isNotNull()).repartition(1).sortWithinPartitions("spine", "depth")
    outer.mapInArrow(_merged_nodes, _NODE_DDL).write.parquet(f"{work}/outer")
    merged = spark.read.schema(_NODE_DDL).parquet(f"{work}/outer")
    parents = merged.where(F.col("spine").isNotNull()).select(
        F.col("spine").alias("parent_spine"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("merged_conv_id")
    )
    inner = nodes.where(F.col("spine").isNull()).join(parents, ["parent_spine", "depth"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return inner.select(columns).union(merged.where(F.col("spine").isNull()).select(columns)).fillna({"ends_sha256": _NO_ENDS})


def share_openings(sequences: DataFrame, family: int = FAMILY) -> DataFrame:
    """Let conversations open with turns of their family's base, the one whose id is the multiple of `family` before theirs.

    The number of turns taken over, 0 to 3, follows from the id. They replace as many of the conversation's own.
    """
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    bases = sequences.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("base"), F.slice("turns", 1, 3).alias("opening"))
    with_base = sequences.withColumn("base", F.col("conv_id") - F.col("conv_id") % family).join(bases, "base", "left")
    none: Column = F.array().cast(_TURNS)
    own = F.slice("turns", taken + 1, F.size("turns"))
    return with_base.select("conv_id", F.concat(F.slice(F.coalesce("opening", none), F.lit(1), taken), own).cast(_TURNS).alias("turns"))


def conversation_tree(spark: SparkSession, root: str) -> DataFrame:
    """The prefix tree of all conversations, after those of a family were given common openings."""
    work = run_dir(spark, "conversations")
    turn_sequences(read(spark, root, "conversations")).write.parquet(f"{work}/turns")
    share_openings(spark.read.parquet(f"{work}/turns")).write.parquet(f"{work}/rebuilt")
    return prefix_tree(spark.read.parquet(f"{work}/rebuilt"), work)
