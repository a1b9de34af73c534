"""Near-duplicate links between embeddings.

A metric range join on the unit sphere, where a least cosine is a greatest distance.
Random pivots cut the sphere into cells of the vectors that have the same few pivots
nearest.  Close vectors share a cell of at least one of several such cuts, but for a
chance of `MISSED`.  Only ids and short codes are dealt to these small cells; vectors
that meet a possible partner there are then gathered and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.graph import components
from feedlake.llm.storage import read
from feedlake.llm.vectors import matrix, usable_vectors
from feedlake.session import ensure_checkpoint_dir

#: Least cosine of linked vectors.
COSINE = 0.95
#: Vectors on either side of one comparison; so few are compared without cells.
BLOCK_VECTORS = 8192
#: Greatest chance that a pair of vectors just at the limit shares no cell; closer ones are missed far more rarely.
MISSED = 1e-6

#: Directions of a cut; each is a pivot, and so is its opposite.
_AXES = 64
#: Cells of each cut that a vector is in, and most vectors that a cell holds on average.
_CELLS, _CELL_VECTORS = 4, 1
#: Most cuts; where small cells would take more, as for vectors of few dimensions, cells are larger.
_MAX_CUTS = 32
#: Ids and codes that one task gathers.
_TASK_ENTRIES = 2_000_000
#: Cells with more vectors than this are kept whole instead of comparing codes.
_CODED = 64
#: Bits of a code: signs of as many random projections.
_BITS = 128
_ENTRY = np.dtype([("cell", "<u4"), ("id", "<i8"), ("code", "<u8", _BITS // 64)])

#: Single-precision cosines this close to the limit are computed again in double precision.
_DOUBT = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, also where squares of components are out of range."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class _Cut:
    """One cut of the sphere by random pivots, the same in every task."""

    def __init__(self, number: int, width: int, nearest: int) -> None:
        pick = np.random.default_rng([5, number])
        turns = [np.linalg.qr(pick.standard_normal((width, min(width, _AXES))))[0] for _ in range(-(-_AXES // width))]
        self._axes = np.concatenate(turns, axis=1)[:, :_AXES].astype(np.float32)
        self._names = pick.integers(0, 1 << 63, 2 * _AXES, np.uint64)
        self._near = nearest + 3
        self._choices = np.array(list(combinations(range(self._near), nearest)))
        self._chosen = np.array([np.isin(range(self._near), choice) for choice in self._choices], np.float32).T

    def cells(self, units: np.ndarray) -> np.ndarray:
        """The cells of each vector: the sets of pivots with the largest sums of cosines."""
        cosines = units.astype(np.float32) @ self._axes
        near = np.argpartition(-np.abs(cosines), self._near, axis=1)[:, : self._near]
        cosines = np.take_along_axis(cosines, near, 1)
        best = np.argpartition(-(np.abs(cosines) @ self._chosen), _CELLS - 1, axis=1)[:, :_CELLS]
        names = self._names[2 * near + (cosines > 0)]
        return np.take_along_axis(names[:, None, :], self._choices[best], 2).sum(2, dtype=np.uint64)


def _cuts(cosine: float, width: int, nearest: int) -> int:
    """Cuts needed to miss a pair at the limit with a chance of `MISSED`.

    Pivots are turned at random, so all pairs at one angle share a cell equally often;
    random pairs at the limit show how often.
    """
    pick = np.random.default_rng(3)
    left, aside = _unit(pick.standard_normal((8192, width))), pick.standard_normal((8192, width))
    aside -= (aside * left).sum(1, keepdims=True) * left
    right = cosine * left + sqrt(1 - min(cosine, 1) ** 2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    shared = []
    for number in range(4):
        cut = _Cut(number, width, nearest)
        shared.append((cut.cells(left)[:, :, None] == cut.cells(right)[:, None, :]).any((1, 2)).mean())
    return ceil(log(MISSED) / log(1 - min(max(float(np.mean(shared)), 1e-3), 0.999)))


def _deal(width: int, nearest: int, cuts: int, parts: int):
    """Send the id and a code of every vector, to its cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = [_Cut(number, width, nearest) for number in range(cuts)]
        planes = np.random.default_rng(9).standard_normal((width, _BITS))
        for batch in batches:
            for start in range(0, len(batch), 4096):
                rows = batch.slice(start, 4096)
                units = _unit(matrix(rows.column("vector")))
                entries = np.empty((len(rows), cuts * _CELLS), _ENTRY)
                entries["code"] = np.packbits(units @ planes > 0, axis=1).view(np.uint64)[:, None, :]
                entries["id"] = rows.column("id").to_numpy()[:, None]
                entries = entries.ravel()
                cells, part = np.divmod(np.concatenate([cut.cells(units) for cut in made], axis=1).ravel(), np.uint64(parts))
                entries["cell"] = cells & np.uint64(0xFFFFFFFF)
                order = np.argsort(part, kind="stable")
                found, starts = np.unique(part[order], return_index=True)
                held = [x.tobytes() for x in np.split(entries[order], starts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(held, pa.binary())], ["part", "entries"])

    return run


def _meet(cosine: float):
    """Vectors that share a cell with a possible partner, each with the smallest id among those of the cell."""
    apart = np.arccos(cosine) / pi
    most = _BITS * apart + 6 * sqrt(_BITS * apart * (1 - apart))

    def run(group: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(group["entries"].to_pylist()), _ENTRY)
        entries = entries[np.lexsort((entries["id"], entries["cell"]))]
        cell, code, ids = (np.ascontiguousarray(entries[name]) for name in ("cell", "code", "id"))
        _, place, sizes = np.unique(cell, return_inverse=True, return_counts=True)
        meets = sizes[place] > _CODED
        left = np.flatnonzero((sizes[place] > 1) & ~meets)
        for step in range(1, _CODED):
            left = left[left + step < len(cell)]
            left = left[cell[left] == cell[left + step]]
            close = left[np.bitwise_count(code[left] ^ code[left + step]).sum(1) <= most]
            meets[close] = meets[close + step] = True
        place, ids = place[meets], ids[meets]
        _, first, place = np.unique(place, return_index=True, return_inverse=True)
        return pa.table({"id": pa.array(ids, pa.int64()), "leader": pa.array(ids[first][place], pa.int64())})

    return run


def _met(vectors: DataFrame, cosine: float) -> DataFrame:
    """Groups (id, leader) of which at least one holds both vectors of any pair to link."""
    n = vectors.count()
    together = vectors.select("id", F.lit(0).cast("long").alias("leader")).distinct()
    if n <= BLOCK_VECTORS:
        return together
    width = len(vectors.first()["vector"])
    nearest = next(k for k in range(1, _AXES) if comb(_AXES, k) * 2**k * _CELL_VECTORS >= n * _CELLS)
    while nearest and (cuts := _cuts(cosine, width, nearest)) > _MAX_CUTS:
        nearest -= 1
    if not nearest:
        return together
    parts = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n * cuts * _CELLS // _TASK_ENTRIES))
    dealt = vectors.mapInArrow(_deal(width, nearest, cuts, parts), "part int, entries binary")
    return dealt.groupBy("part").applyInArrow(_meet(cosine), "id long, leader long").distinct()


def _gathered(met: DataFrame) -> DataFrame:
    """Where to compare vectors, as (id, leader, a, b, left, right).

    Every vector belongs to the group of its smallest leader, where its links are counted
    once.  It also goes to the groups of all vectors that it has met.  A comparison takes
    one block of a group's own vectors (left) and one of all that come to it (right).
    """
    met = met.checkpoint()
    own = met.join(met.groupBy("id").agg(F.min("leader").alias("home")), "id")
    homes = own.select("leader", F.col("home").alias("cell")).distinct()
    coming = own.join(homes, "leader").select("id", F.col("cell").alias("leader"), (F.col("cell") == F.col("home")).alias("own")).distinct().checkpoint()
    blocks = lambda rows: F.ceil(rows / BLOCK_VECTORS).cast("int")
    large = coming.groupBy("leader").agg(blocks(F.count_if("own")).alias("lefts"), blocks(F.count("*")).alias("rights")).where("rights > 1")
    placed = coming.join(large, "leader", "left")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    yes, no, zero = F.lit(True), F.lit(False), F.lit(0)
    small = placed.where("rights is null").select("id", "leader", zero.alias("a"), zero.alias("b"), F.col("own").alias("left"), yes.alias("right"))
    lefts = placed.where("rights is not null and own").select("id", "leader", block("lefts").alias("a"), every("rights").alias("b"), yes.alias("left"), no.alias("right"))
    rights = placed.where("rights is not null").select("id", "leader", every("lefts").alias("a"), block("rights").alias("b"), no.alias("left"), yes.alias("right"))
    return small.union(lefts).union(rights)


def _link(cosine: float):
    def linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which rows of two matrices have at least the cosine."""
        unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
        rough = unit[0].astype(np.float32) @ unit[1].astype(np.float32).T
        found = rough >= cosine
        i, j = np.nonzero(np.abs(rough - cosine) < _DOUBT)
        found[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= cosine * np.linalg.norm(left[i], axis=1) * np.linalg.norm(right[j], axis=1)
        return found

    def run(group: pa.Table) -> pa.Table:
        keys = [group[name].to_numpy() for name in ("b", "a", "leader")]
        order = np.lexsort(keys)
        ids, vectors = group["id"].to_numpy()[order], matrix(group["vector"])[order].astype(np.float64, copy=False)
        is_left, is_right = (group[name].to_numpy()[order] for name in ("left", "right"))
        starts = np.flatnonzero(np.any([np.diff(key[order]) != 0 for key in keys], axis=0)) + 1
        out = [(np.empty(0, np.int64),) * 3]
        for start, end in zip([0, *starts.tolist()], [*starts.tolist(), len(ids)]):
            own, coming = start + np.flatnonzero(is_left[start:end]), start + np.flatnonzero(is_right[start:end])
            if not len(own) or not len(coming):
                continue
            found = np.concatenate([linked(vectors[own[i : i + 1024]], vectors[coming]) for i in range(0, len(own), 1024)])
            found &= ids[own][:, None] != ids[coming][None, :]
            counts = found.sum(1)
            some = counts > 0
            if some.any():
                out.append((ids[own][some], counts[some], ids[own][some]))
                out += [(linked_ids, np.zeros(len(linked_ids), np.int64), least) for linked_ids, least in _least_reachable(ids[own], ids[coming], found)]
        return pa.table({name: pa.array(np.concatenate(column), pa.int64()) for name, column in zip(("id", "n_links", "other"), zip(*out))})

    return run


def _least_reachable(left_ids: np.ndarray, right_ids: np.ndarray, found: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each linked id with the smallest id that links of this task reach from it."""
    rows, columns = np.flatnonzero(found.any(1)), np.flatnonzero(found.any(0))
    if not len(rows):
        return []
    found = found[np.ix_(rows, columns)]
    ids, place = np.unique(np.concatenate([left_ids[rows], right_ids[columns]]), return_inverse=True)
    left, right = place[: len(rows)], place[len(rows) :]
    label = np.arange(len(ids), dtype=np.int32)
    while True:
        before = label.copy()
        for i in range(0, len(rows), 512):
            part = found[i : i + 512]
            np.minimum.at(label, left[i : i + 512], np.where(part, label[right], len(ids)).min(1))
            np.minimum.at(label, right, np.where(part, label[left[i : i + 512]][:, None], len(ids)).min(0))
        label = label[label]
        if (label == before).all():
            return [(ids, ids[label])]


def link_vectors(vectors: DataFrame, id_column: str, embedding: str, cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least `cosine` (above 0).

    Returns one row per input row: the id column, n_links (other ids linked directly),
    component_id (the smallest id that links reach, its own included) and kept (whether
    that is the id itself).  Vectors that are null, zero, or hold null or non-finite
    components link with nothing.  All usable vectors must have one length.  Rows that
    repeat an id do not link with each other.

    Up to `BLOCK_VECTORS` vectors are all compared with each other.  Among more, a pair
    just at the limit is missed with a chance of `MISSED`.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    valid = usable_vectors(vectors, id_column, embedding).where("id is not null")
    if dict(vectors.dtypes)[embedding] == "array<float>":
        valid = valid.withColumn("vector", F.col("vector").cast("array<float>"))
    gathered = _gathered(_met(valid, cosine)).checkpoint()
    tasks = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-gathered.count() // BLOCK_VECTORS))
    together = gathered.join(valid, "id").withColumn("task", F.pmod(F.xxhash64("leader", "a", "b"), F.lit(tasks)))
    found = together.groupBy("task").applyInArrow(_link(cosine), "id long, n_links long, other long").checkpoint()
    everyone = vectors.select(F.col(id_column).cast("long").alias(id_column))
    counts = found.groupBy(F.col("id").alias("linked_id")).agg(F.sum("n_links").alias("n_links"))
    groups = components(found.where("id != other").select("id", "other"))
    joined = everyone.join(counts, F.col(id_column) == F.col("linked_id"), "left").join(groups, F.col(id_column) == F.col("node"), "left")
    component = F.coalesce("component", id_column)
    return joined.select(id_column, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (component == F.col(id_column)).alias("kept"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return link_vectors(read(spark, root, "embeddings"), "vec_id", "embedding")
