"""Documents that share most of their word shingles.

Shingles are looked up in inverted lists.  A partner must hold at least three
quarters of a document's shingles, so a document of which fewer occur anywhere else
has none; for the rest a T-occurrence search finds the documents that appear in
enough of its lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.graph import components
from feedlake.llm.hashing import mix, sequences_by_text, text_chunks, word_hashes
from feedlake.llm.storage import read, task_count
from feedlake.session import ensure_checkpoint_dir

#: Words in a shingle.
WORDS = 5
#: Least Jaccard similarity of linked documents, in hundredths.
PERCENT = 75
#: Shingle sets that one search task indexes, and that it looks up.
BLOCK_SETS = 2000
#: How strongly long lists are set aside in a search; about the cost of a probe against that of a merge step.
LONG_LIST_WEIGHT = 0.01


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """The distinct shingle hashes of every text, sorted; a text of fewer words is one shingle."""
    for lo, hi, data, offsets in text_chunks(texts):
        hashes, first = word_hashes(data, offsets, fold_case=True)
        shingles, counts = sequences_by_text(hashes, first, words)
        sets = [np.unique(x) for x in np.split(shingles, np.cumsum(counts)[:-1])]
        lengths = np.diff(first)
        for length in range(1, words):
            for i in np.flatnonzero(lengths == length).tolist():
                sets[i] = sequences_by_text(hashes[first[i] : first[i + 1]], np.array([0, length]), length)[0]
        yield lo, hi, sets


def _set_id(shingles: np.ndarray) -> int:
    """A number for the whole set; equal sets share it."""
    return int(np.add.reduce(mix(shingles + np.uint64(len(shingles)))).astype(np.int64)) if len(shingles) else 0


def _members(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, sets in _shingle_sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[lo:hi], pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64())],
                    ["doc_id", "n_shingles", "set_id"],
                )

    return run


_POSTED = "bucket int, sets binary, sizes binary, counts binary, shingles binary"
_SHARED = "share int, sets binary, sizes binary, counts binary, shingles binary"


def _post(words: int, buckets: int):
    """Send every shingle, with its set, to the bucket that holds its inverted list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sets in _shingle_sets(batch.column("text"), words):
                sets = [s for s in sets if len(s)]
                if not sets:
                    continue
                ids, sizes = np.array([_set_id(s) for s in sets]), np.array([len(s) for s in sets], np.int32)
                shingles = np.concatenate(sets)
                bucket = ((shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int16 if buckets < 2**15 else np.int32)
                order = np.argsort(bucket, kind="stable")
                owner = np.repeat(np.arange(len(sets)), sizes)
                found, starts = np.unique(bucket[order], return_index=True)
                rows = []
                for part in np.split(order, starts[1:]):
                    own, counts = np.unique(owner[part], return_counts=True)
                    rows.append((ids[own], sizes[own], counts.astype(np.int32), shingles[part].astype(np.uint32)))
                columns = [pa.array(found, pa.int32())] + [pa.array([r[i].tobytes() for r in rows], pa.binary()) for i in range(4)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "sets", "sizes", "counts", "shingles"])

    return run


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of many runs, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def _keep_shared(shares: int):
    """Of a bucket's lists, keep those that name two different sets, and hand them back by set."""

    def run(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        sets, sizes, counts = (_joined(group[c], t) for c, t in (("sets", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        shingles = _joined(group["shingles"], np.uint32)
        ids, once = np.unique(sets, return_index=True)  # equal documents have one set
        starts = (np.cumsum(counts) - counts)[once]
        sizes, counts = sizes[once], counts[once]
        shingles = shingles[_spans(starts, counts)]
        order = np.argsort(shingles)
        ordered = shingles[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        lengths = np.diff(starts, append=len(ordered))
        length = np.empty(len(shingles), np.int64)
        length[order] = np.repeat(lengths, lengths)
        shared = length > 1
        kept = np.add.reduceat(shared, np.cumsum(counts) - counts, dtype=np.int32)
        owner = np.repeat(np.arange(len(ids)), counts)[shared]
        rarity = np.log2(length[shared]).astype(np.uint64) << np.uint64(58)  # sorts short lists first
        full = rarity | np.uint64(bucket) << np.uint64(32) | shingles[shared]
        share = (mix(ids.astype(np.uint64)) % np.uint64(shares)).astype(np.int64)
        rows = []
        by_share = np.argsort(share[owner], kind="stable")
        found, starts = np.unique(share[owner][by_share], return_index=True)
        for s, part in zip(found.tolist(), np.split(by_share, starts[1:])):
            own = np.unique(owner[part])
            rows.append((s, ids[own].tobytes(), sizes[own].tobytes(), kept[own].tobytes(), full[part].tobytes()))
        columns = [pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(5)]
        return pa.Table.from_arrays(columns, ["share", "sets", "sizes", "counts", "shingles"])

    return run


def _gather(percent: int):
    """The shared shingles of each set that has enough of them for a partner."""

    def run(group: pa.Table) -> pa.Table:
        sets, sizes, counts = (_joined(group[c], t) for c, t in (("sets", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        shingles = _joined(group["shingles"], np.uint64)
        ids, once, place = np.unique(sets, return_index=True, return_inverse=True)
        total = np.bincount(place, weights=counts).astype(np.int64)
        enough = total * 100 >= sizes[once].astype(np.int64) * percent
        owner = np.repeat(place, counts)
        chosen = np.flatnonzero(enough[owner])
        chosen = chosen[np.argsort(owner[chosen], kind="stable")]
        parts = np.split(shingles[chosen], np.cumsum(total[enough])[:-1]) if enough.any() else []
        return pa.table({
            "set_id": pa.array(ids[enough], pa.int64()),
            "size": pa.array(sizes[once][enough], pa.int32()),
            "shingles": pa.array([np.sort(p).tobytes() for p in parts], pa.binary()),
        })

    return run


def _least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that any partner of a set has in common with it."""
    return -(-size * percent // 100)


def _prefix(percent: int):
    """The rarest shared shingles of a set, so many that every partner has one of them among its own rarest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for set_id, size, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                held = np.frombuffer(shingles, np.int64)
                keys.append(held[: len(held) - _least_overlap(size, percent) + 1])
                owners.append(np.full(len(keys[-1]), set_id))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))], ["key", "set_id"])

    return run


def _search(percent: int, weight: float):
    """T-occurrence search of every looked-up set in the inverted lists of the indexed ones."""

    def run(group: pa.Table) -> pa.Table:
        ids, place = np.unique(group["set_id"].to_numpy(), return_inverse=True)
        sets: list = [None] * len(ids)
        sizes = np.zeros(len(ids), np.int64)
        for p, size, held in zip(place.tolist(), group["size"].to_pylist(), group["shingles"].to_pylist()):
            sets[p], sizes[p] = np.frombuffer(held, np.uint64), size
        indexed = np.unique(place[group["indexed"].to_numpy(zero_copy_only=False)])
        asked = np.unique(place[~group["indexed"].to_numpy(zero_copy_only=False)])
        label = np.arange(len(ids))
        if len(indexed) and len(asked):
            shingles = np.concatenate([sets[i] for i in indexed])
            owner = np.repeat(indexed, [len(sets[i]) for i in indexed])
            order = np.argsort(shingles, kind="stable")
            lists, starts = np.unique(shingles[order], return_index=True)
            owner, lengths = owner[order], np.diff(starts, append=len(order))
            entries = np.repeat(np.arange(len(lists)), lengths) * len(ids) + owner
            for q in asked.tolist():
                found = _occurring(sets[q], int(_least_overlap(int(sizes[q]), percent)), lists, starts, lengths, owner, entries, len(ids), weight)
                partners, overlap = found
                linked = partners[overlap * (100 + percent) >= percent * (sizes[partners] + sizes[q])]
                joined = np.unique(label[np.append(linked, q)])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"set_id": pa.array(ids[moved], pa.int64()), "other": pa.array(ids[label[moved]], pa.int64())})

    return run


def _occurring(asked, least, lists, starts, lengths, owner, entries, n, weight) -> tuple[np.ndarray, np.ndarray]:
    """Sets that occur in at least `least` of the lists of `asked`, and in how many.

    The longest lists are set aside.  The short ones are merged, and only sets frequent
    enough there are looked up in the long ones by binary search.
    """
    at = np.minimum(np.searchsorted(lists, asked), len(lists) - 1)
    at = at[lists[at] == asked]
    if len(at) < least:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = at[np.argsort(lengths[at], kind="stable")]
    aside = min(int(least / (weight * np.log2(max(2, lengths[at[-1]])) + 1)), least - 1)
    short, long = at[: len(at) - aside], at[len(at) - aside :]
    count = np.bincount(owner[_spans(starts[short], lengths[short])], minlength=n)
    found = np.flatnonzero(count >= least - aside)
    if not len(found) or not aside:
        return found, count[found]
    probes = (long[:, None] * n + found[None, :]).ravel()
    there = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
    total = count[found] + (entries[there] == probes).reshape(len(long), len(found)).sum(0)
    return found[total >= least], total[total >= least]


def _links(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between shingle sets, enough of them to connect all that are similar."""
    tasks = task_count(docs)
    posted = docs.select("text").mapInArrow(_post(words, tasks), _POSTED)
    shared = posted.groupBy("bucket").applyInArrow(_keep_shared(tasks), _SHARED)
    sets = shared.groupBy("share").applyInArrow(_gather(percent), "set_id long, size int, shingles binary").checkpoint()
    keys = sets.mapInArrow(_prefix(percent), "key long, set_id long").checkpoint()

    # Similar sets share a key.  Each set is indexed in the shard of the least set that
    # its keys lead to, and looked up in the shards of all sets that share a key with it.
    least = keys.groupBy("key").agg(F.min("set_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    shards = -(-sets.count() // BLOCK_SETS) * 4 + 1
    home = keys.join(least, "key").groupBy("set_id").agg(F.pmod(F.xxhash64(F.min("least")), F.lit(shards)).alias("shard")).checkpoint()
    reached = keys.join(home, "set_id").select("key", "shard").distinct()
    asked = keys.join(reached, "key").select("set_id", "shard").distinct().checkpoint()

    # A shard with many sets is cut into blocks, and every pair of blocks is a task.
    blocks = home.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    blocks = blocks.join(asked.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("asked_blocks")), "shard")
    block = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    indexed = home.join(blocks, "shard").select("set_id", "shard", F.lit(True).alias("indexed"), block("blocks").alias("a"), every("asked_blocks").alias("b"))
    asked = asked.join(blocks, "shard").select("set_id", "shard", F.lit(False).alias("indexed"), every("blocks").alias("a"), block("asked_blocks").alias("b"))
    work = indexed.union(asked).join(sets, "set_id")
    return work.groupBy("shard", "a", "b").applyInArrow(_search(percent, LONG_LIST_WEIGHT), "set_id long, other long")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least `percent` hundredths.

    Reads `doc_id` and `text`, lower-cases A-Z and returns one row per input row:
    doc_id, n_shingles (size of its set) and component_id, the smallest doc_id that
    links reach.  A text of fewer than `words` words is one shingle; a null text or one
    without words has an empty set, links with nothing and is its own component.  An
    empty table gives an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    members = docs.mapInArrow(_members(words), "doc_id long, n_shingles long, set_id long").checkpoint()
    groups = components(_links(docs, words, percent)).select(F.col("node").alias("set_id"), F.col("component").alias("linked"))
    members = members.join(groups, "set_id", "left").withColumn("group", F.coalesce("linked", "set_id"))
    least = members.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return members.join(least, "group", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return near_duplicates(read(spark, root, "documents"))
