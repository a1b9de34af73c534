"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.llm.hashing import sequences_by_text, text_chunks, word_hashes
from feedlake.llm.storage import read, task_count

#: A passage counts as repeated from this many words on.
MIN_WORDS = 13

_NULL_ID = np.iinfo(np.int64).max
_ASKED = "bucket int, ids binary, marks binary, shares binary, counts binary, hashes binary"
_TOLD = "share int, bucket int, ids binary, marks binary, counts binary, repeated binary"


def _ids(column: pa.Array) -> np.ndarray:
    """Ids as numbers; a null id ranks after all others."""
    return column.cast(pa.int64()).fill_null(_NULL_ID).to_numpy(zero_copy_only=False)


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _windows(texts: pa.Array, length: int) -> Iterator[tuple]:
    """For each run of texts: first and end row, a mark of each text, its windows' hashes and their number.

    The mark tells apart different texts under one id.
    """
    for lo, hi, data, offsets in text_chunks(texts):
        words, first = word_hashes(data, offsets, fold_case=False)
        hashes, counts = sequences_by_text(words, first, length)
        total = np.concatenate([[np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)])
        ends = np.concatenate([[0], np.cumsum(counts)])
        yield lo, hi, total[ends[1:]] - total[ends[:-1]], hashes, counts


def _ask(length: int, buckets: int):
    """Send the hash of every window to the bucket that gathers its equals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shares = _ids(batch.column("doc_id")), batch.column("share").to_numpy()
            for lo, hi, marks, hashes, counts in _windows(batch.column("text"), length):
                owner = np.repeat(np.arange(lo, hi), counts)
                bucket = _bucket_of(hashes, buckets)
                order = np.argsort(bucket, kind="stable")
                found, starts = np.unique(bucket[order], return_index=True)
                rows = []
                for b, part in zip(found.tolist(), np.split(order, starts[1:])):
                    texts, n = np.unique(owner[part], return_counts=True)
                    rows.append((b, ids[texts], marks[texts - lo], shares[texts], n.astype(np.int32), hashes[part]))
                if rows:
                    columns = [pa.array([r[0] for r in rows], pa.int32())]
                    columns += [pa.array([r[i].tobytes() for r in rows], pa.binary()) for i in range(1, 6)]
                    yield pa.RecordBatch.from_arrays(columns, ["bucket", "ids", "marks", "shares", "counts", "hashes"])

    return run


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _tell(group: pa.Table) -> pa.Table:
    """For the windows of a bucket: does a document with a smaller id start the same one?"""
    ids, counts, hashes = (_joined(group[c], t) for c, t in (("ids", np.int64), ("counts", np.int32), ("hashes", np.uint64)))
    marks, shares = _joined(group["marks"], np.uint64), _joined(group["shares"], np.int32)
    owners = np.repeat(ids, counts)
    order = np.argsort(hashes)
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.minimum.reduceat(owners[order], starts)
    repeated = np.empty(len(hashes), bool)
    repeated[order] = np.repeat(least, np.diff(starts, append=len(hashes))) < owners[order]
    texts = np.flatnonzero(np.logical_or.reduceat(repeated, np.cumsum(counts) - counts))
    texts = texts[np.argsort(shares[texts], kind="stable")]
    ends = np.cumsum(counts)
    out = []
    found, starts = np.unique(shares[texts], return_index=True)
    for share, part in zip(found.tolist(), np.split(texts, starts[1:])):
        if len(part):
            bits = np.concatenate([repeated[ends[i] - counts[i] : ends[i]] for i in part])
            out.append((share, ids[part].tobytes(), marks[part].tobytes(), counts[part].tobytes(), np.packbits(bits).tobytes()))
    columns = [pa.array([r[i] for r in out], pa.binary() if i else pa.int32()) for i in range(5)]
    columns.insert(1, pa.array([group["bucket"][0].as_py()] * len(out), pa.int32()))
    return pa.Table.from_arrays(columns, ["share", "bucket", "ids", "marks", "counts", "repeated"])


def _answers(told: pa.Table) -> dict[tuple[int, int], dict[int, np.ndarray]]:
    """By id and mark of a text, then by bucket: which of its windows there are repeated."""
    out: dict[tuple[int, int], dict[int, np.ndarray]] = {}
    for row in told.to_pylist():
        counts = np.frombuffer(row["counts"], np.int32)
        bits = np.unpackbits(np.frombuffer(row["repeated"], np.uint8), count=int(counts.sum())).astype(bool)
        keys = zip(np.frombuffer(row["ids"], np.int64).tolist(), np.frombuffer(row["marks"], np.uint64).tolist())
        for key, part in zip(keys, np.split(bits, np.cumsum(counts)[:-1])):
            out.setdefault(key, {})[row["bucket"]] = part
    return out


def _cut(length: int, buckets: int):
    """Drop the words that repeated windows cover."""

    def keep(n_words: int, buckets_of: np.ndarray, found: dict[int, np.ndarray]) -> np.ndarray:
        change = np.zeros(n_words + 1, np.int32)
        for bucket, repeated in found.items():
            at = np.flatnonzero(buckets_of == bucket)[repeated]
            change[at] += 1
            change[at + length] -= 1
        return np.cumsum(change[:-1]) == 0

    def run(texts: pa.Table, told: pa.Table) -> pa.Table:
        answers = _answers(told)
        out = []
        for batch in texts.to_batches():
            ids, column = _ids(batch.column("doc_id")), batch.column("text")
            rows: list[tuple] = []
            for lo, hi, marks, hashes, counts in _windows(column, length):
                ends = np.cumsum(counts)
                for i, mark in enumerate(marks.tolist()):
                    text = column[lo + i].as_py()
                    words = (text or "").encode().split()
                    total = len(words)
                    if found := answers.get((int(ids[lo + i]), mark)):
                        kept = keep(total, _bucket_of(hashes[ends[i] - counts[i] : ends[i]], buckets), found)
                        words = [w for w, k in zip(words, kept.tolist()) if k]
                        text = b" ".join(words).decode()
                    rows.append((text, total, total - len(words)))
            text, total, removed = map(pa.array, zip(*rows) if rows else [[]] * 3, (pa.string(), pa.int64(), pa.int64()))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "share"}
            out.append(pa.RecordBatch.from_pydict(columns | {"text": text, "n_words": total, "n_removed": removed}))
        empty = pa.table({n: pa.array([], t) for n, t in zip(texts.schema.names, texts.schema.types) if n != "share"})
        return pa.Table.from_batches(out) if out else empty.append_column("n_words", pa.array([], pa.int64())).append_column("n_removed", pa.array([], pa.int64()))

    return run


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also starts in a document with a smaller id.

    Needs `doc_id` and `text`.  Returns every input row with its other columns, `text`
    without the removed words (the rest joined by single spaces; unchanged where nothing
    was removed), and the counts `n_words` and `n_removed`, which replace columns of these
    names; a column named `share` is dropped.  Windows are judged on the input texts.  A null text has no words and stays.  Rows that share an id count as one document and never
    remove each other's words; a null id ranks last.  An empty table gives an empty one.

    Window hashes are shuffled to buckets, which answer with one bit per window, so a
    passage that very many documents share adds one entry per window and document and
    never a pair of documents.
    """
    tasks = task_count(docs)
    docs = docs.drop("share", "n_words", "n_removed").withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    result = StructType(docs.schema.fields).add("n_words", "long").add("n_removed", "long")
    docs = docs.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(tasks)).cast("int"))
    told = docs.select("share", "doc_id", "text").mapInArrow(_ask(min_words, tasks), _ASKED).groupBy("bucket").applyInArrow(_tell, _TOLD)
    return docs.groupBy("share").cogroup(told.groupBy("share")).applyInArrow(_cut(min_words, tasks), result)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many words stand in passages that earlier documents hold, and a digest of the rest."""
    cut = remove_repeated_passages(read(spark, root, "documents").select("doc_id", "text"))
    kept = F.array_join(F.filter(F.split(F.coalesce("text", F.lit("")), "[ \t\n\u000B\f\r]+"), lambda w: w != ""), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(kept, "UTF-8"), 256).alias("kept_sha256"))
