"""Language identification of whole texts, also of texts that mix languages.

Letter trigrams score every word against each learned language.  The script of a word
rules out languages that do not use it, and a Viterbi search over a text's words, with
a penalty for every change of language, labels its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from feedlake.llm.storage import read

#: Label of texts without letters.
UNDETERMINED = "und"
#: Labelled texts to learn each language from, about; they are picked by a hash of their ids.
SAMPLE_TEXTS = 20_000
#: Cost of a change of language between two words, in natural log units.
SWITCH_PENALTY = 8.0
#: A language uses a script that has at least this share of its letters.
SCRIPT_SHARE = 0.001

_BUCKETS = 1 << 16
_HASHES = 1 << 62
_CHUNK_CHARS = 2_000_000

#: First code point of each range of scripts, and the script: 1 Latin, 2 Greek, 3 Cyrillic, 4 Armenian,
#: 5 Hebrew, 6 Arabic, 7 Indic, 8 Thai and Lao, 9 Georgian, 10 Hangul, 11 Kana, 12 Han, 13 others.
SCRIPT_RANGES = [
    (0x0000, 1), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0780, 13), (0x0900, 7),
    (0x0E00, 8), (0x0F00, 13), (0x10A0, 9), (0x1100, 10), (0x1200, 13), (0x1C80, 3), (0x1C90, 9), (0x1CC0, 13),
    (0x1D00, 1), (0x1F00, 2), (0x2000, 1), (0x2C80, 13), (0x2DE0, 3), (0x2E00, 13), (0x3040, 11), (0x3100, 12),
    (0x3130, 10), (0x3190, 12), (0x31F0, 11), (0x3200, 13), (0x3400, 12), (0xA000, 13), (0xA640, 3), (0xA6A0, 13),
    (0xA720, 1), (0xA800, 13), (0xAC00, 10), (0xD800, 13), (0xF900, 12), (0xFB00, 1), (0xFB13, 4), (0xFB1D, 5),
    (0xFB50, 6), (0xFE00, 13), (0xFE70, 6), (0xFF00, 1), (0xFF66, 11), (0xFFA0, 10), (0xFFE0, 13), (0x20000, 12),
    (0x32000, 13),
]
_SCRIPTS = 14


class Model(NamedTuple):
    """Log probabilities by trigram bucket and language, and by script and language whether the language uses it."""

    languages: list[str]
    trigrams: np.ndarray
    uses: np.ndarray


@lru_cache(maxsize=1)
def _script_of() -> np.ndarray:
    """The script of every letter by code point; 0 for signs that are no letters."""
    starts, scripts = zip(*SCRIPT_RANGES)
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.array(scripts)[np.searchsorted(starts, points, "right") - 1], 0).astype(np.uint8)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of texts with about _CHUNK_CHARS characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _CHUNK_CHARS or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def _letters(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """For all letters of the texts: trigram bucket, script, and whether it opens a word; and each letter's text."""
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "replace"), np.uint32)
    scripts = _script_of()[points]
    at = np.flatnonzero(scripts)
    known = np.where(scripts > 0, points, 0).astype(np.uint64)
    trigram = (known[at - 1] << np.uint64(42) | known[at] << np.uint64(21) | known[at + 1]) * np.uint64(0x9E3779B97F4A7C15)
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return (trigram >> np.uint64(48)).astype(np.int64), scripts[at], scripts[at - 1] == 0, np.searchsorted(ends, at - 1, "right")


def _count(languages: list[str]):
    """Trigram and script counts of labelled texts by language, added up for each batch."""
    place = {language: i for i, language in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = _BUCKETS + _SCRIPTS
        total = np.zeros((len(languages), width), np.int64)
        for batch in batches:
            texts, labels = batch.column("text").to_pylist(), np.array([place[x] for x in batch.column("lang").to_pylist()], np.int64)
            for lo, hi in _chunks(texts):
                trigram, script, _, text = _letters(texts[lo:hi])
                own = labels[lo:hi][text] * width
                total += np.bincount(own + trigram, minlength=total.size).reshape(total.shape)
                total += np.bincount(own + _BUCKETS + script, minlength=total.size).reshape(total.shape)
        slices = np.arange(0, width, 4096)
        for language, counts in zip(languages, total):
            if counts.any():
                parts = [counts[s : s + 4096].tobytes() for s in slices]
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(slices)), pa.array(slices, pa.int32()), pa.array(parts, pa.binary())], ["lang", "slice", "counts"])

    return run


def _add(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x, np.int64) for x in group["counts"].to_pylist())
    return pa.table({"lang": group["lang"][:1], "slice": group["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _hash_limit(texts: int, sample_texts: int) -> int:
    """Below which hash a text belongs to the sample, so that about `sample_texts` of `texts` do."""
    return _HASHES * sample_texts // texts


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learn from `text` and non-null `lang` of about `sample_texts` rows for each language, spread evenly by a hash of `doc_id`.

    Languages with fewer rows are learned from all of them, however large the table is.
    The model has a fixed size for each language; only it reaches Spark's driver.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in sizes)
    limits = [F.lit(x) for r in sizes if r["count"] > sample_texts for x in (r["lang"], _hash_limit(r["count"], sample_texts))]
    if limits:
        limit = F.coalesce(F.create_map(*limits)[F.col("lang")], F.lit(_HASHES))
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(_HASHES)) < limit)
    sample = labelled.select("text", "lang")
    schema = "lang string, slice int, counts binary"
    counts = np.zeros((len(languages), _BUCKETS + _SCRIPTS))
    for row in sample.mapInArrow(_count(languages), schema).groupBy("lang", "slice").applyInArrow(_add, schema).collect():
        part = np.frombuffer(row["counts"], np.int64)
        counts[languages.index(row["lang"]), row["slice"] : row["slice"] + len(part)] = part
    trigrams = counts[:, :_BUCKETS] + 0.1
    scripts = counts[:, _BUCKETS:]
    uses = scripts >= np.maximum(1, SCRIPT_SHARE * scripts.sum(1, keepdims=True))
    return Model(languages, np.log(trigrams / trigrams.sum(1, keepdims=True)).T.astype(np.float32), uses.T)


def _word_scores(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of every word by language, its letters, and its text."""
    trigram, script, opens, text = _letters(texts)
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.empty((0, len(model.languages)), np.float32), starts, starts
    scores = np.add.reduceat(model.trigrams[trigram], starts, axis=0)
    candidates = model.uses[script[starts]]
    scores -= np.where(candidates | ~candidates.any(1, keepdims=True), 0, 1000).astype(np.float32)
    return scores, np.diff(starts, append=len(trigram)), text[starts]


def _label_words(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of every word, for texts of `counts` words each, one after another.

    Viterbi's algorithm takes a step for all texts at once; longer texts come first, so
    that those still running are always the first ones.
    """
    order = np.argsort(-counts, kind="stable")
    first, counts = (np.cumsum(counts) - counts)[order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    running = np.searchsorted(-counts, -np.arange(longest), "left")
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.min_scalar_type(scores.shape[1]))
    came = np.empty(scores.shape, own.dtype)
    for step, n in enumerate(running.tolist()):
        at, before = first[:n] + step, best[:n]
        top = before.argmax(1)
        change = before[np.arange(n), top][:, None] - penalty
        stay = before >= change
        came[at] = np.where(stay, own, top[:, None])
        best[:n] = np.where(stay, before, change) + scores[at]
    labels = np.empty(len(scores), np.int64)
    state = best.argmax(1)
    for step in range(longest - 1, -1, -1):
        n = running[step]
        at = first[:n] + step
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return labels


SPANS = ArrayType(StructType().add("first_word", "integer").add("words", "integer").add("lang", "string"))


def identify(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",), penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Predict the language of every whole `text`.

    Returns one row per input row: the columns named in `keep`, lang_pred (the language with most letters, ties
    to the alphabetically first; `und` without letters, for a null text, or if no language
    was learned), score (that language's share of the letters, 0 for `und`) and spans, the
    runs of words in one language.  Words are runs of letters.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(model))
    kinds = (pa.string(), pa.float64(), pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())])))

    def labelled(kept: pa.RecordBatch, *new: list) -> pa.RecordBatch:
        columns = [*kept.columns, *map(pa.array, new, kinds)]
        return pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "lang_pred", "score", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*held.value)
        for batch in batches:
            texts, kept = batch.column("text").to_pylist(), batch.select(list(keep))
            for lo, hi in _chunks(texts) if model.languages else ():
                scores, letters, text = _word_scores(model, texts[lo:hi])
                counts = np.bincount(text, minlength=hi - lo)
                labels = _label_words(scores, counts, penalty)
                by_language = np.bincount(text * len(model.languages) + labels, letters, (hi - lo) * len(model.languages)).reshape(hi - lo, -1)
                total, top = by_language.sum(1), by_language.argmax(1)
                opens = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(labels) != 0)])) if len(text) else text
                start = (np.cumsum(counts) - counts)[text[opens]]
                spans: list[list] = [[] for _ in range(hi - lo)]
                for owner, word, n, label in zip(text[opens].tolist(), (opens - start).tolist(), np.diff(opens, append=len(text)).tolist(), labels[opens].tolist()):
                    spans[owner].append({"first_word": word, "words": n, "lang": model.languages[label]})
                names = [model.languages[t] if n else UNDETERMINED for t, n in zip(top.tolist(), total.tolist())]
                share = by_language.max(1) / np.maximum(total, 1)
                yield labelled(kept.slice(lo, hi - lo), names, share, spans)
            if not model.languages:
                yield labelled(kept, [UNDETERMINED] * len(kept), [0.0] * len(kept), [[]] * len(kept))

    docs = docs.withColumn("text", F.col("text").cast("string")).select(*dict.fromkeys((*keep, "text")))
    result = StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, result.add("spans", SPANS))


def held_out() -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, root, "documents")
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
