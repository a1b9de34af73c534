"""Every stage of the corpus pipeline on odd tables: nulls, repeated rows, no rows, and columns named like the operators' own."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

import corpus_pipeline
from feedlake.llm import langid

SCHEMA = "doc_id long, text string, lang string, n_chars int, score double, share string, n_words string, n_removed int, row_hash string, spans string, bucket int"
ENGLISH = "this is a plain english text about nothing at all that goes on for quite a few words, number"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", 0, 0.5, "s", "w", 7, "h", "x", 3) for i, t in rows], SCHEMA)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_all_columns_of_odd_tables(spark, name, stage):
    own = "another document that shares no passage with the rest of them, written for the test alone"
    docs = _documents(spark, [(1, f"{ENGLISH} 1"), (2, own), (2, own), (3, None), (4, ""), (None, "a text without any id but with some words")])
    kept = stage(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = kept.collect()
    stays = {"languages": 4, "near duplicates": 5, "repeated passages": 6, "personal data": 6}
    assert len(rows) == stays[name]
    assert all(tuple(r)[4:] == (0.5, "s", "w", 7, "h", "x", 3) and r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert stage(spark, docs.limit(0), "").isEmpty()


def test_sequences_of_odd_tables(spark):
    docs = _documents(spark, [(1, "one"), (1, "one"), (2, None), (3, "")])
    assert sorted(r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()) == [1, 1, 2, 3]
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").isEmpty()


def test_spans_are_the_most_likely_ones():
    """Against all ways to label the words; the texts' scores are random."""
    rng = np.random.default_rng(4)
    counts = np.array([5, 1, 0, 3, 6])
    scores = rng.normal(0, 4, (counts.sum(), 3)).astype(np.float32)
    labels, start = langid._label_words(scores, counts, 3.0), 0
    for n in counts:
        part = scores[start : start + n]
        worth = lambda way: sum(part[i, k] for i, k in enumerate(way)) - 3.0 * sum(a != b for a, b in zip(way, way[1:]))
        assert worth(tuple(labels[start : start + n])) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=int(n)))), abs=1e-4)
        start += n


def test_hundreds_of_languages_and_billions_of_texts():
    scores = np.full((600, 300), -50, np.float32)
    scores[np.arange(600), np.arange(600) % 300] = 0
    assert langid._label_words(scores, np.array([300, 300]), 8.0).tolist() == [i % 300 for i in range(600)]
    assert langid._hash_limit(30_000_000_000, 20_000) / langid._HASHES == pytest.approx(20_000 / 30_000_000_000)
