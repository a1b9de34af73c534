"""Ranking, sharding and conversation trees against plain Python (all texts are made up for the tests)."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlake.llm import ranking, sharding, turntrie
from feedlake.llm.storage import read

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(docs, items, best):
    docs = [(i, _terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, counts in docs:
            m = 75 + 25 * sum(counts.values()) * n_docs // n_terms
            score = sum(
                n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t, n in _terms(text).items() if t in counts
            )
            scores += [(-score, doc_id)] * (score > 0)
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BUCKET", 16)
    rng = random.Random(3)
    words = [w + e for w in ("Ab", "cé", "DE", "7x", "über", "ẞ", "日本", "k") for e in ("", "a", "b1", "É")]
    text = lambda n: " ,-_".join(rng.choices(words, range(1, len(words) + 1), k=n))
    docs = [(i, text(rng.choice((1, 3, 20, 200)))) for i in range(400)]
    docs += [(i + 1000, t) for i, t in docs[:40]] + [(900, None), (901, ""), (902, " ..- "), (903, "AB ab Ab " * 5000)]
    items = [(i, text(rng.randrange(1, 30))) for i in range(12)] + [(50, None), (51, "?"), (52, "unheard of"), (53, "ab AB aB")]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, item_id int, rank string").repartition(3)
    asked = spark.createDataFrame([(*i, 0) for i in items + items[:3]], "item_id long, text string, doc_id int")
    expected = _ranked(docs, items, 20)
    assert sorted(map(tuple, ranking.best_documents(frame, asked).collect())) == expected
    monkeypatch.setattr(ranking, "BLOCK_CHARACTERS", 200)
    assert sorted(map(tuple, ranking.best_documents(frame, asked).collect())) == expected


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.best_documents(docs, items).isEmpty()
    assert ranking.best_documents(docs, items.limit(0)).isEmpty()


def test_short_vectors_are_not_scored(monkeypatch):
    """Once the best are found, a bucket of shorter vectors ends the search."""
    searched = []
    monkeypatch.setattr(ranking, "BUCKET", 4)
    monkeypatch.setattr(ranking.Search, "_search_bucket", lambda self, active, ids, *rest, f=ranking.Search._search_bucket: (searched.append(len(ids)), f(self, active, ids, *rest)))
    search = ranking.Search([(np.array([0]), np.array([5]))], 1, 2)
    search.add(np.arange(12), np.zeros(12, np.int64), np.arange(12) + 1, np.ones(12, np.int64))
    assert searched == [4] and search.found[0][1].tolist() == [11, 10]


def _documents(spark, n):
    texts = ["", None, "é" * 10, "word " * 3000]
    rows = [(i, texts[i % 97] if i % 97 < 4 else "x" * (i * 7919 % 500), "a", i) for i in range(n)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, shard string, size int")


def test_shards_are_balanced_and_complete(spark):
    rows, docs = _documents(spark, 5000)
    placed = sharding.assign_shards(docs, 7).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in placed) == [
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows
    ]
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter()
    for r in placed:
        sizes[r.shard] += r.size
    mean = sum(sizes.values()) / 7
    assert all(abs(size - mean) <= 2 * max(r.size for r in placed) for size in sizes.values())


def test_few_documents_move_when_a_shard_is_added(spark):
    _, docs = _documents(spark, 5000)
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(docs, n, slack=0.1).collect()} for n in (7, 8))
    moved = [i for i in before if before[i] != after[i]]
    assert len(moved) / len(before) < 1.6 / 8
    assert sum(after[i] == 7 for i in moved) / len(moved) > 0.7


def test_shards_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a")] * 50 + [(None, None)] * 3, "doc_id long, text string")
    placed = sharding.assign_shards(docs, 3).collect()
    assert len(placed) == 53 and len({(r.shard, r.slot) for r in placed}) == 53
    assert sharding.assign_shards(docs.limit(0), 3).isEmpty()


def test_shards_use_no_python(spark, sf001):
    plan = sharding.assign_shards(read(spark, sf001, "documents"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def _tree(rows):
    """Every node of the prefix tree of rebuilt conversations, by counting openings."""
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {c: own.get(c - c % 20, [])[: (h := zlib.crc32(str(c).encode()) % 4)] + turns[h:] for c, turns in own.items()}
    members, children = defaultdict(list), Counter()
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:d])].append(c)
    leaves, saved, out = Counter(), Counter(), []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        ends = ",".join(str(c) for c in members[node] if len(rebuilt[c]) == len(node))
        parent = members[node[:-1]][0] if node else -1
        out.append((members[node][0], len(node), parent, len(members[node]), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(out)


@pytest.mark.parametrize("shared", [0.0, 0.4])
def test_conversation_tree_equals_counted_openings(spark, shared):
    rng = random.Random(5)
    turn = lambda: (rng.choice(("user", "assistant", None)), rng.choice(("", None, "a b", "a  b\tc", "hello", "é")))
    common = [(t, *turn()) for t in range(5)]
    rows = []
    for c in range(-3 if shared else 0, 300):
        turns = common if rng.random() < shared else [(t, *turn()) for t in range(rng.randrange(1, 7))]
        rows += [(abs(c), t, role, text) for t, role, text in turns]
    rows += [(400, None, "user", "first"), (400, 0, "user", "then"), *[(500, t, "user", f"turn {t % 3}") for t in range(2000)]]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    built = turntrie.prefix_tree(turntrie.share_openings(turntrie.turn_sequences(frame)))
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in built.collect()) == _tree(rows)


def test_conversation_tree_of_odd_tables(spark):
    frame = spark.createDataFrame([(None, 1, "user", "x"), (1, 0, None, None)], "conv_id long, turn long, role string, text string")
    sequences = turntrie.turn_sequences(frame)
    assert [tuple(r)[:7] for r in turntrie.prefix_tree(sequences).orderBy("depth").collect()] == [(1, 0, None, 1, 1, 1, 0), (1, 1, 1, 1, 0, 1, 0)]
    assert turntrie.prefix_tree(sequences.limit(0)).isEmpty()
