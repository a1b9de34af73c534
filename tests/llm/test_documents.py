"""Document operators against brute-force versions on small invented texts, odd rows included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from feedlake.llm import bpe, langid, neardups, packing, pseudonyms, substrings

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "One"), (905, "é　漢 \U0001f642")]


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: a family of edited copies, exact copies, and a passage that many texts share."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdefg", k=3))
    base, passage = [word() for _ in range(80)], [word() for _ in range(30)]
    rows = []
    for i in range(60):
        words = list(base) if i % 3 == 0 else [word() for _ in range(60)]
        for _ in range(i % 5):
            words[pick.randrange(len(words))] = word()
        if i % 4 == 1:
            words[10:10] = passage
        rows.append((i, " ".join(words)))
    rows += [(100, rows[4][1]), (101, rows[4][1].upper()), (102, " ".join([word() for _ in range(30_000)]))]
    return rows + ODD


def test_near_duplicates_equal_brute_force(documents, corpus):
    sets = {}
    for i, text in corpus:
        words = WORDS.findall((text or "").lower() if (text or "").isascii() else text)
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0 and group[i] != group[j]:
                least, other = sorted((group[i], group[j]))
                group = {k: least if g == other else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardups.near_duplicates(documents(corpus)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_one_row_of_each_group_of_near_copies_stays(spark, documents):
    first, second, third = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = documents([(1, first), (1, first), (2, second), (3, first), (3, third), (4, second + " more"), (5, ""), (6, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, first), (2, second), (3, third), (5, ""), (6, "")]


def test_repeated_passages_equal_brute_force(documents, corpus):
    first, words = {}, {i: WORDS.findall(t or "") for i, t in corpus}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j : j + 13]), i)
    result = substrings.remove_repeated_passages(documents(corpus))
    assert result.columns == ["doc_id", "text", "component", "n_words", "n_removed"]
    for row in result.collect():
        own, keep = words[row.doc_id], [True] * len(words[row.doc_id])
        for j in range(len(own) - 12):
            if first[tuple(own[j : j + 13])] < row.doc_id:
                keep[j : j + 13] = [False] * 13
        assert (row.n_words, row.n_removed) == (len(own), len(own) - sum(keep))
        assert WORDS.findall(row.text or "") == [w for w, k in zip(own, keep) if k]


def test_tokens_equal_the_tokenizers_library(documents, corpus):
    from tokenizers import Tokenizer

    pick = random.Random(5)
    signs = "ab c  \n\t\x1c\x85\xa0é'sΣ12½́漢<|endoftext|>.,x THE"
    texts = ["".join(pick.choices(signs, k=pick.randrange(30))) for _ in range(500)] + ["a<|endoftext|> b", "x" * 5000] + [t or "" for _, t in corpus]
    for name, tokenizer in ((bpe.VOCABULARY, bpe.ByteBpe), (packing.VOCABULARY, packing.WordTokenizer)):
        content = bpe.read_vocabulary(name)
        library, own = Tokenizer.from_str(content), tokenizer(content)
        ids = [x.tolist() for x in own.encode(texts)]
        assert ids == [library.encode(t, add_special_tokens=False).ids for t in texts]
        if tokenizer is bpe.ByteBpe:
            assert [own.decode(np.array(i, int)) for i in ids] == texts
    coded = bpe.encode_texts(documents(corpus), bpe.read_vocabulary(bpe.VOCABULARY)).collect()
    assert {r.doc_id: r.decoded for r in coded} == {i: t or "" for i, t in corpus}


def test_packed_sequences_are_gapless(documents, corpus):
    rows = packing.pack(documents(corpus), bpe.read_vocabulary(packing.VOCABULARY), length=64, open_sequences=4).collect()
    assert {r.doc_id for r in rows} == {i for i, _ in corpus}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == 64 or r.piece == max(x.piece for x in rows if x.doc_id == r.doc_id)
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64


def test_languages_of_mixed_and_odd_texts(spark, documents):
    russian, english = "это русский текст", "this is an english text"
    german = "dies ist ein deutscher satz und noch einer"
    labelled = spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate([(russian, "ru"), (english, "en"), (german, "de"), ("x", None)] * 5)], "doc_id long, text string, lang string")
    mixed = f"{english} {english} {russian}"
    found = {r.doc_id: r for r in langid.identify(documents([(1, russian), (2, german), (3, mixed), (4, "12 !"), (5, None), (6, "")]), langid.learn(labelled)).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["ru", "de", "en", "und", "und", "und"]
    assert [s.lang for s in found[3].spans] == ["en", "ru"] and 0.5 < found[3].score < 1
    nothing = langid.identify(documents([(1, "text")]), langid.learn(labelled.where("false")))
    assert nothing.first().lang_pred == "und"


def test_rare_languages_are_learned_from_all_their_texts(spark):
    rows = [(i, "this is an english text", "en") for i in range(3000)] + [(5000 + i, "это русский текст", "ru") for i in range(3)]
    model = langid.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_texts=30)
    assert model.languages == ["en", "ru"] and model.uses[3].tolist() == [False, True] and model.uses[1].tolist() == [True, False]


def test_pseudonyms_keep_format_and_links(documents):
    """All personal data here are made up."""
    texts = [
        "call +1 (017) 555-7713 or 4111 1111 1111 1111", "again 4111 1111 1111 1111.", "on 2024-02-29, not 2023-02-29",
        "at 10.0.0.1 by a.b@mail.example.com", "Version 2.0, 1999 and 12345", None, "",
    ]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(documents(list(enumerate(texts)))).collect()}
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", rows[0].text)[0]
    digits = [int(c) for c in reversed(card) if c != " "]
    assert (sum(digits[::2]) + sum(d * 2 // 10 + d * 2 % 10 for d in digits[1::2])) % 10 == 0
    assert card != "4111 1111 1111 1111" and rows[1].text == f"again {card}."
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or .*", rows[0].text) and "555-7713" not in rows[0].text
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d, not 2023-02-29", rows[2].text) and "2024-02-29" not in rows[2].text
    assert re.fullmatch(r"at (\d+\.){3}\d+ by user\.[0-9a-f]+@example\.com", rows[3].text) and "10.0.0.1" not in rows[3].text
    assert [rows[i].text for i in (4, 5, 6)] == texts[4:] and rows[5].n_replaced == 0
    numbers = pseudonyms.pseudonymize(documents([(i, f"{i:013d}") for i in range(500)])).collect()
    assert len({r.text for r in numbers}) == 500


def test_pseudonyms_of_common_forms(documents):
    """All personal data here are made up."""
    forms = {
        "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}", "+33 1 23 45 67 89": r"\+33 \d( \d\d){4}", "+442079460958": r"\+44\d{10}", "1-800-555-0199": r"1-\d{3}-\d{3}-\d{4}",
        "555 123 4567": r"\d{3} \d{3} \d{4}", "+49 (0)30 1234567": r"\+49 \(\d\)\d\d \d{7}", "12/31/1985": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}", "3/7/1985": r"\d\d?/\d\d?/\d{4}",
        "3.7.1985": r"\d\d?\.\d\d?\.\d{4}", "DE89370400440532013000": r"DE\d{20}", "GB82 WEST 1234 5698 7654 32": r"GB\d\d WEST \d{4} \d{4} \d{4} \d\d",
        "2001:db8::8a2e:370:7334": "([0-9a-f]{4}:){7}[0-9a-f]{4}", "2001:0DB8:0:0:0:8a2e:0370:7334": "([0-9a-f]{4}:){7}[0-9a-f]{4}",
    }
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(documents([(i, f"see {v}, 10.0.0.1") for i, v in enumerate(forms)] + [(99, "+44 20 7946 0958 10.0.0.1")])).collect()}
    new = [rows[i].text[4:].rpartition(", ")[0] for i in range(len(forms))]
    for (value, form), found in zip(forms.items(), new):
        assert re.fullmatch(form, found) and found != value, (value, found)
    assert all(r.n_replaced == 2 for r in rows.values()) and rows[99].text.startswith(new[0] + " ") and new[-1] == new[-2]
    for account in (new[9], new[10].replace(" ", "")):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_empty_tables(documents):
    empty = documents([])
    assert neardups.near_duplicates(empty).count() == substrings.remove_repeated_passages(empty).count() == 0
    assert pseudonyms.pseudonymize(empty).count() == 0
