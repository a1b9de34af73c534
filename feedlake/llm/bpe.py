"""Byte-pair encoding with a stored byte-level vocabulary, and its inverse."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.merging import PairMerger, byte_letters
from feedlake.llm.recent import RecentWords, look_up_parts
from feedlake.llm.storage import read

VOCABULARY = "byte_bpe_50k.json"

#: Splits a text into the pieces that are encoded one by one: English endings, letters,
#: numbers and other signs with a space before them, and white space.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+"
)

#: Signs that are a piece of their own behind letters.
PUNCTUATION = frozenset(",.;:!?")


class ByteBpe:
    """Encodes texts to token ids and decodes ids to text, by a vocabulary in the tokenizers library's JSON form."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        values = {c: b for b, c in enumerate(byte_letters())}
        self._bytes = {i: bytes(values[c] for c in token) for token, i in ids.items()}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._bytes.update((i, t.encode()) for t, i in self._special.items())
        self._digits = {i: b"%d" % i for i in self._bytes}
        by_length = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")") if by_length else None
        self._pieces = regex.compile(PIECES)
        self._merger = PairMerger(ids, spec["model"]["merges"])
        self._by_piece = RecentWords(self._encode_pieces, limit=200_000)
        self._by_word = RecentWords(self._encode_words, limit=300_000)

    def _split(self, word: str) -> tuple[str, ...]:
        letters = word[1:] if word[:1] == " " else word
        if letters.isalpha():
            return (word,)
        if letters[-1:] in PUNCTUATION and letters[:-1].isalpha():
            return word[:-1], word[-1]
        return (word,) if word in self._special else tuple(self._pieces.findall(word))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return look_up_parts(self._by_piece, list(map(self._split, words)))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        merged = self._merger.merge(pieces)
        return [self._special[p].to_bytes(4, "little") if p in self._special else i for p, i in zip(pieces, merged)]

    def _words(self, text: str) -> list[str]:
        """Cut a text at places where a new piece always opens.

        A space before a sign that is not white space is such a place.
        """
        words = text.split(" ")
        if "" in words[1:] or any(w[0].isspace() for w in words[1:]):
            return self._pieces.findall(text)
        return [words[0], *[" " + w for w in words[1:]]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        words: list[str] = []
        ends = []
        for text in texts:
            special = self._special_pattern and any(t in text for t in self._special)
            for part in self._special_pattern.split(text) if special else (text,):
                words += [part] if part in self._special else self._words(part)
            ends.append(len(words))
        ids = self._by_word.look_up(words)
        return [np.frombuffer(b"".join(ids[a:b]), "<u4") for a, b in zip([0, *ends], ends)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode(errors="replace")

    def digest(self, ids: np.ndarray) -> str:
        """SHA-256 of the decimal ids joined by commas."""
        return hashlib.sha256(b",".join(map(self._digits.__getitem__, ids.tolist()))).hexdigest()


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> ByteBpe:
    return ByteBpe(vocabulary)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add `ids`, the token ids of `text` (null: empty), and `decoded`, the text that these ids stand for.

    Returns (doc_id, ids array<int>, ids_sha256, decoded), one row per input row.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(held.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = bpe.encode([text or "" for text in part.column("text").to_pylist()])
                columns = [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.digest, ids)), pa.array(map(bpe.decode, ids))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "ids_sha256", "decoded"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, ids array<int>, ids_sha256 string, decoded string")


def encoded_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document, and give digests of both results."""
    coded = encode_texts(read(spark, root, "documents"), read_vocabulary(VOCABULARY, folder))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
