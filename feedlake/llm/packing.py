"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.bpe import PUNCTUATION, read_vocabulary
from feedlake.llm.merging import PairMerger
from feedlake.llm.recent import RecentWords, look_up_parts
from feedlake.llm.storage import read

VOCABULARY = "word_bpe_49k.json"
#: Tokens in a sequence.
LENGTH = 4096
#: Id that ends every document.
END_ID = 1
#: Sequences that a task keeps open for further documents.
OPEN_SEQUENCES = 256


class OpenSequences:
    """Online best-fit packing with a bounded number of open sequences.

    A bitset has bit f set while an open sequence has f free places, so the tightest one
    that fits is the lowest set bit from a piece's length on.  If none fits and no more
    may be opened, the fullest is closed.
    """

    def __init__(self, length: int, limit: int) -> None:
        self._length, self._limit = length, limit
        self._free = 0
        self._by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self._open = self._next = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes a piece of `size` tokens, and the piece's offset in it."""
        fits = self._free >> size
        if fits:
            free = (fits & -fits).bit_length() - 1 + size
            sequence = self._take(free)
        else:
            if self._open == self._limit:
                self._take((self._free & -self._free).bit_length() - 1)
            free, sequence = self._length, self._next
            self._next += 1
        left = free - size
        if left:
            self._by_free[left].append(sequence)
            self._free |= 1 << left
            self._open += 1
        return sequence, self._length - free

    def _take(self, free: int) -> int:
        held = self._by_free[free]
        sequence = held.pop()
        if not held:
            self._free ^= 1 << free
        self._open -= 1
        return sequence


def _lower(text: str) -> str:
    """A text in NFC and lower case; a final sigma has no form of its own."""
    text = text if text.isascii() else unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()


class WordTokenizer:
    """Token ids by a lower-case vocabulary that marks word ends and ignores white space.

    Equals the tokenizers library with a BPE model in NFC, lower case and byte letters.
    """

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._pieces = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if "pattern" in p))
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._merger = PairMerger(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self._by_piece = RecentWords(self._encode_pieces, limit=200_000)
        self._by_word = RecentWords(self._encode_words, limit=300_000)

    def _pieces_of(self, word: str, lowered: str) -> tuple[str, ...]:
        if lowered.isalpha():
            return (lowered,)
        if lowered[-1:] in PUNCTUATION and lowered[:-1].isalpha():
            return lowered[:-1], lowered[-1]
        if "<|" not in word:
            return tuple(self._pieces.findall(lowered))
        parts = self._special_pattern.split(word)
        return tuple(chain.from_iterable([p] if p in self._special else self._pieces.findall(_lower(p)) for p in parts))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return look_up_parts(self._by_piece, list(map(self._pieces_of, words, _lower("\n".join(words)).split("\n")))) if words else []

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        merged = self._merger.merge(pieces)
        return [self._special[p].to_bytes(4, "little") if p in self._special else i for p, i in zip(pieces, merged)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        words = [text.split() if not any(c in text for c in "\x1c\x1d\x1e\x1f") else regex.split(r"\p{White_Space}+", text) for text in texts]
        ends = np.cumsum([len(w) for w in words]).tolist()
        ids = self._by_word.look_up(list(chain.from_iterable(words)))
        return [np.frombuffer(b"".join(ids[a:b]), "<u4") for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(vocabulary)


_PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack the token ids of all documents, each followed by `end_id`, into sequences of at most `length` tokens.

    Reads `doc_id` and `text` (null: empty).  Only documents longer than a sequence are
    cut, into pieces of `length` tokens and a last shorter one.  Returns a row for each
    piece: doc_id, piece (from 0), start (the document's ids before it), length, ids
    (little-endian unsigned 32-bit), sequence_id and offset, the piece's place in its
    sequence.  Rows that repeat an id are packed as often as they occur; an empty table
    gives an empty one.

    Every task packs its own rows and leaves at most `open_sequences` sequences unfilled.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sequences = _loaded(held.value), OpenSequences(length, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = []
                part = batch.slice(at, 512)
                encoded = tokenizer.encode([text or "" for text in part.column("text").to_pylist()])
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    ids = np.append(ids, np.uint32(end_id))
                    for piece, start in enumerate(range(0, len(ids), length)):
                        held_ids = ids[start : start + length]
                        sequence, offset = sequences.place(len(held_ids))
                        rows.append((doc_id, piece, start, len(held_ids), held_ids.tobytes(), first + sequence, offset))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                names = ("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, _PIECES)


def packed_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The place of every document in the training sequences, with checksums of its ids."""
    packed = pack(read(spark, root, "documents"), read_vocabulary(VOCABULARY, folder))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
