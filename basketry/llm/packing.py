"""Pack tokenised documents into sequences of power-of-two length.

A document's token count is written in binary: as many pieces of the full context
length as fit, then one piece for each remaining power of two. Every piece is a
sequence of its own, so no sequence mixes documents and none needs padding; a trainer
fills a batch from the sequences of one length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrow_text import LOWER, span_hashes, text_bytes, text_slices, word_bounds

#: Words whose ids one task remembers before it starts anew.
REMEMBERED_WORDS = 300_000
IS_STOP = np.isin(np.arange(256), list(b".,;:!?"))


class WordTokenizer:
    """Token ids of many texts, for lower-casing tokenizers that split letters from punctuation.

    Such a tokenizer treats the parts of a text between white space, and a word and the
    full stop or comma after it, one by one. Each distinct part is tokenised once and its
    ids are reused.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.flat = np.zeros(1 << 16, np.uint32)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> np.ndarray:
        """Tokenise new parts; returns their positions among the known ones."""
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        ends = np.cumsum([len(x) for x in ids]) + self.ends[-1]
        while ends[-1] > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.ends[-1] : ends[-1]] = [i for x in ids for i in x]
        places = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(parts))
        self.ends = np.concatenate([self.ends, ends])
        self.known.update(zip(hashes.tolist(), places.tolist(), strict=True))
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids before each text (one more: all)."""
        data, bounds = text_bytes(texts)
        data = LOWER[data]
        starts, ends, _ = word_bounds(data, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        letter, stop = (data >= 97) & (data <= 122), IS_STOP[data]
        cuts = np.setdiff1d(np.flatnonzero(letter[:-1] & stop[1:]) + 1, bounds, assume_unique=True)
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        hashes, first, where = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        places = np.array([self.known.get(h, -1) for h in hashes.tolist()], np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            places[new] = self._learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        places = places[where]
        counts = self.ends[places + 1] - self.ends[places]
        before = np.concatenate([[0], np.cumsum(counts)])
        picked = np.repeat(self.ends[places] - before[:-1], counts) + np.arange(before[-1])
        return self.flat[picked], before[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker process's tokenizer, kept for its next task."""
    return WordTokenizer(path)


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each length into pieces of `longest`, then of falling powers of two.

    Returns, for each piece, which length it is from, its start there, and its own length.
    """
    sizes = 1 << np.arange(longest.bit_length() - 1, -1, -1)
    counts = (lengths[:, None] % (2 * sizes)[None]) // sizes[None]
    counts[:, 0] = lengths // longest
    pieces = np.tile(sizes, len(lengths)).repeat(counts.ravel())
    owner = np.arange(len(lengths)).repeat(counts.sum(1))
    ends = np.cumsum(pieces)
    before = np.concatenate([[0], np.cumsum(lengths)])[owner]
    return owner, ends - pieces - before, pieces


def pack(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each sequence of a document's tokens: doc_id, start, length, tokens, doc_tokens, sequence_id.

    docs needs doc_id and text; other columns are ignored. `tokens` holds the ids as
    little-endian unsigned 32-bit numbers, `start` counts the document's ids before them.
    `end_id` follows every document, so a null or empty text gives one sequence of one
    token. Rows with one doc_id are packed one by one. `longest` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for part in text_slices(batches):
            ids, before = words.encode(part.column("text"))
            ids = np.insert(ids, before[1:], end_id).astype("<u4")
            lengths = np.diff(before) + 1
            owner, start, length = binary_pieces(lengths, longest)
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(length), tokens.cast(pa.binary()), pa.array(lengths[owner])],
                ["doc_id", "start", "length", "tokens", "doc_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        sequences, f"doc_id {id_type}, start long, length long, tokens binary, doc_tokens long"
    )
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write sequences as one Parquet folder for each length; `path` must be new."""
    sequences.write.partitionBy("length").parquet(path)
