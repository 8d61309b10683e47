"""Pack token sequences from documents that lie close together on a space-filling curve.

A text's words are hashed into a vector, which is projected to a few dimensions. The
Hilbert curve through them orders the documents, so neighbours on the curve share
words. Spark range-partitions and sorts by curve position; each partition then lays
its documents end to end and cuts them at the sequence length. Only the last sequence
of a partition is not full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from rillet.llm import words

SEQUENCE_TOKENS = 2048
#: The id that ends every document.
END_ID = 1
_BUCKETS, _DIMENSIONS, _BITS = 256, 4, 12
_PROJECTION = np.random.Generator(np.random.PCG64(11)).standard_normal((_BUCKETS, _DIMENSIONS))
#: Tokenized words that a task remembers.
_REMEMBERED = 400_000
#: Marks that often follow a word.
_MARKS = '.,;:!?)"$%&*#'


def hilbert_position(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points (n, dimensions), each coordinate of ``bits`` bits."""
    x = points.astype(np.int64).T.copy()
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for axis in x:
            high = (axis >> shift & 1).astype(bool)
            x[0][high] ^= low
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= swap
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> shift & 1, (1 << shift) - 1, 0)
    x ^= flip
    position = np.zeros(x.shape[1], np.int64)
    for shift in range(bits - 1, -1, -1):
        for axis in x:
            position = position << 1 | (axis >> shift & 1)
    return position


@F.arrow_udf(LongType())
def curve_position(texts: pa.Array) -> pa.Array:
    """Curve position of a text's hashed word vector."""
    found = [np.zeros(0, np.int64)]
    for block in words.blocks(pa.record_batch({"text": texts})):
        split = words.split(block.column(0), words.LETTERS)
        bucket = (split.hashes(fold=words.LOWER) >> np.uint64(56)).astype(np.int64)
        counts = np.bincount(split.text_of() * _BUCKETS + bucket, minlength=block.num_rows * _BUCKETS)
        vector = np.sqrt(counts.reshape(-1, _BUCKETS))
        vector = vector / np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1e-9) @ _PROJECTION
        squeezed = (np.tanh(vector) + 1) / 2 * ((1 << _BITS) - 1)
        found.append(hilbert_position(squeezed.astype(np.int64), _BITS))
    return pa.array(np.concatenate(found))


class _WordTokenizer:
    """Token ids of texts as bytes; words between blanks are tokenized once and remembered."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.parts_marks = self._parts_marks()

    def _parts_marks(self) -> bool:
        """Whether marks after letters are always tokenized apart from them."""
        splitter = self.tokenizer.pre_tokenizer
        added = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        return splitter is not None and not set(_MARKS) & set(added) and all(
            [piece for piece, _ in splitter.pre_tokenize_str(word + marks)] == [word, marks]
            for word in ("a", "word") for marks in (*_MARKS, _MARKS))

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of new words; those of a word with marks after it are the word's and the marks'."""
        marked = {}
        if self.parts_marks:
            for part in new:
                word = part.rstrip(_MARKS)
                if len(word) < len(part) and word.isascii() and word.isalpha():
                    marked[part] = word, part[len(word):]
        if marked:
            needed = {piece for pieces in marked.values() for piece in pieces}.difference(self.known)
            new = list(needed.union(part for part in new if part not in marked))
        self._tokenize(new)
        for part, (word, marks) in marked.items():
            self.known[part] = self.known[word] + self.known[marks]

    def _tokenize(self, new: list[str]) -> None:
        """Tokenize new words.

        Words of letters alone are tokenized as one text, which takes half the time. Each has at least one
        id that ends a word, so if there are as many such ids as words, they show where each word ends.
        """
        plain = [part for part in new if part.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) == len(plain):
            encoded, start = ids.tobytes(), 0
            for part, end in zip(plain, ends.tolist()):
                self.known[part], start = encoded[start:end], end
            new = [part for part in new if not part.isalpha()]
        for part, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[part] = np.array(encoded.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            parts = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            new = list(set(parts).difference(self.known))
            if len(self.known) > _REMEMBERED:
                self.known, new = {"": b""}, list(set(parts) - {""})
            self._learn(new)
            yield b"".join(map(self.known.__getitem__, parts))


@lru_cache(1)
def _word_tokenizer(definition: str) -> _WordTokenizer:
    """The tokenizer of this Python worker; the tasks it runs one after the other share the words it remembers."""
    return _WordTokenizer(definition)


def packed(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    ``documents`` has doc_id and text; ``tokenizer`` is the path of a tokenizer
    definition that drops white space, read where the job is started. Returns doc_id,
    start (the document's ids before the piece), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset in the sequence. Every document ends
    with id 1, so a null or empty text is one piece of one id. Repeated rows are
    packed as often as they occur.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    id_type = documents.schema["doc_id"].dataType.simpleString()
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_tokenizer(definition.value)
        sequence, used = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for block in words.blocks(batch):
                rows, ids = [], []
                for row, encoded in enumerate(encoder.encode(block.column("text").to_pylist())):
                    encoded += end
                    total, start = len(encoded) // 4, 0
                    while start < total:
                        size = min(total - start, length - used)
                        rows.append((row, start, size, total, sequence, used))
                        ids.append(encoded[4 * start:4 * (start + size)])
                        start, used = start + size, used + size
                        if used == length:
                            sequence, used = sequence + 1, 0
                row, start, size, total, number, offset = map(pa.array, np.array(rows, np.int64).T)
                yield pa.record_batch([block.column("doc_id").take(row), start, size, pa.array(ids, pa.binary()), total, number, offset],
                                      ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = texts.withColumn("position", curve_position("text")).withColumn("tie", F.xxhash64("doc_id"))
    ordered = placed.repartitionByRange("position", "tie").sortWithinPartitions("position", "tie", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
