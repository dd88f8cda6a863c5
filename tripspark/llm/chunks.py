"""Byte-pair encoding that reuses chunks of text which many documents share.

Texts are cut where a rolling hash of the last few characters says so, so a
passage is cut alike wherever it stands. Chunks are counted over all documents;
the most frequent ones are encoded once and sent to every task, and all other
chunks are encoded where they stand.

A cut may fall inside a word, which the vocabulary then splits differently. So
each join is repaired: the word is encoded anew from the text on both sides,
reaching on through further chunks until white space ends it. From there on the
chunk's own tokens agree with those of the whole text, since no token of the
vocabulary spans white space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripspark.llm.common import integer_lists, least_count, list_column, map_arrow, read_documents
from tripspark.llm.pieces import vocabulary_path
from tripspark.session import ensure_checkpoint_dir

VOCABULARY = "word_bpe_49k.json"

#: Shortest and longest chunk in characters; a hash ends about one in ``CHUNK`` places.
SHORTEST, CHUNK, LONGEST = 64, 256, 1024

#: Most chunks that are encoded beforehand. They hold at most ``LONGEST`` characters each.
SHARED_CHUNKS = 20_000

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def chunks(text: str) -> Iterator[str]:
    """Consecutive chunks of ``text``; each cut depends on the 16 characters before it."""
    rolled = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    for width in (1, 2, 4, 8):
        wider = rolled.copy()
        wider[width:] += rolled[:-width] * np.uint32(pow(31, width, 1 << 32))
        rolled = wider
    start = 0
    for end in [*(np.flatnonzero((rolled >> np.uint32(12)) % np.uint32(CHUNK) == 0) + 1).tolist(), len(text)]:
        while end - start > LONGEST:
            yield text[start : start + LONGEST]
            start += LONGEST
        if end - start >= SHORTEST or end == len(text) > start:
            yield text[start:end]
            start = end


class Chunk(NamedTuple):
    """An encoded chunk: the ids of its whole words, and the text of the words its ends may cut."""

    head: str
    ids: bytes
    tail: str | None  # None for a chunk without white space, which is all head


class Words(dict):
    """Token ids of words as packed 32-bit integers, found on first use."""

    REMEMBERED, LONGEST = 500_000, 48

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int32).tobytes()
        if len(word) <= self.LONGEST:
            if len(self) >= self.REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def chunk(self, text: str) -> Chunk:
        found = WORD.findall(text)
        if found and len(found[0]) == len(text):
            return Chunk(text, b"", None)
        head = found.pop(0) if found and text.startswith(found[0]) else ""
        tail = found.pop() if found and text.endswith(found[-1]) else ""
        return Chunk(head, b"".join(map(self.__getitem__, found)), tail)

    def encode(self, text: str, shared: dict[str, Chunk]) -> np.ndarray:
        """Ids of ``text``, put together from those of its chunks."""
        ids: list[bytes] = []
        cut: list[str] = []
        for piece in chunks(text):
            head, inner, tail = shared.get(piece) or self.chunk(piece)
            cut.append(head)
            if tail is not None:
                ids += [self["".join(cut)], inner]
                cut = [tail]
        ids.append(self["".join(cut)])
        return np.frombuffer(b"".join(ids), np.int32)


@lru_cache(maxsize=2)
def words(path: str) -> Words:
    return Words(path)


def shared_chunks(texts: DataFrame, vocabulary: str | None, most: int = SHARED_CHUNKS) -> dict[str, Chunk]:
    """The encoded chunks that stand most often in the ``text`` column, at most ``most`` and each at least twice."""

    def hashes(batch: pa.RecordBatch) -> dict:
        found = [xxhash.xxh3_64_intdigest(c) for t in batch.column("text").to_pylist() for c in chunks(t or "")]
        return {"chunk": pa.array(np.array(found, np.uint64).view(np.int64))}

    counts = map_arrow(texts, hashes, "chunk long").groupBy("chunk").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where("n > 1").checkpoint()
    least = least_count(counts, "n", most)
    wanted = {r["chunk"] % (1 << 64) for r in counts.where(F.col("n") >= least).select("chunk").collect()}
    if not wanted:
        return {}

    def wanted_texts(batch: pa.RecordBatch) -> dict:
        found = {c for t in batch.column("text").to_pylist() for c in chunks(t or "")}
        return {"text": pa.array([c for c in found if xxhash.xxh3_64_intdigest(c) in wanted], pa.string())}

    def encoded(batch: pa.RecordBatch) -> dict:
        model = words(vocabulary_path(vocabulary, VOCABULARY))
        texts = batch.column("text").to_pylist()
        head, ids, tail = zip(*map(model.chunk, texts), strict=True)
        return {"text": texts, "head": head, "ids": pa.array(ids, pa.binary()), "tail": pa.array(tail, pa.string())}

    distinct = map_arrow(texts, wanted_texts, "text string").distinct()
    rows = map_arrow(distinct, encoded, "text string, head string, ids binary, tail string").collect()
    return {r["text"]: Chunk(r["head"], bytes(r["ids"]), r["tail"]) for r in rows}


def encode(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, n_tokens) per row, exactly as the tokenizers library encodes the whole text.

    No special tokens are added; those written in a text keep their own ids. A
    null, empty or blank text has no tokens, and repeated rows each have theirs.
    ``vocabulary`` is a tokenizer file that every executor can open.
    """
    source = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(shared_chunks(source.select("text"), vocabulary))

    def rows(batch: pa.RecordBatch) -> dict:
        model = words(vocabulary_path(vocabulary, VOCABULARY))
        ids = [model.encode(t or "", shared.value) for t in batch.column("text").to_pylist()]
        return {
            "doc_id": batch.column("doc_id"),
            "ids": list_column(ids),
            "n_tokens": pa.array(list(map(len, ids)), pa.int64()),
        }

    return map_arrow(source, rows, "doc_id long, ids array<int>, n_tokens long")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the column ``text``: its tokens with a space between them, as the file names no decoder.

    Special tokens are kept; a null list gives a null text.
    """
    names = [c for c in encoded.columns if c != "text"]

    def rows(batch: pa.RecordBatch) -> dict:
        token = words(vocabulary_path(vocabulary, VOCABULARY)).tokens.__getitem__
        texts = [None if ids is None else " ".join(map(token, ids)) for ids in integer_lists(batch.column("ids"))]
        return {**{c: batch.column(c) for c in names}, "text": pa.array(texts, pa.string())}

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*names).schema)
    return map_arrow(encoded.select(*names), rows, f"{fields}, text string")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode(encode(read_documents(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
