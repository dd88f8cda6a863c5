"""SentencePiece encoding and decoding with an Aho-Corasick automaton and Viterbi.

The vocabulary's pieces form one automaton. A single scan of the text visits, at
each position, every piece that ends there (the automaton's output links) and
relaxes the best score of that position. Characters that no piece covers fall
back to the vocabulary's byte pieces, so decoding gives back every text exactly.

Vocabulary files ordered by merge rank carry no probabilities. The rank is then
turned into one by Zipf's law (probability proportional to 1 / rank).
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tripspark.llm.common import integer_lists, map_arrow, read_documents

VOCABULARY = "piece_bpe_32k.model"

#: What a byte piece costs below the rarest piece, in natural log units.
BYTE_PENALTY = 10.0


class Pieces(dict):
    """Piece ids of text units as packed 32-bit integers, found on first use.

    No piece holds a space after another character or a line feed, so the best
    path of a text is the best paths of its units side by side.
    """

    UNITS = re.compile(r"\n| *[^ \n]+| +")
    REMEMBERED, LONGEST = 400_000, 48

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.text: list[bytes] = []
        self.byte_ids = [0] * 256
        self.automaton = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.text.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.text.append(b"")
            else:
                piece = piece.replace("▁", " ")
                if " " in piece.lstrip(" ") or "\n" in piece:
                    raise ValueError(f"piece {i} crosses a word boundary")
                self.text.append(piece.encode())
                self.automaton.add_word(piece, (len(piece), i, -math.log(i + 1)))
        self.byte_score = -math.log(len(self.text)) - BYTE_PENALTY
        self.automaton.make_automaton()

    def best_path(self, unit: str) -> list[int]:
        """Ids of the highest-scoring segmentation; ties go to the longer last piece."""
        n = len(unit)
        best = [0.0] + [-math.inf] * n
        back: list[tuple[int, int]] = [(0, -1)] * (n + 1)
        found = self.automaton.iter(unit)
        end, match = next(found, (n, None))
        for at in range(n):
            to = at + 1
            while end == at:
                length, piece, score = match
                if best[to - length] + score > best[to]:
                    best[to], back[to] = best[to - length] + score, (to - length, piece)
                end, match = next(found, (n, None))
            fallback = best[at] + self.byte_score * len(unit[at].encode())
            if fallback > best[to]:
                best[to], back[to] = fallback, (at, -1)
        ids: list[int] = []
        while n:
            start, piece = back[n]
            ids.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(unit[start:n].encode())])
            n = start
        return ids[::-1]

    def __missing__(self, unit: str) -> bytes:
        packed = np.array(self.best_path(unit), dtype=np.int32).tobytes()
        if len(unit) <= self.LONGEST:
            if len(self) >= self.REMEMBERED:
                self.clear()
            self[unit] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of ``text`` after the leading space that marks a word start."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.UNITS.findall(" " + text))) if text else b"", np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode()[1:]


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def vocabulary_path(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, n_pieces) per row; a null or empty text has no pieces, and repeated rows each have theirs.

    ``vocabulary`` is a SentencePiece model file that every executor can open.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        model = pieces(vocabulary_path(vocabulary, VOCABULARY))
        ids = [model.encode(t or "") for t in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate([np.empty(0, np.int32), *ids])
        return {
            "doc_id": batch.column("doc_id"),
            "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
            "n_pieces": pa.array(np.diff(ends).astype(np.int64)),
        }

    source = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return map_arrow(source, rows, "doc_id long, ids array<int>, n_pieces long")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the column ``text`` its ``ids`` stand for; a null list gives a null text."""
    names = [c for c in encoded.columns if c != "text"]

    def rows(batch: pa.RecordBatch) -> dict:
        model = pieces(vocabulary_path(vocabulary, VOCABULARY))
        texts = [None if ids is None else model.decode(ids) for ids in integer_lists(batch.column("ids"))]
        return {**{c: batch.column(c) for c in names}, "text": pa.array(texts, pa.string())}

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*names).schema)
    return map_arrow(encoded.select(*names), rows, f"{fields}, text string")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the text they decode to."""
    return decode(encode(read_documents(spark, data_dir)))
