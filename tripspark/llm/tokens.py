"""Token counts per section, from one encoding of the whole document.

Encoding sections one by one would cut tokens at their borders and change the
counts. Here the document is encoded once; each token's character span comes
from its byte length, and spans are joined to sections by binary search. A
token that crosses a border goes to the section that holds its first, middle or
last character, so section counts always add up to the document's count.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tripspark.llm.common import map_arrow, read_documents
from tripspark.llm.pieces import vocabulary_path

VOCABULARY = "byte_bpe_50k.tiktoken"

#: How the vocabulary splits text before merging: contractions, letters, digits, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space as the pattern sees it, in runs so long that looking ahead from them would exhaust the stack.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteEncoder:
    """Byte-pair encoding by token ranks, for texts of any kind and length."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        #: Length of each token in bytes.
        self.sizes = np.array(list(map(len, self.tokens)), np.int64)
        self.split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.blank = tiktoken.Encoding("blank", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; strings that look like special tokens are plain text.

        White space before a word forms one unit without its last character, so a
        long run can be cut out and encoded by itself with the same tokens.
        """
        ids, start = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.split.encode_ordinary(text[start : run.start()])
            ids += self.blank.encode_ordinary(text[run.start() : end])
            start = end
        return ids + self.split.encode_ordinary(text[start:]) if start else self.split.encode_ordinary(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    """The encoder of a rank file."""
    with open(path, "rb") as lines:
        return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def owner_characters(text: str, sizes: np.ndarray, rule: str) -> np.ndarray:
    """The character of ``text`` that decides where each token belongs.

    A token that holds only the tail bytes of a character counts as standing on it.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = text.encode()
    if len(data) == len(text):
        first, last = starts, ends - 1
    else:
        character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
        first, last = character[starts], character[ends - 1]
    return {"first": first, "middle": (first + last) // 2, "last": last}[rule]


def line_starts(text: str) -> np.ndarray:
    """Start characters of the lines; a line keeps its line feed."""
    return np.cumsum([0, *(len(line) + 1 for line in text.split("\n")[:-1])])


def section_token_counts(
    docs: DataFrame,
    vocabulary: str | None = None,
    starts: str | None = None,
    rule: str = "first",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, n_tokens, sections) per row; sections hold start, end and n_tokens.

    ``starts`` names an array column with the ascending start characters of the
    sections, the first being 0; without it, or where it is null or empty, the
    sections are the lines. A null text counts as empty: one empty section.
    Repeated rows each have their counts.
    """
    if rule not in ("first", "middle", "last"):
        raise ValueError(f"unknown rule {rule}")

    def rows(batch: pa.RecordBatch) -> dict:
        model = encoder(vocabulary_path(vocabulary, VOCABULARY))
        given = batch.column("starts").to_pylist() if starts else [None] * batch.num_rows
        totals, begins, ends, counts = [], [], [], []
        for value, at in zip(batch.column("text").to_pylist(), given, strict=True):
            value = value or ""
            at = np.array(at) if at else line_starts(value)
            ids = np.array(model.encode(value), np.int64)
            owners = owner_characters(value, model.sizes[ids], rule) if len(ids) else ids
            totals.append(len(ids))
            begins.append(at)
            ends.append(np.append(at[1:], len(value)))
            counts.append(np.bincount(np.searchsorted(at, owners, "right") - 1, minlength=len(at)))
        offsets = np.cumsum([0, *map(len, begins)], dtype=np.int32)
        column = lambda parts: pa.array(np.concatenate(parts).astype(np.int64))
        sections = pa.StructArray.from_arrays([column(begins), column(ends), column(counts)], ["start", "end", "n_tokens"])
        return {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array(totals, pa.int64()),
            "sections": pa.ListArray.from_arrays(pa.array(offsets), sections),
        }

    source = docs.select(
        docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"), *([docs[starts].alias("starts")] if starts else [])
    )
    return map_arrow(
        source, rows, "doc_id long, n_tokens long, sections array<struct<start: long, end: long, n_tokens: long>>"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return section_token_counts(read_documents(spark, data_dir))
