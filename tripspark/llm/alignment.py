"""Alignment of two tokenizers over a corpus.

Equal texts are brought together by a shuffle on the whole text; each distinct
text is encoded by both vocabularies and aligned once, and its links count as
often as the text occurs. Documents then get the measures of their text.

Both encodings cover the same bytes. Places where tokens of both end cut them
into groups; two tokens are linked when their bytes overlap. Between two
neighbouring token ends of either side lies exactly one such link.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.llm.common import join_spread, least_count, list_column, map_arrow, read_documents, stored
from tripspark.llm.pieces import vocabulary_path
from tripspark.llm.tokens import ByteEncoder

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Pairs whose counts every task holds in memory; those of all other pairs are joined.
FREQUENT_PAIRS = 1_000_000


def byte_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a byte-level vocabulary file, whose tokens write each byte as one character.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    return {
        bytes(map(byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special
    }


class Aligner:
    """Both encoders, and the digits of their ids as written in a group list."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a = ByteEncoder(byte_ranks(byte_path))
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_tokens = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.b_sizes = np.array(list(map(len, self.b_tokens)), np.int64)
        #: Each id followed by a comma, or by what ends its part of a group.
        self.digits = [f"{i}{end}".encode() for n, last in ((len(self.a.tokens), "|"), (len(pieces), ";")) for i in range(n) for end in (",", last)]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a space and ``text`` on both sides; none where the tokens do not give back its bytes."""
        if not text:
            return [], []
        a, b, data = self.a.encode(" " + text), self.b.encode(text), b" " + text.encode()
        whole = b"".join(map(self.a.tokens.__getitem__, a)) == data == b"".join(map(self.b_tokens.__getitem__, b))
        return (a, b) if whole else ([], [])

    def align(self, texts: list[str]) -> dict:
        """Measures and links of each text, computed over all of them laid end to end."""
        ids = [self.encode(text) for text in texts]
        n_a, n_b = (np.array([len(pair[side]) for pair in ids], np.int64) for side in (0, 1))
        a, b = (np.array([i for pair in ids for i in pair[side]], np.int64) for side in (0, 1))
        end_a, end_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b_sizes[b])
        text_ends = np.append(0, end_a)[np.cumsum(n_a)]
        cuts, ends = np.union1d(end_a, end_b), np.intersect1d(end_a, end_b)
        per_text = lambda places: np.diff(np.searchsorted(places, text_ends, "right"), prepend=0)

        # Group lists: tokens in the order of their group, first side first, each with its separator.
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        closes_a, closes_b = ends[group_a] == end_a, ends[group_b] == end_b
        codes = np.concatenate([2 * a + closes_a, 2 * (len(self.a.tokens) + b) + closes_b])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        written = list(map(self.digits.__getitem__, codes[order].tolist()))
        bounds = np.cumsum(np.append(0, n_a + n_b)).tolist()
        digests = [
            hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(bounds, bounds[1:])
        ]

        # Links: one for each stretch between neighbouring ends. Equal pairs of a text are counted together.
        text = np.searchsorted(text_ends, cuts)
        pair = a[np.searchsorted(end_a, cuts)] * len(self.b_tokens) + b[np.searchsorted(end_b, cuts)]
        pairs = len(self.a.tokens) * len(self.b_tokens)
        linked, times = np.unique(text * pairs + pair, return_counts=True)
        parts = np.searchsorted(linked // pairs, np.arange(1, len(texts)))
        column = lambda values: list_column(np.split(values.astype(np.int32), parts))
        return {
            "n_a": pa.array(n_a),
            "n_b": pa.array(n_b),
            "n_groups": pa.array(per_text(ends)),
            "n_links": pa.array(per_text(cuts)),
            "groups_sha256": pa.array(digests, pa.string()),
            "a": column(linked % pairs // len(self.b_tokens)),
            "b": column(linked % len(self.b_tokens)),
            "times": column(times),
        }


@lru_cache(maxsize=2)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def aligned_texts(docs: DataFrame, text: str = "text", byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """One row per distinct text: its MD5 ``key``, how many ``docs`` have it, measures and linked id pairs.

    ``a``, ``b`` and ``times`` are arrays of equal length: the linked ids, and how often a link between
    them occurs. A null text counts as empty and has no tokens, like one that an encoder does not keep whole.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        model = aligner(vocabulary_path(byte_path, BYTE_VOCABULARY), vocabulary_path(piece_path, PIECE_VOCABULARY))
        return {"key": batch.column("key"), "docs": batch.column("docs"), **model.align(batch.column("text").to_pylist())}

    distinct = docs.select(F.coalesce(docs[text], F.lit("")).alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("docs"))
    keyed = distinct.select(F.md5(F.col("text").cast("binary")).alias("key"), "docs", "text")
    return map_arrow(keyed, rows, f"key string, docs long, {MEASURES}, a array<int>, b array<int>, times array<int>")


def pair_counts(texts: DataFrame) -> DataFrame:
    """(a, b, n, best): in how many documents ids are linked, and whether ``a`` has no more frequent partner."""
    pairs = texts.select("docs", F.explode(F.arrays_zip("a", "b")).alias("pair"))
    counts = pairs.groupBy("pair.a", "pair.b").agg(F.sum("docs").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def link_measures(texts: DataFrame, counts: DataFrame, held: int = FREQUENT_PAIRS) -> DataFrame:
    """(key, n_best, count_sum) per text: its links with a best pair, and the sum of all their pairs' counts.

    Counts of the most frequent pairs, at most ``held``, are looked up in memory. Links of all other
    pairs are joined to theirs, so no size of the count table is too large.
    """
    least = least_count(counts, "n", held)
    rows = counts.where(F.col("n") >= least).toArrow().sort_by([("a", "ascending"), ("b", "ascending")])
    code = lambda a, b: a.astype(np.int64) << 32 | b
    table = [code(*(rows.column(c).to_numpy() for c in "ab")), *(rows.column(c).to_numpy() for c in ("n", "best"))]
    table = texts.sparkSession.sparkContext.broadcast(table)

    def look_up(batch: pa.RecordBatch) -> dict:
        pairs, n, best = table.value
        a, b, times = (batch.column(c).flatten().to_numpy() for c in ("a", "b", "times"))
        text = np.repeat(np.arange(batch.num_rows), batch.column("a").value_lengths().to_numpy())
        wanted = code(a, b)
        at = np.minimum(np.searchsorted(pairs, wanted), max(len(pairs) - 1, 0))
        found = pairs[at] == wanted if len(pairs) else np.zeros(len(wanted), bool)
        at, known = at[found], times[found].astype(np.int64)
        total = lambda values: np.bincount(text[found], values, batch.num_rows).astype(np.int64)
        rest = np.cumsum(np.append(0, np.bincount(text[~found], minlength=batch.num_rows)))[1:-1]
        return {
            "key": batch.column("key"),
            "n_best": pa.array(total(known * best[at])),
            "count_sum": pa.array(total(known * n[at])),
            **{name: list_column(np.split(values[~found], rest)) for name, values in (("a", a), ("b", b), ("times", times))},
        }

    columns = "key string, n_best long, count_sum long, a array<int>, b array<int>, times array<int>"
    looked_up = stored(map_arrow(texts.select("key", "a", "b", "times"), look_up, columns), "link-measures")
    others = (
        looked_up.select("key", F.explode(F.arrays_zip("a", "b", "times")).alias("link"))
        .select("key", "link.*")
        .join(counts.where(F.col("n") < least), ["a", "b"])
        .select("key", F.when(F.col("best"), F.col("times")).otherwise(0).cast("long").alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    )
    parts = looked_up.select("key", "n_best", "count_sum").unionByName(others)
    return parts.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Alignment measures per row of ``docs``; rows alike in text have the same ones.

    ``n_groups`` and ``n_links`` describe the text; ``groups_sha256`` is the digest of its groups written as
    ``a1,a2|b1;a3|b2,b3``. ``n_best`` and ``count_sum`` weigh its links by how many documents have them. A
    null or empty text, and one that an encoder does not keep whole, has zeros and an empty digest.
    """
    texts = stored(aligned_texts(docs, text, byte_path, piece_path), "aligned-texts")
    counts = stored(pair_counts(texts), "pair-counts")
    measures = texts.drop("a", "b", "times").join(link_measures(texts, counts), "key")
    rows = docs.select(
        docs[doc_id].cast("long").alias("doc_id"), F.md5(F.coalesce(docs[text], F.lit("")).cast("binary")).alias("key")
    )
    return join_spread(rows, measures, "key", "docs").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary split every document, and how usual its token pairs are."""
    return align(read_documents(spark, data_dir))
