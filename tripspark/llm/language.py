"""Language identification by compression.

A Zstandard compressor primed with text of the right language needs the fewest
bytes. Each language gets a raw-content dictionary cut from labelled documents;
a text is compressed once per language, and the smallest output wins. When the
runner-up is nearly as small, the answer is marked as rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.llm.common import fold, map_arrow, read_documents

UNDETERMINED = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")

#: Labelled documents per language whose whole texts form its dictionary.
SAMPLE_DOCS = 100

#: Texts are compressed in blocks, so that the dictionary matters as much at the end as at the start.
BLOCK_BYTES = 16_384

#: Relative size difference between the two best languages below which an answer is rejected.
LEAST_MARGIN = 0.01


def dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw dictionary content per language from (text, lang) rows.

    Draws ``SAMPLE_DOCS`` texts per language in the order of their hash, and
    keeps them whole. The languages come in the order of their labelled
    documents, most first.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("part"), "part")
    usable = labelled.where("lang is not null and length(text) > 0")
    sizes = dict(usable.groupBy("lang").count().collect())
    rows = (
        usable.select("lang", F.col("text").alias("part"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_DOCS)
        .groupBy("lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "part"))), lambda x: x["part"]), "\n").alias("text"))
        .collect()
    )
    return {r["lang"]: letters(r["text"]) for r in sorted(rows, key=lambda r: (-sizes[r["lang"]], r["lang"]))}


def letters(text: str) -> bytes:
    """Lower-case words of letters, one space apart: case, digits and marks say little about the language."""
    return NO_LETTERS.sub(" ", text.lower()).strip().encode()


def identify(docs: DataFrame, content: dict[str, bytes], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs``.

    ``score`` is the share of bytes that the best language saves against the
    runner-up. Null texts, texts without a letter, and all texts when no
    language was learned are ``und`` with score 0. Ties go to the first in
    ``content``. Repeated rows each get the same answer.
    """
    names = list(content)
    models: list[zstandard.ZstdCompressor] = []

    def rows(batch: pa.RecordBatch) -> dict:
        if not models:
            for name in names:
                prime = zstandard.ZstdCompressionDict(content[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                prime.precompute_compress(level=3)
                models.append(zstandard.ZstdCompressor(dict_data=prime, write_content_size=False, write_checksum=False))
        found, scores = [], []
        for value in batch.column("text").to_pylist():
            if not names or not value or not any(map(str.isalpha, value)):
                found.append(UNDETERMINED)
                scores.append(0.0)
                continue
            data = letters(value)
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = np.array([sum(len(m.compress(b)) for b in blocks) for m in models])
            best = int(sizes.argmin())
            rest = np.delete(sizes, best)
            found.append(names[best])
            scores.append(float(1 - sizes[best] / rest.min()) if len(rest) else 1.0)
        return {
            "doc_id": batch.column("doc_id"),
            "lang_pred": pa.array(found, pa.string()),
            "score": pa.array(scores, pa.float64()),
            "rejected": pa.array([s < LEAST_MARGIN for s in scores]),
        }

    source = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return map_arrow(source, rows, "doc_id long, lang_pred string, score double, rejected boolean")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = read_documents(spark, data_dir)
    found = identify(docs, dictionaries(docs.where(fold(F.col("doc_id"), 3) != 1)))
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")
