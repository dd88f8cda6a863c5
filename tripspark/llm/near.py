"""Near duplicates: a Jaccard join on word n-grams through bands of min-hashes.

Each band (``tree``) has its own few min-hashes, as many as still let a pair at
the similarity threshold meet in some band with the target recall. That number
follows from the constants, not from the data. The texts that agree on a whole
band are then compared on their whole n-gram sets, in blocks of bounded size, so
that a band value with any number of texts spreads over many tasks. Only link
counts and one edge per text leave a block, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm.common import WordHashes, likely_among, map_arrow, read_documents, stored, text_key

WIDTH, THRESHOLD = 5, 0.8
TREES, DEPTH, RECALL = 16, 8, 0.999

#: Texts with a common band value that are compared at once; larger groups are cut into blocks of about this size.
BLOCK = 512
#: Word n-grams that a block of them may hold on average, so that long texts are compared in smaller blocks.
BLOCK_GRAMS = 2_000_000


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Most min-hashes a band may have for a pair as similar as ``threshold`` to meet in some band with the target recall."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams; a shorter text is one n-gram."""
    words = np.array([hashes[w] for w in (text or "").lower().split()], np.uint64)
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        mixed = (mixed ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def trie_keys(grams: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The min-hashes of a text in each band, as one number per band."""
    factors = multipliers.reshape(-1, 1)
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 512):
        values = grams[at : at + 512] * factors
        values ^= values >> np.uint64(32)
        np.minimum(least, values.min(axis=1), out=least)
    least = least.reshape(multipliers.shape)
    key = np.zeros(len(least), np.uint64)
    for column in least.T:
        key = (key ^ column) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def compare(cell: dict[str, list], threshold: float) -> tuple[list, list, list]:
    """Texts of one cell that have links, with their link counts and a linked text to join them by.

    A pair is counted only in the first tree in which it meets, and in cells of
    two blocks only across the blocks.
    """
    nodes, first = np.unique(np.array(cell["node"], dtype=object), return_index=True)
    sets = [np.frombuffer(cell["grams"][i], np.uint64) for i in first]
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    grams, inverse, counts = np.unique(every, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    mask = shared[inverse]
    rows, columns = owner[mask], place[inverse[mask]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((n, n), np.float32)
    for at in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(columns, [at, at + 4096])
        held = np.zeros((n, 4096), np.float32)
        held[rows[lo:hi], columns[lo:hi] - at] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    keys = np.array([cell["trees"][i] for i in first])
    for tree in range(cell["tree"][0]):
        linked &= keys[:, tree][:, None] != keys[:, tree][None, :]
    if cell["i"][0] != cell["j"][0]:
        block = np.array([cell["block"][i] for i in first])
        linked &= block[:, None] != block[None, :]
    links = linked @ np.array([cell["copies"][i] for i in first], np.int64)
    label = np.arange(n)
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    some = np.flatnonzero(linked.any(axis=1))
    return [nodes[i] for i in some], links[some].tolist(), [nodes[label[i]] for i in some]


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b), by alternating star contractions."""
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "near-edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "near-edges")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(low)
        edges = stored(small.distinct(), "near-edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicates(docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD) -> DataFrame:
    """Near-duplicate class and links of every row of ``docs``.

    Returns doc_id, text_key, root (the same for all rows that chains of links
    join, and for no others), class_id (smallest ``doc_id`` among them), copy_id
    (smallest with the same n-grams) and n_links (other rows at least
    ``threshold`` similar). Texts without a word count as copies of each other.
    Repeated rows are copies. Ids may be missing or repeated, so ``class_id`` can
    be null, or the same for several classes; ``root`` tells them apart.
    """
    prefix = prefix_length(threshold)
    multipliers = np.random.default_rng(5).integers(0, 1 << 63, (TREES, prefix), np.uint64) * np.uint64(2) + np.uint64(1)
    hashes = WordHashes()

    def prints(batch: pa.RecordBatch) -> dict:
        sets = [shingles(t, width, hashes) for t in batch.column("text").to_pylist()]
        return {
            "doc_id": batch.column("doc_id"),
            "text_key": batch.column("text_key"),
            "node": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            "trees": pa.array([trie_keys(s, multipliers) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            "size": pa.array([len(s) for s in sets], pa.int64()),
        }

    source = docs.select(F.col("doc_id").cast("long"), F.unhex(text_key()).alias("text_key"), "text")
    schema = "doc_id long, text_key binary, node binary, trees array<long>, size long"
    rows = stored(map_arrow(source, prints, schema), "near-prints")
    nodes = stored(
        rows.groupBy("node").agg(
            F.min("doc_id").alias("copy_id"), F.min("text_key").alias("text_key"), F.count("*").alias("copies"), F.first("trees").alias("trees"), F.first("size").alias("size")
        ),
        "near-nodes",
    )
    links = stored(_links(source, nodes, width, threshold), "near-links")
    roots = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    classes = (
        nodes.select("node", "copy_id", "copies", "text_key")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    heads = classes.groupBy("root").agg(F.min("copy_id").alias("class_id"))
    named = classes.join(heads, "root").select(
        "node", "root", "copy_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.select("doc_id", "text_key", "node").join(named, "node").select("doc_id", "text_key", "root", "class_id", "copy_id", "n_links")


def _links(source: DataFrame, nodes: DataFrame, width: int, threshold: float) -> DataFrame:
    """(node, other, links): per cell and text, the rows it links to there and one text to join it with."""
    entries = nodes.select("node", "size", F.posexplode("trees").alias("tree", "key"))
    # A band value with the same texts as one of an earlier band has no new pairs.
    tries = (
        entries.groupBy("tree", "key")
        .agg(
            F.count("*").alias("n"),
            F.sum("size").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("x"),
            F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
        )
        .where("n > 1")
        .groupBy("n", "size", "x", "y")
        .agg(F.min(F.struct("tree", "key")).alias("trie"))
        .select(F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("size") / BLOCK_GRAMS)).cast("int").alias("blocks"), "trie.*")
    )
    members = stored(entries.drop("size").join(tries, ["tree", "key"]), "near-members")
    wanted = members.select("node").distinct().join(nodes, "node")
    hashes = WordHashes()

    def grams(batch: pa.RecordBatch) -> dict:
        sets = [shingles(t, width, hashes).tobytes() for t in batch.column("text").to_pylist()]
        return {"text_key": batch.column("text_key"), "grams": pa.array(sets, pa.binary())}

    texts = likely_among(source.select("text_key", "text"), wanted, "text_key")
    sets = map_arrow(texts, grams, "text_key binary, grams binary")
    cells = (
        members.join(wanted, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .join(sets, "text_key")
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "tree", "key", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "block", "node", "copies", "trees", "grams"
        )
    )
    cell = ["tree", "key", "i", "j"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _cells(batches, cell):
            out = compare(found, threshold)
            if out[0]:
                yield pa.RecordBatch.from_pydict(
                    {"node": pa.array(out[0], pa.binary()), "links": pa.array(out[1], pa.int64()), "other": pa.array(out[2], pa.binary())}
                )

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(verify, "node binary, links long, other binary")


def _cells(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[dict[str, list]]:
    """Rows with equal ``key``, gathered from batches sorted by it."""
    at, held = None, {}
    for batch in batches:
        columns = batch.to_pydict()
        ids = list(zip(*(columns[k] for k in key), strict=True))
        start = 0
        for end in range(1, len(ids) + 1):
            if end == len(ids) or ids[end] != ids[start]:
                part = {name: values[start:end] for name, values in columns.items()}
                if ids[start] == at:
                    for name, values in part.items():
                        held[name] += values
                else:
                    if at is not None and len(held["node"]) > 1:
                        yield held
                    at, held = ids[start], part
                start = end
    if at is not None and len(held["node"]) > 1:
        yield held


def one_per_class(docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest id, or any if none has one."""
    found = near_duplicates(docs, width, threshold)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("s"))
    keep = stored(first.select(F.hex("s.text_key").alias("_near_key")), "near-kept")
    keyed = docs.withColumn("_near_key", F.upper(text_key()))
    return keyed.join(keep, "_near_key", "left_semi").dropDuplicates(["_near_key"]).select(*docs.columns)


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", "class_id", "copy_id", "n_links")
