"""A hidden Markov language model over word symbols.

The most frequent words are symbols of their own; all others share a fixed
number of classes, chosen by their ending. The latent states are trained by
Baum-Welch: every task runs the forward-backward recursion over its documents,
and Spark adds up the expected counts. A text's probability is the scaled
forward likelihood of its symbols times each class word's share of its class,
so it is exact for the whole text, whatever the vocabulary.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm.common import fold, least_count, map_arrow, read_documents, stored

STATES, OWN_SYMBOLS, CLASSES = 8, 4000, 96
SYMBOLS = OWN_SYMBOLS + CLASSES

#: Frequent words whose counts every task holds; counts of all others are joined.
HEAD = 65_536

#: Documents that set the starting point, and rounds over them.
START_DOCS, START_ROUNDS = 600, 20

#: Rounds over all training documents end when one raises the log-likelihood by less than this share.
SETTLED = 1e-3

#: Stands for the end of a text; no word is empty.
END = b""

#: Padded positions that the recursion works on at once.
GROUP_CELLS = 400_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lowered, in UTF-8, then the end of the text."""
    found = (text or "").encode().lower().split()
    found.append(END)
    return found


def word_class(word: bytes) -> int:
    return OWN_SYMBOLS + zlib.crc32(word[-2:]) % CLASSES


@dataclass
class Model:
    """Start, transition (from, to) and emission (state, symbol) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray) -> Model:
        """From expected counts: a row per symbol, then per state moved from, then the start."""
        emits = counts[:SYMBOLS].T
        spread = emits.sum(axis=0) + 0.01
        emits = emits + spread / spread.sum()
        moves = counts[SYMBOLS : SYMBOLS + STATES] + 0.1
        start = counts[SYMBOLS + STATES] + 0.1
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))


def groups(sequences: list[np.ndarray]) -> list[list[int]]:
    """Indices of the sequences, longest first, in groups of bounded padded size."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    out: list[list[int]] = []
    for i in order:
        if out and (len(out[-1]) + 1) * len(sequences[out[-1][0]]) <= GROUP_CELLS:
            out[-1].append(i)
        else:
            out.append([i])
    return out


def forward(model: Model, group: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Log-likelihoods of sequences sorted longest first; by position the scaled forward rows, scales, emissions and symbols."""
    sizes = np.array([len(s) for s in group])
    longest = int(sizes[0])
    padded = np.zeros((longest, len(group)), np.int64)
    for k, sequence in enumerate(group):
        padded[: len(sequence), k] = sequence
    active = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")
    by_symbol = np.ascontiguousarray(model.emits.T)
    likelihood = np.zeros(len(group))
    alphas, scales, emitted = [], [], []
    for t in range(longest):
        n = active[t]
        seen = by_symbol[padded[t, :n]]
        alpha = (model.start if t == 0 else alphas[-1][:n] @ model.moves) * seen
        scale = alpha.sum(axis=1)
        alpha = alpha / scale[:, None]
        likelihood[:n] += np.log(scale)
        alphas.append(alpha)
        scales.append(scale)
        emitted.append(seen)
    return likelihood, alphas, scales, emitted, padded


def expected_counts(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Baum-Welch counts of the sequences, in the row order that ``Model.fit`` takes; the last row starts with their log-likelihood."""
    counts = np.zeros((SYMBOLS + STATES + 2, STATES))
    for members in groups(sequences):
        group = [sequences[i] for i in members]
        likelihood, alphas, scales, emitted, padded = forward(model, group)
        counts[-1, 0] += likelihood.sum()
        moved = np.zeros((STATES, STATES))
        beta = np.ones_like(alphas[-1])
        shares = [alphas[-1]]
        for t in range(len(alphas) - 2, -1, -1):
            n = len(beta)
            ahead = emitted[t + 1] * beta / scales[t + 1][:, None]
            moved += alphas[t][:n].T @ ahead
            beta = np.ones_like(alphas[t])
            beta[:n] = ahead @ model.moves.T
            shares.append(alphas[t] * beta)
        counts[SYMBOLS : SYMBOLS + STATES] += moved * model.moves
        counts[SYMBOLS + STATES] += shares[-1].sum(axis=0)
        symbols = np.concatenate([padded[t, : len(a)] for t, a in enumerate(alphas)][::-1])
        share = np.concatenate(shares)
        for state in range(STATES):
            counts[:SYMBOLS, state] += np.bincount(symbols, share[:, state], SYMBOLS)
    return counts


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, ends included."""

    def count(batch: pa.RecordBatch) -> dict:
        found: Counter[bytes] = Counter()
        for text in batch.column("text").to_pylist():
            found.update(tokens(text))
        return {"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())}

    return map_arrow(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon(dict):
    """Word to its place among the frequent words, or to ``HEAD`` plus its class."""

    LIMIT = HEAD + 400_000

    def __init__(self, words: list[bytes]):
        super().__init__((w, i) for i, w in enumerate(words))
        self.words = words

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
            self.update((w, i) for i, w in enumerate(self.words))
        place = self[word] = HEAD + word_class(word)
        return place


def coded(docs: DataFrame, head: list[tuple[bytes, int]], names: list[str]) -> DataFrame:
    """``names`` of ``docs`` with each text's symbols, its sums over frequent words, and its other words.

    ``base_log`` adds log10(count + 1) over all frequent words of the text,
    ``class_log`` over those without a symbol of their own.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(head)
    made: list[tuple] = []

    def rows(batch: pa.RecordBatch) -> dict:
        if not made:
            words = [w for w, _ in shared.value]
            symbol = np.array([i if i < OWN_SYMBOLS else word_class(w) for i, w in enumerate(words)] + [0] * (HEAD - len(words)) + list(range(SYMBOLS)))
            logs = np.zeros(HEAD + SYMBOLS)
            logs[: len(words)] = np.log10([n + 1 for _, n in shared.value])
            made.append((Lexicon(words), symbol, logs))
        lexicon, symbol, logs = made[0]
        out: dict[str, list] = {k: [] for k in ("n_tokens", "head_known", "base_log", "class_log", "symbols", "rare")}
        for text in batch.column("text").to_pylist():
            found = tokens(text)
            places = np.fromiter(map(lexicon.__getitem__, found), np.int64, len(found))
            other = np.flatnonzero(places >= HEAD)
            out["n_tokens"].append(len(found))
            out["head_known"].append(len(found) - len(other))
            out["base_log"].append(float(logs[places].sum()))
            out["class_log"].append(float(logs[places[places >= OWN_SYMBOLS]].sum()))
            out["symbols"].append(symbol[places].astype(np.int16).tobytes())
            out["rare"].append(list(Counter([found[i] for i in other]).items()))
        return {**{c: batch.column(c) for c in names}, **{k: pa.array(v, _TYPES[k]) for k, v in out.items()}}

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    return map_arrow(
        docs.select(*names, "text"),
        rows,
        f"{fields}, n_tokens long, head_known long, base_log double, class_log double, symbols binary, rare map<binary, long>",
    )


_TYPES = {
    "n_tokens": pa.int64(), "head_known": pa.int64(), "base_log": pa.float64(), "class_log": pa.float64(),
    "symbols": pa.binary(), "rare": pa.map_(pa.binary(), pa.int64()),
}


def starting_sample(symbols: DataFrame) -> list[np.ndarray]:
    """At most ``START_DOCS`` different texts, by a hash of their ids; copies count once."""
    texts = symbols.groupBy(F.xxhash64("symbols").alias("text")).agg(F.min("doc_id").alias("id"), F.min("row").alias("row"))
    chosen = texts.select("row", F.xxhash64("id", "text").alias("place")).orderBy("place").limit(START_DOCS)
    found = symbols.join(F.broadcast(chosen), "row").select("place", "symbols").collect()
    return [np.frombuffer(r.symbols, np.int16) for r in sorted(found)]


def train(symbols: DataFrame, settled: float = SETTLED) -> Model:
    """Baum-Welch over all rows of ``symbols`` (doc_id, row, symbols) until their likelihood settles.

    Only the starting point comes from a bounded sample; every later round counts every document.
    """
    sample = starting_sample(symbols)
    rng = np.random.default_rng(3)
    counts = np.ones((SYMBOLS + STATES + 1, STATES))
    counts[SYMBOLS : SYMBOLS + STATES] = 1 + 200 * np.eye(STATES)
    if sample:
        seeds = rng.integers(0, STATES, len(sample))
        for sequence, state in zip(sample, seeds, strict=True):
            counts[:SYMBOLS, state] += np.bincount(sequence, minlength=SYMBOLS)
    model = Model.fit(counts)
    for _ in range(START_ROUNDS if sample else 0):
        model = Model.fit(expected_counts(model, sample))
    columns = [f"s{i}" for i in range(STATES)]
    before = -math.inf
    while True:

        def count(batch: pa.RecordBatch, model: Model = model) -> dict:
            found = expected_counts(model, [np.frombuffer(x, np.int16) for x in batch.column("symbols").to_pylist()])
            some = np.flatnonzero(found.any(axis=1))
            return {"part": pa.array(some), **{c: pa.array(found[some, i]) for i, c in enumerate(columns)}}

        summed = (
            map_arrow(symbols.select("symbols"), count, "part long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("part")
            .agg(*[F.sum(c) for c in columns])
            .collect()
        )
        counts = np.zeros((SYMBOLS + STATES + 2, STATES))
        for part, *values in summed:
            counts[part] = values
        model = Model.fit(counts)
        likelihood = counts[-1, 0]
        if likelihood - before <= settled * abs(likelihood):
            return model
        before = likelihood


def score(docs: DataFrame, training) -> DataFrame:
    """Log10 probability of every text of ``docs`` under models learned where ``training`` holds.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word
    frequencies, one added to each count) and score (the hidden Markov model). A
    null text is only an end. Repeated rows are scored, and learned from, one by one.
    """
    marked = docs.select("doc_id", "text", (~training).alias("held_out"))
    counts = stored(word_counts(marked.where("not held_out")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= least_count(counts, "n", HEAD)).collect()
    head = sorted(((bytes(word), n) for word, n in frequent), key=lambda r: (-r[1], r[0]))
    rows = stored(coded(marked, head, ["doc_id", "held_out"]).withColumn("row", F.monotonically_increasing_id()), "word-symbols")
    model = train(rows.where("not held_out"))

    def likelihood(batch: pa.RecordBatch) -> dict:
        sequences = [np.frombuffer(x, np.int16) for x in batch.column("symbols").to_pylist()]
        logs, classes = np.zeros(len(sequences)), []
        for members in groups(sequences):
            logs[members] = forward(model, [sequences[i] for i in members])[0]
        for s in sequences:
            found = np.bincount(s[s >= OWN_SYMBOLS] - OWN_SYMBOLS, minlength=CLASSES)
            classes.append(float(found @ shares))
        return {"row": batch.column("row"), "model_log": pa.array(logs / math.log(10) - np.array(classes))}

    class_size = _class_sizes(counts, {w for w, _ in head[:OWN_SYMBOLS]})
    shares = np.log10(class_size + 1)
    rare = (
        rows.select("row", F.explode("rare").alias("word", "times"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    known = F.coalesce("rare_known", F.lit(0))
    logs = F.coalesce("rare_log", F.lit(0.0))
    return (
        rows.drop("symbols", "rare")
        .join(map_arrow(rows.select("row", "symbols"), likelihood, "row long, model_log double"), "row")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("head_known") + known).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base_log") + logs - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
            (F.col("model_log") + F.col("class_log") + logs).alias("score"),
        )
    )


def _class_sizes(counts: DataFrame, own: set[bytes]) -> np.ndarray:
    """Training words plus distinct words of each class, without the words that have their own symbol."""

    def classes(batch: pa.RecordBatch) -> dict:
        sizes = np.zeros(CLASSES, np.int64)
        for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
            if word not in own:
                sizes[word_class(word) - OWN_SYMBOLS] += n + 1
        return {"class": pa.array(np.arange(CLASSES)), "size": pa.array(sizes)}

    sizes = np.zeros(CLASSES)
    for i, n in map_arrow(counts, classes, "class long, size long").groupBy("class").agg(F.sum("size")).collect():
        sizes[i] = n
    return sizes


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document, learned from the six sevenths that are not held out."""
    docs = read_documents(spark, data_dir)
    return score(docs, fold(F.col("doc_id"), 7) != 2)
