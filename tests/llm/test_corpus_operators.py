"""Operators that compare documents with each other, against brute-force versions."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripspark.llm import copies, hmm, lines, mixing, near

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TABLES = pytest.mark.parametrize("table", ["odd_docs", "small_docs", "no_docs"])


def line_key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


@TABLES
def test_frequent_lines(table, request):
    docs = request.getfixturevalue(table)
    rows = [(r[0], r[1] or "") for r in docs.select("doc_id", "text").collect()]
    holders = defaultdict(set)
    for doc, text in rows:
        for line in text.split("\n"):
            if len(line_key(line)) >= 20:
                holders[line_key(line)].add(-math.inf if doc is None else doc)
    want = Counter()
    for doc, text in rows:
        own = -math.inf if doc is None else doc
        kept = [x for x in text.split("\n") if len(holders.get(line_key(x), ())) < 3 or max(holders[line_key(x)]) == own]
        want[doc, "\n".join(kept), text.count("\n") + 1, text.count("\n") + 1 - len(kept)] += 1
    got = lines.drop_frequent_lines(docs)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == want


@pytest.mark.parametrize("digest_chars", [64, 1])
@TABLES
def test_exact_copies(table, digest_chars, request, spark, scratch):
    docs = request.getfixturevalue(table)
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0, r.doc_id))
    want = Counter()
    for text, members in groups.items():
        keep = min(members)[3]
        digest = hashlib.sha256(text.encode()).hexdigest()
        want.update((m[3], keep, len(members), digest) for m in members)
    got = copies.find_copies(spark, f"{scratch}/docs", batch_bytes=2000, digest_chars=digest_chars).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def grams(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_long_near_copies_are_compared_in_smaller_blocks(spark, monkeypatch):
    """Texts made up for the test: one group of long near copies, cut by n-grams into many blocks."""
    words = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join([*words[:-1], f"end{i}"])) for i in range(40)] + [(90, "w1 w2"), (91, None), (92, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = Counter(tuple(r) for r in near.near_duplicates(docs).select("doc_id", "class_id", "n_links").collect())
    monkeypatch.setattr(near, "BLOCK_GRAMS", 10_000)
    cut = Counter(tuple(r) for r in near.near_duplicates(docs).select("doc_id", "class_id", "n_links").collect())
    assert cut == whole and cut[(7, 0, 39)] == 1 and cut[(90, 90, 0)] == 1


@TABLES
def test_near_duplicate_links(table, request):
    docs = request.getfixturevalue(table)
    rows = [(r[0], grams(r[1])) for r in docs.select("doc_id", "text").collect()]
    root = list(range(len(rows)))
    links = [0] * len(rows)
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a == b or len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                root = [root[j] if x == root[i] else x for x in root]
    first = {k: min((d for (d, _), x in zip(rows, root) if x == k and d is not None), default=None) for k in root}
    want = Counter((d, first[x], n) for (d, _), x, n in zip(rows, root, links))
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in near.near_duplicates(docs).collect()) == want


def test_links_of_a_large_group(spark):
    """A group over several blocks: each text differs from the others in its own few words."""
    base = [f"base{i}" for i in range(300)]
    rows = [(i, " ".join([*base[:150], f"own{i % 900}", *base[150:]])) for i in range(1000)]
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 999)}


def test_one_row_per_class_without_or_with_repeated_ids(spark):
    """Texts made up for the test: unrelated ones share an id or have none, and two near copies differ in their ids."""
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"}
    rows = [(None, texts["a"]), (None, texts["b"]), (None, texts["b"]), (None, texts["c"]), (7, texts["d"]), (7, texts["e"])]
    rows += [(None, texts["f"]), (9, f"{texts['f']} more"), (8, f"{texts['f']} other")]
    kept = near.one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, texts["a"]), (None, texts["b"]), (None, texts["c"]), (7, texts["d"]), (7, texts["e"]), (8, f"{texts['f']} other")]
    assert Counter(map(tuple, kept)) == Counter(want)


def test_mix_reaches_targets(odd_docs, small_docs, no_docs):
    assert list(mixing.targets(np.array([100, 100, 1000]), np.array([5.0, 2.0, 1.0]))) == [300, 300, 600]
    assert mixing.mixed_rows(no_docs).count() == 0
    assert set(mixing.mixed_rows(odd_docs).columns) == set(odd_docs.columns)
    plan, keyed = mixing.mix(small_docs, mixing.document_size)
    again, _ = mixing.mix(small_docs.repartition(5), mixing.document_size)
    assert Counter(plan.collect()) == Counter(again.collect())
    sizes = {(r.source, r._mix_block): r.n for r in keyed.groupBy("source", "_mix_block").agg(F.sum("_mix_size").alias("n")).collect()}
    taken, goal = Counter(), {}
    for r in plan.collect():
        taken[r.source] += r.times * sizes[r.source, r.block]
        goal[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in goal.items())


def test_mix_reaches_targets_without_ids(spark):
    """Texts made up for the test, 3000 words a source; those of the last source have no id."""
    rows = [(None if source == "c" else i, f"{source}{i} " * 10, source) for source in "abc" for i in range(300)]
    taken = Counter(r.source for r in mixing.mixed_rows(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())
    assert all(abs(taken[s] - share * 900 / 8) <= 0.02 * share * 900 / 8 for s, share in zip("abc", mixing.WEIGHTS))


def test_splitting_tree_keeps_quotas():
    quotas = np.array([70, 0, 13, 5])
    parts = mixing.split_quotas(quotas, 6, np.random.default_rng(1))
    assert parts.shape == (6, 4) and (parts >= 0).all() and (parts.sum(axis=0) == quotas).all()
    assert np.ptp(parts.sum(axis=1)) <= 2


def test_forward_recursion_equals_sum_over_paths():
    rng = np.random.default_rng(2)
    model = hmm.Model.fit(rng.random((hmm.SYMBOLS + hmm.STATES + 1, hmm.STATES)))
    sequence = np.array([3, 7, 3], np.int16)
    total = sum(
        model.start[a] * model.emits[a, 3] * model.moves[a, b] * model.emits[b, 7] * model.moves[b, c] * model.emits[c, 3]
        for a in range(hmm.STATES) for b in range(hmm.STATES) for c in range(hmm.STATES)
    )
    assert hmm.forward(model, [sequence])[0][0] == pytest.approx(math.log(total))
    assert hmm.expected_counts(model, [sequence, sequence[:1]])[: hmm.SYMBOLS].sum() == pytest.approx(4)


def test_training_settles_on_all_documents(small_docs, monkeypatch):
    monkeypatch.setattr(hmm, "START_DOCS", 2)
    head = [(bytes(r[0]), r[1]) for r in hmm.word_counts(small_docs).orderBy(F.desc("n"), "word").collect()]
    rows = hmm.coded(small_docs, head, ["doc_id"]).withColumn("row", F.monotonically_increasing_id())
    model = hmm.train(rows)
    sequences = [np.frombuffer(r.symbols, np.int16) for r in rows.select("symbols").collect()]
    counts = hmm.expected_counts(model, sequences)
    now, later = (sum(hmm.forward(m, [s])[0][0] for s in sequences) for m in (model, hmm.Model.fit(counts)))
    assert later - now <= 0.001 * abs(now)


def test_training_starts_from_different_texts(spark):
    """Made-up symbols: one text has more copies than the sample has places."""
    texts = [(i, i, np.array([max(0, i - 700)], np.int16).tobytes()) for i in range(710)]
    sample = hmm.starting_sample(spark.createDataFrame(texts, "doc_id long, row long, symbols binary"))
    assert sorted(int(s[0]) for s in sample) == list(range(10))


@TABLES
def test_language_model_scores(table, request):
    docs = request.getfixturevalue(table)
    split = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").translate(LOWER)) + [""] for r in docs.select("doc_id", "text").collect()}
    learned = Counter(w for r in docs.select("doc_id", "text").collect() if (r[0] or 0) % 3 for w in split[r[0]])
    got = hmm.score(docs, F.coalesce(F.col("doc_id"), F.lit(0)) % 3 != 0).collect()
    assert len(got) == docs.count()
    for r in got:
        words = split[r.doc_id]
        base = sum(math.log10((learned[w] + 1) / (learned.total() + len(learned) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in learned for w in words), learned.total())
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score)
    if table == "small_docs":
        held = [r for r in got if r.held_out]
        assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_pipeline_stages(spark, odd_docs, no_docs, small_docs, small_dir):
    for docs in (odd_docs, no_docs, small_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs_out = stage(spark, docs, small_dir)
            assert docs_out.columns == docs.columns
            assert docs_out.count() >= 0
    assert corpus_pipeline.run(spark, small_dir).columns == ["doc_id", "ids", "n_pieces"]
