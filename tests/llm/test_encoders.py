"""Encoders against the libraries they must agree with, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripspark.llm import alignment, chunks, common, language, tokens

ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "x<|endoftext|>y <|startoftext|>",
    "ΣΑΣ Σας é é İstanbul ́\n̈́",
    "a\x0bb \x85 \xa0 \x1c ▁ <s> </s> <0x41> 😀 한국어",
    "don't WE'LL it's 's " * 40,
    "one-word" * 2000,
    "y" * 3000 + " " * 3000 + "z",
]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def random_texts(n):
    random.seed(5)
    letters = "ab'st \n\t\x0b́éΣ12#!\x00\x85각"
    return ["".join(random.choices(letters, k=random.randint(0, 700))) for _ in range(n)]


def test_chunks_cut_a_passage_alike_wherever_it_stands():
    random.seed(6)
    passage = "".join(random.choices("abcdefgh ", k=20_000))
    alone, later = list(chunks.chunks(passage)), list(chunks.chunks("Another start. " * 9 + passage))
    assert "".join(alone) == passage and max(map(len, alone)) <= chunks.LONGEST
    assert len(set(alone) & set(later)) > 0.9 * len(alone)
    assert list(chunks.chunks("")) == []


def test_chunked_encoding_equals_the_library(spark):
    texts = ODD_TEXTS + random_texts(200)
    passage = " ".join(random_texts(20))
    texts += [f"{i} {passage} {i}" for i in range(6)] + [passage]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    assert len(chunks.shared_chunks(docs.select("text"), None)) > 10
    assert len(chunks.shared_chunks(docs.select("text"), None, most=5)) <= 5
    model = library(chunks.VOCABULARY)
    rows = chunks.decode(chunks.encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = model.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids), row["doc_id"]
        assert row["text"] == model.decode(ids, skip_special_tokens=False)
    assert chunks.encode(docs.limit(0)).count() == 0


def test_byte_encoder_equals_the_library():
    model = library(alignment.BYTE_VOCABULARY)
    model.encode_special_tokens = True
    path = os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_VOCABULARY)
    encoder = tokens.ByteEncoder(alignment.byte_ranks(path))
    long_runs = [a + run * 30_000 + b for run in (" ", "\n", " \n\xa0") for a in ("", "x") for b in ("", "y", "\x1cz")]
    for text in [t or "" for t in ODD_TEXTS] + random_texts(300) + long_runs + ["l" * 300_000, " " * 2_000_000 + "end"]:
        assert encoder.encode(text) == model.encode(text, add_special_tokens=False).ids


def brute_force_alignment(texts):
    """The measures of every text, token by token."""
    a_model = library(alignment.BYTE_VOCABULARY)
    a_model.encode_special_tokens = True
    folder = os.environ["TOKENIZER_DIR"]
    a_bytes = {i: token for token, i in alignment.byte_ranks(os.path.join(folder, alignment.BYTE_VOCABULARY)).items()}
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_VOCABULARY))

    def spans(ids, size):
        at, out = 0, []
        for i in ids:
            out.append((at, at + size(i), i))
            at = out[-1][1]
        return out

    def b_size(i):
        return 1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode())

    found = []
    for text in texts:
        if not text or "▁" in text:
            found.append(None)
            continue
        a = spans(a_model.encode(" " + text, add_special_tokens=False).ids, lambda i: len(a_bytes[i]))
        b = spans(b_model.encode(text), b_size)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        groups, start = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (a, b)))
            start = end
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(pair for one in found if one for pair in set(one[3]))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    out = []
    for one in found:
        if one is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
        else:
            n = [counts[pair] for pair in one[3]]
            best = sum(count == highest[a] for count, (a, _) in zip(n, one[3]))
            out.append((*one[:3], len(n), best, sum(n), hashlib.sha256(one[4].encode()).hexdigest()))
    return out


def test_alignment_equals_brute_force(spark, small_docs):
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000] + random_texts(30)
    texts += [r["text"][:300] for r in small_docs.where("length(text) > 300").limit(30).collect()]
    texts += texts[-40:] + [texts[-1]] * 50
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, a int")
    wanted = [(i, *row) for i, row in enumerate(brute_force_alignment(texts))]
    assert sorted(map(tuple, alignment.align(docs).collect())) == wanted
    # The same sums when most pairs are joined instead of held in memory.
    aligned = common.stored(alignment.aligned_texts(docs), "aligned")
    counts = common.stored(alignment.pair_counts(aligned), "counts")
    assert common.least_count(counts, "n", 20) > 1
    held, joined = (
        sorted(map(tuple, alignment.link_measures(aligned, counts, held=n).collect())) for n in (10**6, 20)
    )
    assert held == joined
    assert alignment.align(docs.limit(0)).count() == 0


def test_spread_join_keeps_every_row(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4000, "hot").otherwise(F.col("id").cast("string")).alias("key"), "id")
    table = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    joined = common.join_spread(rows, table, "key", "n")
    assert joined.count() == 5000 and joined.where("key = 'hot' and least = 0 and n = 4000").count() == 4000


def test_signs_that_look_like_digits_are_no_letters(spark):
    labelled = spark.createDataFrame([("the cat and the dog " * 9, "en"), ("der Hund und die Katze " * 9, "de")], "text string, lang string")
    docs = spark.createDataFrame([(1, "½ ² ① 7 _"), (2, "½ der Hund und"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, language.dictionaries(labelled)).collect()}
    assert found == {1: "und", 2: "de", 3: "und"}


def test_least_count_keeps_to_its_limit(spark):
    counts = spark.range(1, 5001).withColumnRenamed("id", "n")
    for most in (0, 1, 10, 700, 5000):
        reached = counts.where(F.col("n") >= common.least_count(counts, "n", most)).count()
        assert 0.8 * most - 300 <= reached <= most
    assert common.least_count(counts, "n", 5000) == 1
