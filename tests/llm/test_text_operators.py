"""Operators that judge each text by itself, against brute-force versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripspark.llm import language, licenses, pieces, quality, tokens

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def repeated_words(words):
    seen = Counter(zip(words, words[1:], words[2:]))
    return len({j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)})


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated_words(words)


@pytest.mark.parametrize("table", ["odd_docs", "small_docs", "no_docs"])
def test_quality_measures(table, request):
    docs = request.getfixturevalue(table)
    got = quality.ledger(docs.withColumn("copy", F.col("text"))).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r["copy"])


def test_quality_policies_and_ablations(small_docs):
    rows = quality.ledger(small_docs).cache()
    for policy, names in quality.POLICIES.items():
        table = {r.rule: r for r in quality.ablations(rows, policy).collect()}
        bits = [r.failure_bits & quality.mask(policy) for r in rows.collect()]
        assert set(table) == set(names)
        for name in names:
            assert table[name].failed == sum(bool(b & quality.BITS[name]) for b in bits)
            assert table[name].removed_alone == sum(b == quality.BITS[name] for b in bits)


def test_quality_keeps_labelled_prose(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.quality_rules(spark, folder).where("n_words >= 50").join(labels, "doc_id")
    shares = dict(rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert shares[1] > 0.98 and shares[0] < 0.02


def brute_pieces(model, unit):
    """Best segmentation score by trying every piece at every position."""
    best = [0.0] + [-np.inf] * len(unit)
    for end in range(1, len(unit) + 1):
        best[end] = best[end - 1] + model.byte_score * len(unit[end - 1].encode())
        for start in range(max(0, end - 32), end):
            entry = model.automaton.get(unit[start:end], None)
            if entry and best[start] + entry[2] > best[end]:
                best[end] = best[start] + entry[2]
    return best[-1]


def test_pieces_take_the_best_path(odd_rows):
    model = pieces.pieces(pieces.vocabulary_path(None, pieces.VOCABULARY))
    scores = {entry[1]: entry[2] for entry in model.automaton.values()}
    for row in odd_rows[:9]:
        for unit in model.UNITS.findall(" " + (row[1] or ""))[:40]:
            path = model.best_path(unit)
            assert sum(scores.get(i, model.byte_score) for i in path) == pytest.approx(brute_pieces(model, unit))


@pytest.mark.parametrize("table", ["odd_docs", "small_docs", "no_docs"])
def test_pieces_round_trip(table, request):
    docs = request.getfixturevalue(table)
    want = Counter((r[0], r[1] or "") for r in docs.select("doc_id", "text").collect())
    assert Counter((r.doc_id, r.text) for r in pieces.decode(pieces.encode(docs)).collect()) == want


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_section_counts_equal_a_walk_over_the_bytes(spark, odd_docs, rule):
    """Each token's first and last byte are looked up in a list that names the character of every byte."""
    model = tokens.encoder(pieces.vocabulary_path(None, tokens.VOCABULARY))
    long_runs = spark.createDataFrame([(50, "a" + " " * 200_000 + "b\n\nc"), (51, "\n" * 50_000)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(long_runs)
    texts = {r[0]: r[1] or "" for r in docs.collect()}
    for r in tokens.section_token_counts(docs, rule=rule).collect():
        text = texts[r.doc_id]
        character = [i for i, c in enumerate(text) for _ in c.encode()]
        owners, at = Counter(), 0
        for token in model.encode(text):
            first, last = character[at], character[at + len(model.tokens[token]) - 1]
            owners[{"first": first, "middle": (first + last) // 2, "last": last}[rule]] += 1
            at += len(model.tokens[token])
        per_line, line = Counter(), 0
        for i, c in enumerate(text):
            per_line[line] += owners[i]
            line += c == "\n"
        assert r.n_tokens == sum(owners.values())
        assert [s.n_tokens for s in r.sections] == [per_line[i] for i in range(text.count("\n") + 1)]
        assert "".join(text[s.start : s.end] for s in r.sections) == text


def test_token_across_a_border(spark):
    docs = spark.createDataFrame([(1, "hello world", [0, 6])], "doc_id long, text string, starts array<int>")
    counts = {
        rule: [s.n_tokens for s in tokens.section_token_counts(docs, starts="starts", rule=rule).first().sections]
        for rule in ("first", "last")
    }
    assert counts == {"first": [2, 0], "last": [1, 1]}


def test_language_held_out_accuracy(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.identify_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language.identify(odd_docs, language.dictionaries(odd_docs)).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in odd if r.doc_id in (4, 5, 6)} == {"und"}
    assert {r.lang_pred for r in language.identify(odd_docs, language.dictionaries(no_docs)).collect()} == {"und"}


def license_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places, labels = [], set()
    for phrase, label in licenses.PHRASES:
        part = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(part)] == part]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


@pytest.mark.parametrize("table", ["odd_docs", "small_docs", "no_docs"])
def test_license_phrases(table, request):
    docs = request.getfixturevalue(table)
    want = Counter((r[0], *license_places(r[1])) for r in docs.select("doc_id", "text").collect())
    got = licenses.scan(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == want


def test_license_notices_match_every_line_that_contains_them(small_docs):
    want = set()
    for r in small_docs.collect():
        for at, line in enumerate(r.text.split("\n")):
            held = set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", line.translate(LOWER)))
            for notice, label, _ in licenses.NOTICES:
                need = set(notice.split())
                if len(need & held) >= licenses.CONTAINMENT * len(need):
                    want.add((r.doc_id, at, label))
    got = {(r.doc_id, x.line, x.label) for r in licenses.scan(small_docs).collect() for x in r.lines or ()}
    assert got == want and want


def test_license_notices_wrapped_over_lines(spark):
    """Notices as they stand in license files; the texts around them are made up for the test."""
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\nin it.'
    )
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy"
    far = "\n".join(f"{word} {'other ' * 9}" for word in "released under the mit license".split())
    texts = {
        1: (f"This software\n{mit}", [(1, "mit", 1.0)]),
        2: (f"Copyright\n\n{bsd}", [(2, "bsd", 1.0)]),
        3: (f"/* {mpl} */", [(0, "mpl-2.0", 1.0)]),
        4: ("\n".join(f"REM {part}" for part in re.findall(r".{1,28}(?: |$)", mit.replace("\n", " "))), [(0, "mit", 1.0)]),
        5: (f"{mit}\n\n{bsd}\n\n{mit}", [(0, "mit", 1.0), (4, "bsd", 1.0), (7, "mit", 1.0)]),
        6: ("Released under the MIT License\nand the software", [(0, "mit", 1.0)]),
        7: (far, []),
    }
    docs = spark.createDataFrame([(i, text) for i, (text, _) in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert {i: [tuple(x) for x in r.lines or ()] for i, r in got.items()} == {i: want for i, (_, want) in texts.items()}
    assert {i: r.labels for i, r in got.items()} == {1: "mit", 2: "bsd", 3: "mpl-2.0", 4: "mit", 5: "bsd,mit", 6: "mit", 7: ""}
    assert [got[i].score for i in texts] == [1, 1, 1, 1, 1, 1, 0]


def test_similar_license_notices_keep_their_own_labels(spark):
    """Notices as they stand in source files; the words around them are made up for the test."""
    texts = {
        1: ("This file is subject to the terms of the Eclipse Public License v 2.0.", "epl-2.0"),
        2: (" ".join(f"{word} {'other ' * 200}" for word in "released under the mit license".split()), ""),
        3: ("licensed under the GNU Lesser General Public License, version 3", "gpl,lgpl"),
        4: ("Licensed under the MIT license; the Apache project and version 2.0 are named here too.", "mit"),
        5: ("under the terms of the GNU Affero General Public License as published by\n * the Free Software Foundation", "agpl,gpl"),
        6: ("subject to the terms of the license of the public mozilla v 2 0", ""),
        7: ("", ""),
        8: (None, ""),
    }
    docs = spark.createDataFrame([(i, text) for i, (text, _) in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan(docs).collect()} == {i: label for i, (_, label) in texts.items()}


def test_license_notices_do_not_depend_on_line_breaks_and_can_be_given(spark):
    """Brute force over every run of words, with a notice that is made up for the test."""
    own = licenses.Notice("shared under the harbour data terms version 7", "harbour", "harbour data terms")
    rng = random.Random(5)
    words = [*own.text.split(), "x", "y", "harbour", "terms"]
    texts = [" ".join(w if rng.random() < 0.8 else rng.choice(words) for w in own.text.split() * 2) for _ in range(60)]
    texts += [" ".join(rng.choice(words) for _ in range(40)) for _ in range(60)]
    need = licenses.CONTAINMENT * len(set(own.text.split()))
    span = licenses.SPREAD * len(own.text.split())

    def holds(text):
        said = text.split()
        names = [(i, w) for i, w in enumerate(said) if w in own.text.split()]
        keys = [(names[j][0], names[j + 2][0]) for j in range(len(names) - 2) if [w for _, w in names[j : j + 3]] == own.key.split()]
        runs = [(i, set(said[i : i + span]) & set(own.text.split())) for i in range(len(said))]
        return any(len(held) >= need and i <= first and last < i + span for i, held in runs for first, last in keys)

    rows = [(2 * i, t) for i, t in enumerate(texts)] + [(2 * i + 1, t.replace(" ", "\n")) for i, t in enumerate(texts)]
    got = {r.doc_id: "harbour" in r.labels for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"), notices=[own]).collect()}
    assert got == {i: holds(t.replace("\n", " ")) for i, t in rows}
    assert 10 < sum(got.values()) < len(got) - 10


def test_license_candidates_have_enough_words_after_the_first_match(spark):
    counts = {w: 9 for text, *_ in (*licenses.PHRASES, *licenses.NOTICES) for w in text.split()}
    counts |= {"mit": 5, "any": 1, "charge": 1, "copy": 1, "forms": 1}
    whole = "released under the mit license".split()
    rows = [("whole", whole), ("late", ["any", "charge", "copy", "forms", "mit"])]
    built = licenses.templates(counts, licenses.CONTAINMENT)
    found = licenses.candidates(spark.createDataFrame(rows, "key string, known array<string>"), built, counts)
    assert {r.key for r in found.where("array_contains(ordered, 'mit')").collect()} == {"whole"}
