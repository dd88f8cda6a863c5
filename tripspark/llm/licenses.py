"""License notices found by an exact set-similarity join with templates.

Template words are ordered from rare to frequent over the whole corpus. A text
that holds at least the required share of a template's words must hold one of
its first few words in that order (prefix filter), enough template words in all
(length filter) and enough of them after the first match (positional filter).
Only documents that pass are read again, to locate the notice: a run of words
that holds the template's key phrase and the required share of its words. Line
breaks do not matter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm.common import likely_among, read_documents, stored, text_key

#: Everything but digits, lower-case letters and characters beyond ASCII separates words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose words must stand next to each other, and the label each gives.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))


class Notice(NamedTuple):
    """Usual wording of a license notice, its label, and the phrase that no notice of another license has."""

    text: str
    label: str
    key: str


#: Sentences that license notices and the headers of source files use.
NOTICES = (
    Notice("licensed under cc by nc 4 0", "cc-by-nc-4.0", "cc by nc"),
    Notice("licensed under a creative commons attribution 4 0 international license", "creative-commons", "creative commons attribution"),
    Notice("licensed under the gnu general public license version 3", "gpl-3.0", "gnu general public license"),
    Notice("under the terms of the gnu general public license as published by the free software foundation", "gpl", "gnu general public license"),
    Notice("licensed under the gnu lesser general public license", "lgpl", "gnu lesser general public license"),
    Notice(
        "under the terms of the gnu lesser general public license as published by the free software foundation",
        "lgpl",
        "gnu lesser general public license",
    ),
    Notice(
        "under the terms of the gnu affero general public license as published by the free software foundation",
        "agpl",
        "gnu affero general public license",
    ),
    Notice("licensed under the apache license version 2 0", "apache-2.0", "apache license"),
    Notice("released under the mit license", "mit", "mit license"),
    Notice("licensed under the mit license", "mit", "mit license"),
    Notice(
        "permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", "granted free of charge"
    ),
    Notice(
        "redistribution and use in source and binary forms with or without modification are permitted", "bsd", "source and binary forms"
    ),
    Notice("subject to the terms of the mozilla public license v 2 0", "mpl-2.0", "mozilla public license"),
    Notice("made available under the terms of the eclipse public license 2 0", "epl-2.0", "eclipse public license"),
    Notice("subject to the terms of the eclipse public license v 2 0", "epl-2.0", "eclipse public license"),
    Notice(
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "isc",
        "with or without fee",
    ),
    Notice("this is free and unencumbered software released into the public domain", "unlicense", "free and unencumbered software"),
    Notice("distributed under the boost software license version 1 0", "bsl-1.0", "boost software license"),
)

#: Share of a notice's distinct words that a run of words must hold.
CONTAINMENT = 0.9

#: A run has at most so many times the words of the notice: comment marks, tags and names may stand between them.
SPREAD = 2


def license_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN), lambda w: w != "")


class Template(NamedTuple):
    """A phrase or notice as the join uses it; ``ordered`` runs from rare to frequent words."""

    number: int
    label: str
    phrase: bool
    key: list[str]
    ordered: list[str]
    need: int
    span: int
    prefix: list[str]


def templates(counts: dict[str, int], containment: float, notices: Sequence[Notice] = NOTICES) -> list[Template]:
    """The phrases and ``notices``, with words ordered by their ``counts``."""
    out = []
    for text, label, key in (*((text, label, None) for text, label in PHRASES), *notices):
        said = text.split()
        ordered = sorted(set(said), key=lambda w: (counts.get(w, 0), w))
        need = len(ordered) if key is None else math.ceil(containment * len(ordered) - 1e-9)
        span = len(said) if key is None else SPREAD * len(said)
        out.append(Template(len(out), label, key is None, (key or text).split(), ordered, need, span, ordered[: len(ordered) - need + 1]))
    return out


def candidates(rows: DataFrame, built: list[Template], counts: dict[str, int]) -> DataFrame:
    """Pairs of a text and a template that pass the prefix, length and positional filters.

    With the words of both from rare to frequent, the first common word of a
    pair is followed by all others, so both sides must have enough words from there on.
    """
    index = rows.sparkSession.createDataFrame(
        [(word, at, *t[:7]) for t in built for at, word in enumerate(t.prefix)],
        "word string, at int, template int, label string, phrase boolean, key_words array<string>, ordered array<string>, need int, span int",
    )
    order = F.array(*[F.lit(w) for w in sorted({w for t in built for w in t.ordered}, key=lambda w: (counts.get(w, 0), w))])
    return (
        rows.select("key", F.array_intersect(order, "known").alias("known"))
        .select("key", "known", F.posexplode("known").alias("place", "word"))
        .join(F.broadcast(index), "word")
        .where(F.least(F.size("ordered") - F.col("at"), F.size("known") - F.col("place")) >= F.col("need"))
    )


def located(pairs: DataFrame) -> DataFrame:
    """``pairs`` of a template and a text with ``runs``: where the text holds the template.

    ``seen`` has the text's words that any template uses, with line and place,
    and ``names`` the same words alone. Around each key phrase (other words may
    stand in between, but none that a template uses) the run that holds most of
    the template's words counts; of equals, the last to start. The words of a
    PHRASES entry must stand next to each other.
    """
    steps = {
        "hits": "filter(if(size(names) >= size(key_words), sequence(0, size(names) - size(key_words)), array()),"
        " i -> names[i] = key_words[0] and slice(names, i + 1, size(key_words)) = key_words"
        " and seen[i + size(key_words) - 1].place - seen[i].place < span)",
        "windows": "transform(hits, i -> struct(seen[i].place as first, seen[i + size(key_words) - 1].place as last,"
        " filter(slice(seen, greatest(i - span, 0) + 1, 2 * span + size(key_words)), y -> array_contains(ordered, y.word)) as near))",
        "best": "transform(windows, w -> array_max(transform(filter(w.near, s -> s.place <= w.first and w.last < s.place + span),"
        " s -> struct(size(array_distinct(filter(w.near, y -> y.place >= s.place and y.place < s.place + span).word)) as held,"
        " s.place as place, s.line as line))))",
        "runs": "array_distinct(filter(best, x -> x.held >= need))",
    }
    for name, step in steps.items():
        pairs = pairs.withColumn(name, F.expr(step))
    return pairs.drop("hits", "windows", "best")


def scan(docs: DataFrame, containment: float = CONTAINMENT, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """License findings of every row of ``docs``, for the usual ``notices`` or a caller's own.

    Returns doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score and ``lines`` (number of the first line, label and containment of each
    notice, which may go on over further lines). A null text has no words.
    Findings depend on id and text only, so repeated rows get equal results. ``score`` is the best containment found, else 0.
    """
    source = docs.select(F.col("doc_id"), F.col("text"), text_key().alias("key"))
    used = sorted({w for text, *_ in (*PHRASES, *notices) for w in text.split()})
    rows = stored(
        source.withColumn("words", license_words(F.col("text"))).select(
            "doc_id", "key", F.size("words").cast("long").alias("n_words"), F.array_intersect("words", F.array(*map(F.lit, used))).alias("known")
        ),
        "license-words",
    )
    counts = dict(rows.select(F.explode("known").alias("word")).groupBy("word").count().collect())
    built = templates(counts, containment, notices)
    matched = (
        candidates(rows, built, counts)
        .where((F.size(F.array_intersect("known", "ordered")) >= F.col("need")) & (F.size(F.array_except("key_words", "known")) == 0))
        .select("key", "template", "label", "phrase", "key_words", "ordered", "need", "span")
        .distinct()
    )
    lines = F.transform(
        F.split(F.lower(F.col("text")), "\n", -1),
        lambda line, at: F.transform(F.filter(F.split(line, BETWEEN), lambda w: w != ""), lambda w: F.struct(w.alias("word"), at.alias("line"))),
    )
    placed = F.transform(F.flatten(lines), lambda x, at: F.struct(x["word"].alias("word"), x["line"].alias("line"), at.alias("place")))
    texts = (
        likely_among(source, matched.select("key").distinct(), "key")
        .select("key", F.filter(placed, lambda x: x["word"].isin(used)).alias("seen"))
        .dropDuplicates(["key"])
        .withColumn("names", F.col("seen.word"))
    )
    places = F.when(F.col("phrase"), F.col("runs.place")).otherwise(F.array().cast("array<int>"))
    notes = F.expr("if(phrase, array(), transform(runs, x -> struct(x.line as line, label as label, x.held / size(ordered) as containment)))")
    found = (
        located(matched.join(texts, "key"))
        .where(F.size("runs") > 0)
        .select("key", "label", "phrase", places.alias("places"), notes.alias("lines"))
        .groupBy("key")
        .agg(
            F.sum(F.size("places")).cast("long").alias("n_base"),
            F.min(F.array_min("places")).cast("long").alias("first_word"),
            F.max(F.array_max("places")).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max(F.when(F.col("phrase"), F.lit(1.0)).otherwise(F.array_max("lines.containment"))).alias("score"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines"),
        )
    )
    return rows.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        "lines",
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan(read_documents(spark, data_dir))
