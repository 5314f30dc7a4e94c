"""License notices in texts: fixed phrases and an exact set-similarity join.

A text matches a license template if some stretch of it contains most of the
template's different words. Checking every stretch against every template is
avoided by the usual filters of set-similarity joins, which lose no match.
All words of the templates are put in one order, rarest in the corpus first.
A template that must share o of its n words with a stretch shares one of its
first n - o + 1, so only stretches with such a word are looked at; they must
have at least o template words; and the first shared word must leave
enough words after it on both sides.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.text import letter_words, row_key
from feedgate.operators.attach import broadcast_if_small
from feedgate.sources.staging import stage

#: Phrases that name a license, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Openings of the public notices by which works state their license.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}
#: What tells a license from its relatives: the words that must stand together near a template's other words.
TELLING = {
    "gpl-2.0": "version 2",
    "gpl-3.0": "version 3",
    "mpl-2.0": "mozilla public license",
    "cc-by-4.0": "attribution 4 0",
    "cc-by-sa-4.0": "attribution sharealike 4 0",
}


def template_table(spark: SparkSession, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """(label, words): the different words of each template."""
    rows = spark.createDataFrame(list(templates.items()), "label string, text string")
    return rows.select("label", F.array_distinct(letter_words("text")).alias("words")).where(F.size("words") > 0)


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, containment: float = 0.9, telling: dict[str, str] = TELLING) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words, places, phrase_labels, template_labels, score.

    ``places`` are the word positions where a phrase starts. A template is
    found if a stretch of the text, twice as long as the longest template,
    holds at least ``containment`` of its different words, and the words
    that ``telling`` names for it next to each other. ``score`` is the
    largest containment that reached the threshold, 1 for a phrase, else 0.
    Null and empty texts have no words and no labels. Every row is judged by
    its own text, also without a doc_id or with one that other rows have.
    """
    known = [(r["label"], r["words"]) for r in template_table(docs.sparkSession, templates).collect()]
    span = max((len(text.split()) for text in templates.values()), default=1) * 2
    vocabulary = sorted({w for _, words in known for w in words})
    words = docs.select(row_key().alias("row"), letter_words("text").alias("words"))
    listed = lambda some: F.array(*map(F.lit, some)).cast("array<string>")
    seen = words.select(F.explode(F.array_intersect(listed(vocabulary), "words")).alias("word")).groupBy("word").count().collect()
    counts = {r["word"]: r["count"] for r in seen}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    place = {w: i for i, w in enumerate(order)}

    prefixes, sets = [], []
    for label, own in known:
        own = sorted(own, key=place.__getitem__)
        needed = max(1, math.ceil(containment * len(own) - 1e-9))
        sets.append((label, own, needed))
        prefixes += [(w, label, i, len(own), needed) for i, w in enumerate(own[: len(own) - needed + 1])]
    rare = sorted({p[0] for p in prefixes})

    starts = {}
    for phrase, label in phrases.items():
        starts.setdefault(phrase.split()[0], []).append((phrase.split()[1:], label))

    def phrase_at(w, i):
        found = F.lit(None).cast("string")
        for first, rest in starts.items():
            for others, label in rest:
                same = w == first
                for k, other in enumerate(others, 1):
                    same = same & (F.get("words", i + k) == other)
                found = F.when(same, F.lit(label)).otherwise(found)
        return F.when(w.isin(list(starts)) & found.isNotNull(), F.struct(i.cast("bigint").alias("at"), found.alias("label")))

    # Stretches overlap by half, so that a notice shorter than half a stretch lies whole in one.
    numbers = F.array_distinct(F.flatten(F.transform(
        F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), i))),
        lambda i: F.array(F.greatest(F.floor(i / span) - 1, F.lit(0)), F.floor(i / span)),
    )))
    needs = {label: f" {words} " for label, words in telling.items() if label in templates}
    missing = lambda text: F.array_compact(F.array(*[F.when(~text.contains(words), label) for label, words in needs.items()])) if needs else listed([])

    def stretch(b):
        own = F.slice("words", (b * span + 1).cast("int"), 2 * span)
        return F.struct(F.array_intersect(listed(order), own).alias("stretch"), missing(F.concat(F.lit(" "), F.array_join(own, " "), F.lit(" "))).alias("untold"))

    only_with = lambda some, found, kind: F.when(F.arrays_overlap("words", listed(some)), found).otherwise(F.array().cast(kind))
    scanned = words.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        only_with(starts, F.array_compact(F.transform("words", phrase_at)), "array<struct<at:bigint,label:string>>").alias("phrases"),
        only_with(rare, F.transform(numbers, stretch), "array<struct<stretch:array<string>,untold:array<string>>>").alias("stretches"),
    )
    scanned = stage(scanned, "license-scan")

    spark = docs.sparkSession
    index = spark.createDataFrame(prefixes, "word string, label string, i int, size int, needed int")
    own = spark.createDataFrame(sets, "label string, own array<string>, needed int").drop("needed")
    stretches = scanned.select("row", F.explode(F.array_distinct("stretches")).alias("s")).select("row", "s.*")
    tokens = stretches.select("row", "stretch", "untold", F.posexplode("stretch").alias("j", "word"))
    pairs = tokens.join(broadcast_if_small(index), "word").where(~F.array_contains("untold", F.col("label"))).where(F.least(F.col("size") - F.col("i"), F.size("stretch") - F.col("j")) >= F.col("needed"))
    pairs = pairs.join(broadcast_if_small(own), "label").withColumn("shared", F.size(F.array_intersect("own", "stretch"))).where("shared >= needed")
    matches = pairs.groupBy("row").agg(F.array_sort(F.collect_set("label")).alias("template_labels"), F.max(F.col("shared") / F.col("size")).alias("best"))

    rows = scanned.select("row", "n_words", "phrases").join(matches, "row", "left")
    return rows.select(
        "row.doc_id",
        "n_words",
        F.transform("phrases", lambda p: p["at"]).alias("places"),
        F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"]))).alias("phrase_labels"),
        F.coalesce("template_labels", F.array().cast("array<string>")).alias("template_labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
