"""License texts and notices in documents, by diagonal voting.

Every run of four words of every document is hashed and joined to the positions
where the license templates hold the same four words. A copy of a template gives
many matches with the same distance between both positions, its diagonal. Votes
are counted per diagonal; neighbouring diagonals (words put in or left out) are
merged; a merged span counts if it holds most of the template within about its
length. Everything is a Spark expression, join or aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.storage import saved, table

GRAM = 4
GAP = 3
COVERED = 0.7

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices and opening passages of licenses, by label.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so"""),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", """you may not use this file except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0"""),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
     Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
     any later version"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
]

_GRAMS = f"""transform(if(size(words) >= {GRAM}, sequence(0, size(words) - {GRAM}), array()),
                       i -> xxhash64({', '.join(f'words[i + {j}]' for j in range(GRAM))}))"""


def _words(text: str) -> F.Column:
    """Words of ASCII letters, digits and anything outside ASCII, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _template_positions(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    rows = [(i, label, text) for i, (label, text) in enumerate(templates)]
    return (spark.createDataFrame(rows, "template int, label string, text string")
            .select("template", "label", _words("text").alias("words"))
            .select("template", "label", (F.size("words") - GRAM + 1).alias("grams"), F.posexplode(F.expr(_GRAMS)).alias("template_at", "gram")))


def license_spans(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Where the texts of ``docs`` (``doc_id``, ``text``) hold a template.

    Returns a row per span: ``doc_id``, ``template`` (its number), ``label``,
    ``first_word``, ``last_word`` and ``covered``, the share of the template's
    four-word runs found in the span (0.7 or more). NULL and empty texts have no
    spans; rows that share a doc_id share their spans.
    """
    known = F.broadcast(_template_positions(docs.sparkSession, templates))  # a fixed few hundred rows
    votes = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), _words("text").alias("words"))
             .select("doc_id", F.posexplode(F.expr(_GRAMS)).alias("at", "gram")).join(known, "gram")
             .groupBy("doc_id", "template", "label", "grams", (F.col("at") - F.col("template_at")).alias("diagonal"))
             .agg(F.min("at").alias("first_word"), F.max("at").alias("last"), F.collect_set("template_at").alias("found")))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > GAP, F.lit(True))
    return (votes.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(along))
            .groupBy("doc_id", "template", "label", "grams", "span")
            .agg(F.min("first_word").cast("long").alias("first_word"), (F.max("last") + GRAM - 1).cast("long").alias("last_word"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))
            .withColumn("covered", F.col("found") / F.col("grams"))
            .where((F.col("covered") >= COVERED) & (F.col("last_word") - F.col("first_word") < 2 * (F.col("grams") + GRAM)))
            .select("doc_id", "template", "label", "first_word", "last_word", "covered"))


def _places() -> F.Column:
    """Starts and labels of all phrases among ``words``."""
    tests = [(" and ".join(f"get(words, i + {j}) = '{w}'" for j, w in enumerate(phrase.split())), label, len(phrase.split()))
             for phrase, label in PHRASES.items()]
    label = "case " + " ".join(f"when {test} then '{name}'" for test, name, _ in tests) + " end"
    return F.expr(f"""if(array_contains(words, 'license'),
        filter(transform(sequence(0, size(words) - 1), i -> struct(i as at, {label} as label)), p -> p.label is not null),
        array())""")


def license_labels(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licenses that each document of ``docs`` (``doc_id``, ``text``) names or holds.

    Returns one row per input row: ``doc_id``; ``n_words``; ``n_base``,
    ``first_word`` and ``last_word``, the number of places of a license phrase
    and the starts of the first and last one (NULL without any);
    ``base_labels`` from these phrases and ``labels`` from template spans as
    well (distinct, sorted, comma-joined, empty if none); ``score``, the largest
    covered share of a template, or 0.5 for a phrase alone, or 0.
    """
    facts = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _words("text").alias("words"))
                  .select("doc_id", F.size("words").cast("long").alias("n_words"), _places().alias("places"))
                  .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                          F.array_min("places.at").cast("long").alias("first_word"),
                          F.array_max("places.at").cast("long").alias("last_word"),
                          F.array_sort(F.array_distinct("places.label")).alias("base")), "phrases")
    spans = (license_spans(docs, templates).groupBy("doc_id")
             .agg(F.collect_set("label").alias("more"), F.max("covered").alias("covered")))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return (facts.join(spans, "doc_id", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("base", more)), ",").alias("labels"),
                    F.greatest(F.coalesce("covered", F.lit(0.0)), F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document."""
    return license_labels(table(spark, root, "documents"))
