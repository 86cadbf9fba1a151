"""Find licence phrases and licence texts in documents.

Every two neighbouring words of a document are joined to the places where known texts have the same two. The places
of a copy lie on one diagonal: document position less template position. Votes are collected by diagonal. Neighbouring
diagonals are merged, since a word put in or left out moves the rest of a copy: a range as wide as the template slides over
them. The pairs in a range are then read in the template's order, and a find has enough of them in that order.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening or grant paragraphs of common licences, with their labels.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files, to deal in the Software without restriction",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
}

#: Short notices with their labels, for licences whose template is a long paragraph. Words like "the terms of" may stand in between.
NOTICES = {
    "under the MIT License": "mit",
    "The MIT License (MIT)": "mit",
    "under the BSD License": "bsd",
    "under the BSD 2-Clause License": "bsd",
    "under the BSD 3-Clause License": "bsd",
    "under the 2-Clause BSD License": "bsd",
    "under the 3-Clause BSD License": "bsd",
    "under the ISC License": "isc",
    "under the Mozilla Public License 2.0": "mpl-2.0",
}


def words_of(text: str) -> list[str]:
    """Words as the scan sees them: A-Z lower-cased, separated by ASCII characters that are no letters or digits."""
    return re.findall(WORD, text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  covered: float = 0.8, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence phrases and texts in each document's whole ``text``.

    A phrase has two words at least and counts at every place. A template or notice is found where ``covered`` of its word
    pairs follow each other within twice its length.

    Returns ``doc_id, n_words, n_base`` (places of phrases), ``first_word, last_word`` (smallest and largest of
    these places, words counted from 0; null without any), ``base_labels``, ``labels`` (those of templates and notices too; both
    distinct, sorted and comma-joined) and ``score`` (the largest share of a text that was covered, 0 without finds).
    A null text is an empty one. Rows alike in id and text give one row.
    """
    known = [(True, label, words_of(text)) for text, label in phrases.items()]
    known += [(False, label, words_of(text)) for label, text in templates.items()]
    known += [(False, label, words_of(text)) for text, label in notices.items()]
    places = [(i, exact, label, len(words) - 1, at, *words[at:at + 2])
              for i, (exact, label, words) in enumerate(known) for at in range(len(words) - 1)]
    grams = docs.sparkSession.createDataFrame(
        places, "id int, exact boolean, label string, pairs int, at int, a string, b string").withColumn(
        "gram", F.xxhash64("a", "b"))

    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("doc_id", F.xxhash64("text").alias("text"),
                        F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)).alias("w"))
    pairs = words.select("doc_id", "text", F.size("w").cast("long").alias("n_words"), F.posexplode_outer(
        F.arrays_zip(F.col("w").alias("x"), F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("y"))).alias("pos", "pair"))
    pairs = pairs.select("doc_id", "text", "n_words", "pos", F.col("pair.x").alias("x"), F.col("pair.y").alias("y"))
    same = (F.xxhash64("x", "y") == F.col("gram")) & (F.col("x") == F.col("a")) & (F.col("y") == F.col("b"))
    # The first pair of each document stays without a match too, so that every document is in the result.
    met = pairs.join(F.broadcast(grams), same, "left").where("id is not null or pos = 0 or pos is null")

    doc = ["doc_id", "text", "n_words"]
    diagonals = (met.groupBy(*doc, "id", "exact", "label", "pairs", (F.col("pos") - F.col("at")).alias("start"))
                 .agg(F.collect_set("at").alias("found")))
    # A longer template would only add diagonals that the filter leaves out again.
    widest = max((row[3] for row in places if not row[1]), default=0)
    nearby = F.collect_list(F.struct("start", "found")).over(
        Window.partitionBy(*doc, "id").orderBy("start").rangeBetween(0, widest))
    votes = F.when(F.col("exact"), F.size("found")).otherwise(_in_order(F.filter(nearby, lambda d: d["start"] <= F.col("start") + F.col("pairs"))))
    finds = (diagonals.withColumn("share", votes / F.col("pairs"))
             .withColumn("ok", F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(covered)))
    base, ok = F.col("ok") & F.col("exact"), F.col("ok")

    def joined(which: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return finds.groupBy(*doc).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), joined(base).alias("base_labels"),
        joined(ok).alias("labels"), F.coalesce(F.max(F.when(ok, F.col("share"))), F.lit(0.0)).alias("score")).drop("text")


def _in_order(diagonals: F.Column) -> F.Column:
    """The most of a template's word pairs on some diagonals that follow each other in template and document alike."""
    pairs = F.flatten(F.transform(diagonals, lambda d: F.transform(
        d["found"], lambda at: F.struct(at.alias("at"), (-at - d["start"]).alias("back")))))

    def longer(ends: F.Column, pair: F.Column) -> F.Column:
        """``ends`` holds the earliest document position at which a sequence of each length can end."""
        before = F.size(F.filter(ends, lambda end: end < -pair["back"]))
        return F.concat(F.slice(ends, 1, before), F.array(-pair["back"]), F.slice(ends, before + 2, F.size(ends)))

    return F.size(F.aggregate(F.array_sort(pairs), F.array().cast("array<int>"), longer))
