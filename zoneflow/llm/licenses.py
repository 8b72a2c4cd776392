"""License scan by diagonal voting.

Every pair of neighbouring words of a document is hashed and joined to the places
where license texts hold the same pair. A text copied from place t of a template to
place d of a document votes for the diagonal d - t once for each of its pairs. A word
put in or left out only moves the votes to a diagonal nearby, so neighbouring diagonals
are merged before the span is checked against the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.llm.tables import read_documents
from zoneflow.operators.dims import broadcast_bounded

# Words are runs of digits, letters a-z and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names that identify a license wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Passages that authors copy into their files, often with small changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
}

# The first entry of every document's pairs, which one template entry answers, so that
# documents without any license stay in the result.
MARKER = -1


def words_of(text: Column) -> Column:
    """The words of a text, with letters A-Z in lower case and no other change."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def word_pairs(words: Column) -> Column:
    """Hash of each two neighbouring words."""
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    ahead = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(ahead, rest, lambda a, b: F.xxhash64(a, b))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  drift: int = 3, share: float = 0.7) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text), with ``n_words`` and ``places``: every
    license text found, as (first, last, label, phrase, share), by place.

    ``first`` and ``last`` are the words it spans, counted from 0. A phrase must stand
    there word for word. Of a notice, ``share`` of its word pairs must, on diagonals that
    lie at most ``drift`` words apart. Null and empty texts have no words and no places;
    repeated rows are scanned each for themselves.
    """
    spark = docs.sparkSession
    known = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    templates = (spark.createDataFrame(known, "template int, words string, label string, phrase boolean")
                 .withColumn("words", F.split("words", " ")).withColumn("pairs", F.size("words") - 1))
    entries = templates.select("template", F.posexplode(word_pairs(F.col("words"))).alias("place", "pair"))
    entries = entries.union(spark.createDataFrame([(MARKER, 0, MARKER)], "template int, place int, pair long"))

    told = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    pairs = told.select("row", "doc_id", F.size("words").alias("n_words"), F.posexplode(
        F.concat(F.array(F.lit(MARKER).cast("long")), word_pairs(F.col("words")))).alias("at", "pair"))
    place = F.col("at") - 1
    votes = pairs.join(broadcast_bounded(entries), "pair").where((F.col("at") == 0) == (F.col("template") == MARKER)).groupBy(
        "row", "doc_id", "n_words", "template", (place - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min(place).alias("first"), (F.max(place) + 1).alias("last"))
    votes = votes.join(F.broadcast(templates.select("template", "label", "phrase", "pairs")), "template", "left")
    # A single pair on a diagonal is chance, unless it is a whole phrase.
    counted = votes.where(F.col("label").isNull() | F.when(F.col("phrase"), F.col("votes") == F.col("pairs")).otherwise(F.col("votes") > 1))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(drift)
    merged = (counted.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("group", F.sum("apart").over(along))
              .groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "pairs", "group")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")))
    found = F.least(F.lit(1.0), F.col("votes") / F.greatest("pairs", F.col("last") - F.col("first")))
    place = F.struct("first", "last", "label", "phrase", found.alias("share"))
    return merged.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.when(F.col("label").isNotNull() & (found >= share), place))).alias("places")).drop("row")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    phrases = F.filter("places", lambda p: p["phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(phrases, lambda p: p["first"].cast("long"))
    return scan_licenses(read_documents(spark, root)).select(
        "doc_id", F.col("n_words").cast("long"), F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
