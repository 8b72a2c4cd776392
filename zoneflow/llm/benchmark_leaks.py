"""Benchmark questions that stand in training documents, with their own or other values.

Numbers, the units after them and names are replaced by a placeholder for their kind, so
that a question and its copy with other values read alike. Documents and questions
meet by the hash of every window of these words. Where most of a question is found,
the values are held against each other: a rewritten question gives every value one
new value throughout. All of it is column expressions, joins and aggregates.

A word that opens a sentence is a name or has its capital from its place. So texts are held
against each other in two forms: with such words as they are, which also finds copies in other
case, and with a placeholder for every capitalised word, which finds other names there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.tables import read_documents
from zoneflow.operators.dims import broadcast_bounded
from zoneflow.session import shared_dir

NUMBER = r"\p{N}+(?:[.,:/]\p{N}+)*"
# Common units of measure, time and money, as they follow a number.
UNIT = (r"(?<=#)\s?(?:%|°C|°F|€|\$|£|km/h|mph|km|cm|mm|m|kg|mg|g|ml|l|miles?|feet|foot|inch(?:es)?|pounds?|ounces?|"
        r"seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|cents?|euros?|percent)(?![\p{L}\p{N}])")
# A capitalised word inside a sentence, and any; words all in capitals are none.
INSIDE = r"\p{Lu}(?<=[\p{Ll}\p{N}#~,;:] \p{Lu})[\p{Ll}'’-]+(?!\p{L})"
NAME = r"\p{Lu}(?<!\p{L}\p{Lu})[\p{Ll}'’-]+(?:\p{Lu}[\p{Ll}'’-]+)*(?!\p{L})"


def with_template(texts: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """``texts`` with its template in two rows, ``form`` 0 and 1: ``words`` are the words in lower
    case, with placeholders for values; names are those inside sentences, or all capitalised words.
    ``plain``, ``numbered`` and ``measured`` hold the text before numbers, units and names are
    replaced. All these names but ``form`` get the prefix."""
    plain, numbered, measured, words = (prefix + x for x in ("plain", "numbered", "measured", "words"))
    split = lambda names: F.array_remove(F.split(F.lower(F.regexp_replace(measured, names, "@")), r"[^\p{L}\p{N}#~@]+"), "")
    # One projection a step, so that no step is worked out twice.
    return (texts.withColumn(plain, F.translate(F.coalesce(text, F.lit("")), "#~@", ""))
            .withColumn(numbered, F.regexp_replace(plain, NUMBER, "#"))
            .withColumn(measured, F.regexp_replace(numbered, UNIT, " ~"))
            .select("*", F.posexplode(F.array(split(INSIDE), split(NAME))).alias("form", words)))


def windows(words: Column, width: int) -> Column:
    """Hash of each ``width`` consecutive words."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - (width - 1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))


def values(start: Column, size: Column, prefix: str = "") -> list[Column]:
    """The numbers, units and names among ``size`` words of a template from ``start`` on."""
    words = F.col(prefix + "words")
    before, within = (F.array_join(x, " ") for x in (F.slice(words, 1, start), F.slice(words, start + 1, size)))
    count = lambda part, sign: F.length(part) - F.length(F.replace(part, F.lit(sign), F.lit("")))
    found = lambda text, pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # In the second form, names inside sentences are marked.
    names = F.when(F.col("form") == 0, found(F.col(prefix + "measured"), INSIDE)).otherwise(
        found(F.regexp_replace(prefix + "measured", INSIDE, "@$0"), "@?" + NAME))
    return [F.slice(every, count(before, sign) + 1, count(within, sign)) for every, sign in (
        (found(F.col(prefix + "plain"), NUMBER), "#"), (found(F.col(prefix + "numbered"), UNIT), "~"), (names, "@"))]


def find_short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items too short for a window, where all their words stand in a row in a document, in any case.

    They are matched as they are: with placeholders, a few words would match almost anything.
    """
    words = lambda text: F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    items = items.select("item_id", words(F.col("item_text")).alias("item_words")).where(F.size("item_words") > 0)
    asked = items.select("item_id", F.size("item_words").alias("size"), F.xxhash64("item_words").alias("window"))
    # Few lengths: none of these items has many words.
    sizes = [r[0] for r in asked.select("size").distinct().collect()]
    told = docs.select("doc_id", words(F.col("text")).alias("words"))
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, found double, first_word int, changed boolean")
    for size in sizes:
        there = told.select("doc_id", F.posexplode(windows(F.col("words"), size)).alias("at", "window"))
        met = there.join(broadcast_bounded(asked.where(F.col("size") == size)), "window")
        found = found.union(met.groupBy("doc_id", "item_id").agg(
            F.lit(1.0).alias("found"), F.min("at").alias("first_word"), F.lit(False).alias("changed")))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, overlap: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``overlap`` of the windows.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id, item_id,
    ``found`` (the share of the item's windows), ``first_word`` (where the item begins among
    the document's words) and ``changed`` (whether other values stand in it). Items with
    fewer than ``width`` words are found where they stand whole and unchanged (see
    :func:`find_short_items`); null or empty texts are in no pair. Repeated rows
    with one id count as one document.
    """
    shared_dir(docs.sparkSession)
    items = with_template(benchmark.select("item_id", F.col("text").alias("item_text")), "item_text", "item_")
    asked = items.select("item_id", "form", F.posexplode(windows(F.col("item_words"), width)).alias("item_at", "window"))
    told = with_template(docs.select("doc_id", "text"), "text").select("doc_id", "form", "words")
    told = told.select("doc_id", "form", F.posexplode(windows(F.col("words"), width)).alias("at", "window"))
    met = told.join(broadcast_bounded(asked), ["window", "form"])
    pairs = met.groupBy("doc_id", "item_id", "form").agg(
        F.size(F.collect_set("item_at")).alias("n"), F.mode(F.col("at") - F.col("item_at"), True).alias("first_word"))
    sizes = items.select("item_id", "form", F.size("item_words").alias("size"))
    pairs = (pairs.join(broadcast_bounded(sizes), ["item_id", "form"]).withColumn("found", F.col("n") / (F.col("size") - (width - 1)))
             .where(F.col("found") >= overlap).drop("n").checkpoint())

    # Values are compared in the few documents with a pair.
    ours = items.select("item_id", "form", F.array(*values(F.lit(0), F.size("item_words"), "item_")).alias("ours"))
    start = F.greatest("first_word", F.lit(0))
    pairs = pairs.withColumnRenamed("form", "pair_form")
    held = (with_template(docs.select("doc_id", "text").join(broadcast_bounded(pairs), "doc_id"), "text").where("form = pair_form")
            .select("doc_id", "item_id", "form", "found", "first_word", "words", F.array(*values(start, F.col("size"))).alias("theirs"))
            .join(broadcast_bounded(ours), ["item_id", "form"])
            .crossJoin(F.broadcast(items.where("form = 1").agg(F.array_distinct(F.flatten(F.collect_list("item_words"))).alias("asked_words")))))
    # A word that opens a sentence is no name if it stands in lower case elsewhere.
    ordinary = lambda word: ~word.startswith("@") & (
        F.array_contains("words", F.lower(word)) | F.array_contains("asked_words", F.lower(word)))
    bare = lambda word: F.ltrim(word, F.lit("@"))
    slots = lambda kind: F.transform(
        F.filter(F.arrays_zip(kind["ours"].alias("ours"), kind["theirs"].alias("theirs")),
                 lambda slot: (F.col("form") == 0) | ~(ordinary(slot["ours"]) | ordinary(slot["theirs"]))),
        lambda slot: F.struct(bare(slot["ours"]).alias("ours"), bare(slot["theirs"]).alias("theirs")))
    # Lists of different length can't be held against each other and rule nothing out.
    kinds = F.filter(F.arrays_zip("ours", "theirs"), lambda kind: F.size(kind["ours"]) == F.size(kind["theirs"]))
    held = held.withColumn("slots", F.transform(kinds, slots))
    # One value of the item must become one value in the document.
    steady = F.forall("slots", lambda kind: F.size(F.array_distinct(kind)) == F.size(F.array_distinct(kind["ours"])))
    changed = F.exists("slots", lambda kind: F.exists(kind, lambda slot: slot["ours"] != slot["theirs"]))
    short = items.groupBy("item_id", "item_text").agg(F.max(F.size("item_words")).alias("size")).where(F.col("size") < width)
    long = held.where(steady).withColumn("changed", changed).groupBy("doc_id", "item_id").agg(
        F.max("found").alias("found"), F.min("first_word").alias("first_word"),
        F.coalesce(F.min(F.when(F.col("form") == 1, F.col("changed"))), F.min("changed")).alias("changed"))
    return long.union(find_short_items(docs, short).select(long.columns))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return find_leaks(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
