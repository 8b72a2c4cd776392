"""Search for credentials: known forms, and strings that pass for random draws.

Passwords in assignments, access keys and long hexadecimal strings are found by
their form. Any other long run of encoding characters is put to four tests against
the letters a random generator would give in its encoding: two chi-squared tests that all
symbols are equally frequent, one by one and in groups that words fill unevenly, a runs test
on the upper and lower half of the alphabet, and a test of the correlation between neighbours.
Ordinary text and names in program code fail them, the short ones by their groups.

The shorter a string, the weaker the tests. So strings are dismissed as ordinary
by length class, each with its own false-discovery control: of those dismissed, no more
than a set share may be random. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.llm.tables import read_documents

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A run that is long enough is matched whole, as it would be without the least length.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# In fewer characters, the tests can't tell random strings from words. Looking back spares a try at every letter of a word.
RANDOM = r"(?<![\w+/=-])[\w+/=-]{16,}"
KINDS = ("assign", "access", "hex", "random")
# One of these, in lower case, stands in every assignment.
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

HEX_SYMBOLS = "0123456789abcdef"
BASE32_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# Symbols of each encoding that words and numbers use more or less often than their share; the rest form a group too.
GROUPS = {HEX_SYMBOLS: ("01234", "56789", "abc"), BASE32_SYMBOLS: ("AEINORST", "234567"),
          BASE64_SYMBOLS: ("aeilnorst", "bcdfghjkmpquvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")}

# Tenths of a power of ten that p-values are counted in, and the last such step.
STEPS = 10
LAST_STEP = 300


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Sums, maxima or the like of an array up to each element.

    Each pass takes in twice as many elements before it, so that the time grows hardly faster than the array.
    """
    def passes(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1.0)).cast("int"))
        reaches = F.transform(numbers, lambda k: F.pow(F.lit(2), k).cast("int"))
        return F.aggregate(reaches, values, lambda done, reach: F.transform(
            done, lambda x, i: F.when(i >= reach, combine(x, F.get(done, i - reach))).otherwise(x)))

    return bound(values, passes)


def matches(text: Column, pattern: str, kind: str, possible: Column | None = None) -> Column:
    """Every match of a pattern, from left to right, as (start, rank, end, kind, value), counted in code points.

    ``possible`` is a cheaper test that no text with a match fails; by default, the pattern is searched once.
    """
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,value:string>>)")

    def found(values: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values,
                             lambda gap, value: F.length(gap) + F.length(value))
        return F.zip_with(values, running(lengths, lambda a, b: a + b), lambda value, end: F.struct(
            (end - F.length(value)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind"), value.alias("value")))

    # Most texts hold no match.
    return F.when(text.rlike(pattern) if possible is None else possible,
                  bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)).otherwise(none)


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z; within a tenth of its size for any z above -1."""
    half = lambda size: 0.5 * F.exp(-0.717 * size - 0.416 * size * size)
    return bound(z, lambda z: F.when(z >= 0, half(z)).otherwise(1 - half(-z)))


def randomness(value: Column) -> Column:
    """p-value for a string being random draws from its encoding's symbols, over all four tests."""

    def battery(text: Column, symbols: str) -> Column:
        parts = F.struct(text.alias("text"), F.length(text).cast("double").alias("n"), F.split(text, "").alias("letters"))
        return bound(parts, lambda p: tests(p["text"], p["n"], p["letters"], symbols))

    def tests(text: Column, n: Column, letters: Column, symbols: str) -> Column:
        size = len(symbols)
        squares = F.aggregate(F.array_distinct(letters), F.lit(0.0),
                              lambda total, c: total + F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2)))
        normal = lambda chi, free: (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5
        uneven = normal(size * squares / n - n, size - 1)
        groups = [*GROUPS[symbols], "".join(c for c in symbols if c not in "".join(GROUPS[symbols]))]
        squares = sum((F.pow(n - F.length(F.translate(text, group, "")), F.lit(2)) / len(group) for group in groups), F.lit(0.0))
        wordlike = normal(size * squares / n - n, len(groups) - 1)
        halves = F.translate(text, symbols, "0" * (size // 2) + "1" * (size // 2))
        runs = F.length(F.regexp_replace(halves, "0+|1+", "r"))
        clustered = F.abs(runs - (n + 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (size - 1) / 2, (size * size - 1) / 12
        codes = F.transform(letters, lambda c: F.instr(F.lit(symbols), c) - 1 - middle)
        products = bound(codes, lambda codes: F.zip_with(
            codes, F.slice(codes, 2, F.size(codes)), lambda a, b: F.coalesce(a * b, F.lit(0.0))))
        correlated = F.abs(F.aggregate(products, F.lit(0.0), lambda total, x: total + x)) / (spread * F.sqrt(n - 1))
        return F.least(F.lit(1.0), 4 * F.least(upper_tail(uneven), upper_tail(wordlike), 2 * upper_tail(clustered), 2 * upper_tail(correlated)))

    def by_encoding(plain: Column) -> Column:
        return (F.when(plain.rlike("^([0-9a-f]+|[0-9A-F]+)$"), battery(F.lower(plain), HEX_SYMBOLS))
                .when(plain.rlike("^[A-Z2-7]+$"), battery(plain, BASE32_SYMBOLS))
                .otherwise(battery(F.translate(F.replace(plain, F.lit("="), F.lit("")), "-_", "+/"), BASE64_SYMBOLS)))

    return bound(F.regexp_replace(value, "=+$", ""), by_encoding)


def length_class(size: Column) -> Column:
    """Strings within a factor of about 1.4 in length share a class."""
    return F.floor(2 * F.log2(size.cast("double"))).cast("int")


def suspects(runs: Column) -> Column:
    """Of the matches of ``RANDOM``, those with a letter or digit, each with its length class and the step its p-value falls in."""
    return F.transform(F.filter(runs, lambda m: ~m["value"].rlike("^[+/_=-]+$")), lambda m: F.struct(
        m["start"].alias("start"), m["rank"].alias("rank"), m["end"].alias("end"), m["kind"].alias("kind"),
        length_class(m["end"] - m["start"]).alias("class"),
        F.least(F.lit(LAST_STEP), F.floor(-STEPS * F.log10(F.greatest(randomness(m["value"]), F.lit(1e-300))))).cast("int").alias("step")))


def dismissal_steps(docs: DataFrame, rate: float) -> dict[int, int]:
    """By length class, the p-value step from which on strings are dismissed as ordinary.

    Only counts by class and step leave the executors: a few hundred rows for any corpus.
    """
    counts = docs.select(F.explode(suspects(matches(F.col("text"), RANDOM, "random"))).alias("s")).groupBy("s.class", "s.step").count()
    steps = Window.partitionBy("class")
    at_least = F.sum("count").over(steps.orderBy(F.desc("step")))
    passed = F.pow(F.lit(10.0), -F.col("step") / STEPS) <= rate * at_least / F.sum("count").over(steps)
    found = counts.select("class", F.when(passed, F.col("step")).alias("step")).groupBy("class").agg(F.min("step").alias("step"))
    return {r["class"]: r["step"] for r in found.where("step is not null").collect()}


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """``docs`` with the column ``secrets``: (start, rank, end, kind) of every find, by start and kind.

    ``start`` and ``end`` (exclusive) count code points. ``kind`` is assign, access, hex or
    random; a random string that touches one of the others isn't listed again. ``rate``
    is the greatest share of random strings among those dismissed. Null and empty
    texts have an empty list; an existing column ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dismissed = dismissal_steps(docs.select(text.alias("text")), rate)
    limits = F.create_map(*[F.lit(x) for pair in dismissed.items() for x in pair]) if dismissed else None
    limit = lambda s: F.coalesce(limits[s["class"]], F.lit(LAST_STEP + 1)) if limits is not None else F.lit(LAST_STEP + 1)
    span = lambda m: F.struct(*[m[name].alias(name) for name in ("start", "rank", "end", "kind")])
    names = bound(F.lower(text), lambda lower: reduce(or_, [lower.contains(name) for name in ASSIGN_NAMES]))
    assigned = F.filter(matches(text, ASSIGN, "assign", names),
                        lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 8)

    def found(runs: Column) -> Column:
        # Access keys and hexadecimal strings are always part of a long run.
        within = lambda pattern, kind: matches(text, pattern, kind, F.exists(runs, lambda m: m["value"].rlike(pattern)))
        known = F.transform(F.concat(assigned, within(ACCESS, "access"), within(HEX, "hex")), span)
        drawn = F.transform(F.filter(suspects(runs), lambda s: s["step"] < limit(s)), span)
        return F.array_sort(F.concat(known, drawn))

    return without_touching(docs.withColumn("secrets", bound(matches(text, RANDOM, "random"), found)))


def without_touching(found: DataFrame) -> DataFrame:
    """Leave out random strings that touch a find of another kind.

    Sorted by start, that is one that ends after their start, or the next in line. Random strings
    don't touch each other.
    """
    is_random = lambda s: s["rank"] == KINDS.index("random")
    ends = running(F.transform("secrets", lambda s: F.when(is_random(s), 0).otherwise(s["end"])), F.greatest)
    following = F.slice(F.col("secrets"), 2, F.greatest(F.size("secrets"), F.lit(1)))
    placed = F.arrays_zip(F.col("secrets").alias("s"), ends.alias("reach"), following.alias("next"))
    free = F.filter(placed, lambda p: ~is_random(p["s"]) | ((p["reach"] <= p["s"]["start"]) & (
        p["next"].isNull() | is_random(p["next"]) | (p["next"]["start"] >= p["s"]["end"]))))
    return found.withColumn("secrets", F.when(F.exists("secrets", is_random), F.transform(free, lambda p: p["s"])).otherwise(F.col("secrets")))


def mask_secrets(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The result of :func:`find_secrets` with every find in ``text`` replaced by ``mask``; where finds overlap, one mask stands for all."""
    ends = running(F.transform("secrets", lambda s: s["end"]), F.greatest)

    def part(s: Column, done: Column) -> Column:
        gap = F.substring(F.col("text"), done + 1, s["start"] - done)
        return F.when(s["start"] >= done, F.concat(gap, F.lit(mask))).otherwise("")

    parts = F.zip_with("secrets", F.slice(F.concat(F.array(F.lit(0)), ends), F.lit(1), F.size("secrets")), part)
    rest = F.substring(F.col("text"), F.element_at(ends, -1) + 1, F.length("text"))
    masked = F.concat(F.array_join(parts, ""), rest)
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by form, and all places found."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read_documents(spark, root).select("doc_id", "text")).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
