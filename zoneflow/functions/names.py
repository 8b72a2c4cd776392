"""Name cleaning and name similarity.

Two scores rate how alike a zone name and a district name are, 0 to 100:

* the edit score, ``round(100 * (1 - d / L))`` with ``d`` the Levenshtein
  distance and ``L`` the longer length;
* the word score compares word by word, so that reordered words cost nothing
  and extra words little.

Both are native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: any Unicode white space at either end.
_OUTER_SPACE = r"(?U)^\s+|\s+\z"


def strip_space(text: Column) -> Column:
    """Outer white space (any Unicode white space, tabs included) removed."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def clean_name(name: Column) -> Column:
    """Outer white space removed, then lower-cased."""
    return F.lower(strip_space(name))


def edit_score(a: Column, b: Column) -> Column:
    """``round(100 * (1 - levenshtein / longer length))``, halves up; 100 for equal names.

    Computed in integers as ``floor((200 * (L - d) + L) / (2 * L))`` so that an
    exact half always rounds up, with no floating-point error at the boundary.
    """
    longer = F.greatest(F.length(a), F.length(b))
    same = F.lit(200) * (longer - F.levenshtein(a, b)) + longer
    return F.when(a == b, F.lit(100)).otherwise(F.floor(same / (F.lit(2) * longer)).cast("int"))


# Shares of the two directions in the word score. The name that is better covered by the
# other counts most, so extra words on one side cost little, yet they do cost.
BETTER_COVERED = 0.75
WORSE_COVERED = 0.25


def name_words(name: Column) -> Column:
    """Lower-case words of a name: runs of letters and digits."""
    return F.filter(F.split(F.lower(name), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _coverage(words: Column, others: Column) -> Column:
    """Share of the letters of ``words`` found again in ``others``.

    Every word counts with its length times its likeness to the closest word
    of the other name, one minus the edit distance over the longer length.
    """
    def found(word: Column) -> Column:
        likeness = F.transform(others, lambda other: 1 - F.levenshtein(word, other)
                               / F.greatest(F.length(word), F.length(other)))
        return F.length(word) * F.array_max(likeness)

    letters = F.aggregate(words, F.lit(0), lambda total, word: total + F.length(word))
    return F.aggregate(F.transform(words, found), F.lit(0.0), lambda total, part: total + part) / letters


def word_score(a: Column, b: Column) -> Column:
    """Similarity of two names by their words, 0 to 100, whatever the order of the words.

    Each name is rated by how much of it the other one covers; the better
    covered name weighs :data:`BETTER_COVERED`, the other
    :data:`WORSE_COVERED`. Null names and names without a word score 0.
    """
    words_a, words_b = name_words(a), name_words(b)
    there, back = _coverage(words_a, words_b), _coverage(words_b, words_a)
    score = BETTER_COVERED * F.greatest(there, back) + WORSE_COVERED * F.least(there, back)
    return (F.when((F.size(words_a) > 0) & (F.size(words_b) > 0), F.round(100 * score).cast("int"))
            .otherwise(F.lit(0)))
