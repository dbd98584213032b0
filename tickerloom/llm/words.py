"""Spark column expressions for words, defined as runs of characters between ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split a text into an array of words. Null gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used in an array lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def shingle_hashes(words: Column, size: int) -> Column:
    """Return a 64-bit hash for each shingle of ``size`` consecutive words, in order."""

    def hash_shingles(word_array: Column) -> Column:
        start_words = F.slice(
            word_array, 1, F.greatest(F.size(word_array) - size + 1, F.lit(0))
        )
        return F.transform(
            start_words,
            lambda _, i: F.xxhash64(*(word_array[i + n] for n in range(size))),
        )

    return bind_once(words, hash_shingles)


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate a text after its first ``max_words`` words."""
    max_words = max_words.cast("int")
    return F.array_join(
        F.slice(F.split(text, F.lit(r"(?<=\S)(?=\s)"), max_words + 1), 1, max_words), ""
    )
