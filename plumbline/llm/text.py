"""Text column expressions that use only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII whitespace characters that separate words.
WHITESPACE = " \t\n\x0b\x0c\r"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def remove_whitespace(text: Column | str) -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, null_to_empty(text)
    )


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points that match a regex character class, given without brackets."""
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark re-evaluates an expression inside a lambda for every element. An array that a lambda
    indexes must therefore be bound first, or the cost is quadratic in the length of the text.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive column in a generator so Spark cannot inline it wherever it is used."""
    return F.explode(F.array(value))
