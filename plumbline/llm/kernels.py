"""What the operators that run Python share: bounded Arrow batches and character classes."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.text import null_to_empty
from plumbline.runtime import set_defaults

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

#: The kinds of character. Those up to ``MARK`` make up words.
LOWER, UPPER, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(7)

# Unicode general categories, or their first letters. Letters without case count as lower case.
_CHAR_CLASS_BY_CATEGORY = {
    "Lu": UPPER,
    "Lt": UPPER,
    "L": LOWER,
    "M": MARK,
    "N": DIGIT,
    "Z": SPACE,
}
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”„«»¿¡、。，"


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, unless the session does. The setting changes no result.

    Spark's default of 10,000 rows suits narrow tables. That many documents, and the arrays derived
    from them, take hundreds of megabytes in every Python worker.
    """
    set_defaults(spark, {_BATCH_BYTES_CONFIG_KEY: BATCH_BYTES})


def sanitize_text(text: Column | str) -> Column:
    """Text that Python can read: null is empty, and broken UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def map_column(
    kernel: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply ``kernel`` to ``values``, one bounded batch at a time."""
    limit_arrow_batch_bytes(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        return kernel(batch)

    apply.__name__ = kernel.__name__
    return F.arrow_udf(apply, result_type)(values)


def iter_rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of all batches, row by row."""
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names))


def record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A batch of the given rows, possibly none."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def code_points(text: str) -> np.ndarray:
    """A text as an array of its code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point, one byte each."""
    categories = [
        unicodedata.category(chr(point)) for point in range(sys.maxunicode + 1)
    ]
    kind_of = {
        name: _CHAR_CLASS_BY_CATEGORY.get(
            name, _CHAR_CLASS_BY_CATEGORY.get(name[0], SYMBOL)
        )
        for name in set(categories)
    }
    kinds = np.fromiter(map(kind_of.get, categories), np.uint8)
    kinds[code_points("\t\n\x0b\x0c\r")] = SPACE
    kinds[code_points(_PROSE_PUNCTUATION)] = PUNCTUATION
    return kinds
