"""Column expressions over words and spans whose cost is proportional to the text length."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    call_function,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Use the slower `translate` only when `lower` could also change non-ASCII characters."""
    needs_translate = (octet_length(text) > length(text)) & text.rlike(
        r"[^\x00-\xBF\xDF-\xFF\p{Ll}\p{Lo}\p{P}]"
    )
    return when(
        needs_translate, translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(lower(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a higher-order array function."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def word_ngrams(words: Column, n: int) -> Column:
    """Return the n-gram starting at each word as a struct (`word0`, `word1`, ...), padded with nulls at the end."""
    return arrays_zip(
        *(
            F.slice(words, offset + 1, size(words)).alias(f"word{offset}")
            for offset in range(n)
        )
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative operation.

    Each step doubles the range covered by an element. This avoids appending, which would copy the array every time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def build_steps(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(values, lambda array: aggregate(build_steps(array), array, scan_step))
