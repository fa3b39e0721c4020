"""Helpers for arrays of text spans: structs of `start`, `end` (in code points, exclusive) and `kind`."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat_ws,
    greatest,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wakeline.llm.expressions import let, running

REDACTED = "[REDACTED]"


def regex_matches(text: Column, pattern: str) -> Column:
    """Return `start`, `end` and `match` for each leftmost non-overlapping match.

    `pattern` must never match the empty string.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            operator.add,
        )
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )

    def add_offsets_if_matched(matches: Column) -> Column:
        return when(size(matches) > 0, add_offsets(matches)).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets_if_matched)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: Column, spans: Column, placeholder: str = REDACTED) -> Column:
    """Replace each span with `placeholder`, merging overlapping spans. `spans` must be sorted by `start`."""

    def replace_spans(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def extract_gaps(max_ends: Column) -> Column:
            starts = array_append(spans["start"], size(characters))
            return zip_with(
                max_ends,
                starts,
                lambda end, start: when(start >= end, slice_text(end, start)),
            )

        return array_join(
            let(array_prepend(running(spans["end"], greatest), 0), extract_gaps),
            placeholder,
        )

    return when(size(spans) > 0, let(split(text, ""), replace_spans)).otherwise(text)


def redact_rows(df: DataFrame, placeholder: str = REDACTED) -> DataFrame:
    """Redact `spans` from `row.text`, update `n_chars` if present, and flatten the `row` struct."""
    df = df.withColumn("text", redact(col("row.text"), col("spans"), placeholder))
    row = col("row").withField("text", col("text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("spans") > 0, length).otherwise(col("row.n_chars"))
        )
    return df.select(row.alias("row")).select("row.*")
