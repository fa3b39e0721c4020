"""Detect plain and obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run twice: on the original text and on the normalized text (`deobfuscation`). Matches found only in
the second pass are mapped back to source offsets and flagged as `disguised`.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from wakeline.llm.batches import map_texts
from wakeline.llm.deobfuscation import (
    DIGIT_WORD,
    DOT_WORD,
    TOP_LEVEL_DOMAIN,
    CharacterFoldingTable,
    normalize,
)
from wakeline.llm.spans import REDACTED, redact_rows

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind does not change the matches, but avoids retrying at every position in a long run of characters.
_EMAIL_AT_BOUNDARY = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# After character folding, text must match this pattern for any transducer or detector to produce a result.
_PII_PREFILTER_PATTERN = rf"(?i)[0-9@_\[({{<]| \. | {DOT_WORD} |\.{TOP_LEVEL_DOMAIN}\b|\b{DIGIT_WORD}[ ,.)-]{{1,3}}{DIGIT_WORD}\b"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "disguised": pa.bool_(),
        }
    )
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the PII `spans` (`start`, `end`, `kind`, `disguised`) in each full text.

    For each kind, the leftmost non-overlapping matches are validated and invalid ones are dropped: IP octets must
    be at most 255, card numbers need 12 to 19 digits and a valid Luhn checksum, and phone numbers need 9 to 15
    digits. Spans are sorted by start, then by `PII_KINDS` order, then by end.

    Null or empty text has no spans. Every input row produces a result, including duplicates and rows with a null
    id. Empty input produces empty output. Other columns are ignored.
    """
    return docs.select("doc_id", _pii_spans_column())


def redact_personal_data(docs: DataFrame, placeholder: str = REDACTED) -> DataFrame:
    """Return all rows with the `find_personal_data` spans redacted in `text`, updating `n_chars` if present."""
    return redact_rows(
        docs.select(struct("*").alias("row"), _pii_spans_column()), placeholder
    )


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _pii_spans_column() -> Column:
    folding_table = CharacterFoldingTable()

    def find_pii_spans(batch: pa.Array) -> pa.Array:
        texts = batch.fill_null("").to_pylist()
        folded = pa.array(
            [
                text if text.isascii() else text.translate(folding_table)
                for text in texts
            ],
            pa.string(),
        )
        candidate_mask = pc.match_substring_regex(
            folded, _PII_PREFILTER_PATTERN
        ).to_pylist()
        return pa.array(
            [
                _find_spans(text, folding_table) if is_candidate else []
                for text, is_candidate in zip(texts, candidate_mask)
            ],
            _SPANS_TYPE,
        )

    result_type = (
        "array<struct<start: int, end: int, kind: string, disguised: boolean>>"
    )
    return map_texts(find_pii_spans, result_type, "text").alias("spans")


def _find_spans(
    text: str, folding_table: CharacterFoldingTable
) -> list[tuple[int, int, str, bool]]:
    plain_spans = {(*match.span(), kind) for kind, match in _detect_pii(text)}
    normalized = normalize(text, folding_table)
    deobfuscated_spans = set()
    if normalized.text != text:
        deobfuscated_spans = {
            (*normalized.source_span(*match.span()), kind)
            for kind, match in _detect_pii(normalized.text)
        }
    sorted_spans = sorted(
        plain_spans | deobfuscated_spans,
        key=lambda span: (span[0], PII_KINDS.index(span[2]), span[1]),
    )
    return [(*span, span not in plain_spans) for span in sorted_spans]


def _detect_pii(text: str) -> Iterator[tuple[str, re.Match]]:
    position, has_at_sign = 0, "@" in text
    while has_at_sign and (
        match := _EMAIL.match(text, position)
        or _EMAIL_AT_BOUNDARY.search(text, position)
    ):
        position = match.end()
        yield "email", match
    for match in _IP.finditer(text):
        if all(
            not octet[:-3].strip("0") and int(octet[-3:]) <= 255
            for octet in match[0].split(".")
        ):
            yield "ip", match
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits):
            yield "card", match
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match)) <= 15:
            yield "phone", match


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])
