"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import read_rows, write_table
from wakeline.llm.personal_data import (
    find_personal_data,
    passes_luhn,
    redact_personal_data,
)
from wakeline.llm.queries import document_personal_data
from wakeline.llm.tables import DOCUMENTS

OBFUSCATED_CASES = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(AT)mail(.)example.org"),
    ("email", "jane dot doe at example dot com"),
    ("email", "jane.doe at example.com"),
    ("email", "jane @ example . com"),
    ("email", "j\u0430n\u0435@\u0435x\u0430mple.c\u03bfm"),
    ("email", "o\ufb03ce\uff20exam\u200bple\uff0ecom"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "\uff14\uff11\uff11\uff11 \u0661\u0661\u0661\u0661\u20131111 1111"),
    ("card", "4l11 1111 1I11 1111"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+49 drei null f\u00fcnf f\u00fcnf f\u00fcnf null eins vier drei"),
    ("phone", "+1 (2O2) 555-O143"),
]
NON_PII_TEXTS = [
    "Found at example.com, or meet me at one point in two days.",
    "Un chat, deux chiens et sept chevaux at 3.14 on 1.2.3.400.",
    "4111 1111 1111 1112 is no card, +1 555 no phone, and one two three no secret.",
]


def reference_pii_spans(text: str) -> list[str]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def generate_fake_identifier(rng: random.Random) -> tuple[str, str]:
    def generate_digits(count: int) -> str:
        return "".join(rng.choices("0123456789", k=count))

    card_prefix = generate_digits(15)
    identifiers = {
        "email": f"{generate_text(rng.randrange(999), 2).replace(' ', '.')}@{generate_text(rng.randrange(999), 1)}.example",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": next(
            card_prefix + check_digit
            for check_digit in "0123456789"
            if passes_luhn(card_prefix + check_digit)
        ),
        "phone": f"+{generate_digits(rng.randint(9, 11))}",
    }
    return rng.choice(list(identifiers.items()))


def obfuscate_identifier(identifier: str, rng: random.Random) -> str:
    """Randomly obfuscate separators, spell out all digits with 50% probability, then substitute random homoglyphs."""
    separator_variants = {
        "@": [" [at] ", "(at)", " {AT} ", "@"],
        ".": [" [dot] ", "(.)", " dot ", "[.]"],
        "+": ["plus ", "+"],
    }
    text = "".join(
        rng.choice(separator_variants.get(character, [character]))
        for character in identifier
    )
    if rng.random() < 0.5:
        digit_words = "zero one two three four five six seven eight nine".split()
        text = re.sub(
            "[0-9]+",
            lambda match: " ".join(digit_words[int(digit)] for digit in match[0]),
            text,
        )
    homoglyphs = {"a": "\u0430", "e": "\u0435", "o": "\u03bf", "k": "k\u200b"}
    homoglyphs |= {str(digit): chr(0xFF10 + digit) for digit in range(10)}
    return "".join(
        rng.choice([character, homoglyphs.get(character, character)])
        for character in text
    )


def test_luhn_accepts_only_correct_check_digit():
    assert [passes_luhn(f"7992739871{digit}") for digit in range(10)] == [
        digit == 3 for digit in range(10)
    ]


def test_unobfuscated_pii_report_matches_reference(spark, small_dir, tmp_path):
    fragments = [
        *"@@..._+- ()é😀a",
        "b.c",
        "1.2",
        "255.0",
        "256",
        "0007",
        "4111",
        "1111",
        "+1 202",
        "555-0143",
    ]
    texts = [row["text"] for row in read_rows(small_dir, DOCUMENTS)]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(1500)
    ]
    data_dir = write_table(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    report = collect_sorted_by_id(document_personal_data(spark, data_dir))
    for row, text in zip(report, texts, strict=True):
        expected_spans = ",".join(reference_pii_spans(text))
        counts = map(expected_spans.count, ("email", "ip", "card", "phone"))
        assert row[1:6] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            row.spans == expected_spans
            if row.doc_id < 200
            else set(reference_pii_spans(text)) <= set(row.spans.split(","))
        )
    assert all(any(row[column] for row in report[200:]) for column in range(1, 5))


def test_detects_obfuscated_pii_at_original_offsets(spark):
    prefix = "\ufb01ne 😀 cafe\u0301\u200b: "
    suffix = " – end"
    texts = [
        prefix + obfuscated + suffix for _, obfuscated in OBFUSCATED_CASES
    ] + NON_PII_TEXTS
    expected = [
        [(len(prefix), len(prefix + obfuscated), kind, True)]
        for kind, obfuscated in OBFUSCATED_CASES
    ]
    assert [
        row.spans
        for row in collect_sorted_by_id(find_personal_data(documents(spark, texts)))
    ] == expected + [[]] * len(NON_PII_TEXTS)


def test_detects_randomly_obfuscated_identifiers_at_injected_offsets(spark):
    rng, texts, expected = random.Random(0), [], []
    for seed in range(300):
        text, spans = "", []
        for kind, identifier in (generate_fake_identifier(rng) for _ in range(3)):
            text += f"{generate_text(seed, 4, 'mu')}: "
            obfuscated = obfuscate_identifier(identifier, rng)
            spans.append((len(text), len(text + obfuscated), kind))
            text += f"{obfuscated}; "
        texts.append(text)
        expected.append(spans)
    for text, spans, row in zip(
        texts,
        expected,
        collect_sorted_by_id(find_personal_data(documents(spark, texts))),
        strict=True,
    ):
        injected_spans = {f"{kind}:{start}:{end}" for start, end, kind in spans}
        assert {
            f"{span.kind}:{span.start}:{span.end}" for span in row.spans
        } == injected_spans | set(reference_pii_spans(text))


def test_detects_pii_after_long_and_repetitive_text(spark):
    prefixes = [
        generate_text(1, 100_000),
        "a" * 300_000,
        "1" * 300_000 + ".1.1.1",
        " " * 300_000,
        "one " * 50_000,
        "a@" * 100_000,
    ]
    actual = collect_sorted_by_id(
        find_personal_data(
            documents(spark, [f"{prefix}; a@b.c" for prefix in prefixes])
        )
    )
    assert [row.spans for row in actual] == [
        [(len(prefix) + 2, len(prefix) + 7, "email", False)] for prefix in prefixes
    ]


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark, "to 1.2.3.4@example.com")
    spans = [(3, 22, "email", False), (3, 10, "ip", False)]
    assert collect_sorted_by_id(find_personal_data(docs_df)) == [
        (1, []),
        (2, []),
        (3, []),
        (4, spans),
        (4, spans),
        (None, spans),
    ]
    redacted_df = redact_personal_data(docs_df)
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        None,
        "",
        " \n\t",
    ] + ["to [REDACTED]"] * 3
    assert collect_sorted_by_id(
        redacted_df.drop("text", "n_chars")
    ) == collect_sorted_by_id(docs_df.drop("text", "n_chars"))
    assert find_personal_data(docs_df.limit(0)).isEmpty()
