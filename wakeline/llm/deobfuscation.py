"""Deobfuscate addresses and numbers while tracking each character's offsets in the source text."""

import re
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Maps Cyrillic and Greek letters and some punctuation to their ASCII look-alikes.
HOMOGLYPHS = dict(
    zip(
        "авеіјкмнорстухѕԁԛԝһӏАВЕІЈКМНОРСТУХЅ" "αεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "ıɡ。·−",
        "abeijkmhopctyxsdqwhlABEIJKMHOPCTYXS" "aeikvoptuxABEZHIKMNOPTYX" "ig..-",
        strict=True,
    )
)
LOOKALIKE_LETTERS_TO_DIGITS = str.maketrans("OoIl", "0011")
# Spelled-out digits 0-9 in English, German, French and Spanish, with accents stripped.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier funf sechs sieben acht neun",
        "zero un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
AT_WORD = "(?:at|arroba|arobase)"
DOT_WORD = "(?:dot|punkt|point|punto)"
DIGIT_WORD = f"(?:{'|'.join(DIGIT_WORDS)})"
TOP_LEVEL_DOMAIN = (
    "(?:com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|nl|ru|example|test|invalid)"
)


class AlignedText(NamedTuple):
    """Text with a mapping from each character to its span in the source text."""

    text: str
    sources: np.ndarray

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return int(self.sources[start, 0]), int(self.sources[end - 1, 1])


class Transducer(NamedTuple):
    """Rewrites each match of a pattern from left to right, preserving source offsets."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, aligned: AlignedText) -> AlignedText:
        parts, sources, cursor = [], [], 0
        for match in self.pattern.finditer(aligned.text):
            if (replacement := self.output(match)) != match[0]:
                parts += [aligned.text[cursor : match.start()], replacement]
                source_span = aligned.source_span(*match.span())
                sources += [
                    aligned.sources[cursor : match.start()],
                    np.tile(source_span, (len(replacement), 1)),
                ]
                cursor = match.end()
        if not parts:
            return aligned
        return AlignedText(
            "".join(parts) + aligned.text[cursor:],
            np.concatenate([*sources, aligned.sources[cursor:]]),
        )


class CharacterFoldingTable(dict):
    """Lazily populated `str.translate` table that maps homoglyphs to ASCII and strips accents and invisible marks."""

    def __missing__(self, code_point: int) -> str:
        folded = "".join(
            map(self._fold_part, unicodedata.normalize("NFKD", chr(code_point)))
        )
        self[code_point] = folded if folded.isascii() else chr(code_point)
        return self[code_point]

    @staticmethod
    def _fold_part(character: str) -> str:
        match unicodedata.category(character):
            case "Mn" | "Me" | "Cf":
                return ""
            case "Nd":
                return str(unicodedata.decimal(character))
            case "Pd":
                return "-"
        return HOMOGLYPHS.get(character, character)

    def apply(self, text: str) -> AlignedText:
        code_points, inverse = np.unique(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), return_inverse=True
        )
        lengths = np.array(
            [len(self[code_point]) for code_point in code_points.tolist()], int
        )[inverse]
        starts = np.repeat(np.arange(len(text), dtype=np.int32), lengths)
        return AlignedText(text.translate(self), np.stack([starts, starts + 1], axis=1))


def _bracketed_pattern(word: str) -> str:
    return rf" {{0,3}}[\[({{<] {{0,3}}(?:{word}) {{0,3}}[\])}}>] {{0,3}}"


_OBFUSCATED_DOT = rf"(?:{_bracketed_pattern(DOT_WORD + r'|\.')}|\b(?: {DOT_WORD} | \. )\b|_{DOT_WORD}_)"
_OBFUSCATED_AT = rf"{_bracketed_pattern(AT_WORD + '|@')}|\b @ \b|_{AT_WORD}_"
_BARE_AT = rf"\b {AT_WORD} (?=((?:[a-z0-9-]{{1,63}}(?:\.|{_OBFUSCATED_DOT})){{1,6}}){TOP_LEVEL_DOMAIN}\b)"
_EMAIL_LOCAL_PART_HINT = re.compile(
    rf"(?:[0-9_]|\w\.\w|{_OBFUSCATED_DOT})[a-z]*\Z", re.IGNORECASE
)
_ENDS_IN_NUMBER = re.compile(
    rf"(?:[0-9+)][ -]?|\(|(?:[0-9]|{DIGIT_WORD})\.)\Z", re.IGNORECASE
)
_NUMBER_CONTINUATION = re.compile(
    rf"[ )-]{{0,2}}\(?[0-9]|\.(?:[0-9]|{DIGIT_WORD})", re.IGNORECASE
)


def _replace_bare_at(match: re.Match) -> str:
    """Replace "at" only if the context suggests an email address, so prose like "found at example.com" is kept."""
    local_part_hint = _EMAIL_LOCAL_PART_HINT.search(
        match.string, max(match.start() - 64, 0), match.start()
    )
    return (
        "@"
        if local_part_hint or re.search(_OBFUSCATED_DOT, match[1], re.IGNORECASE)
        else match[0]
    )


def _replace_spelled_digits(match: re.Match) -> str:
    """Convert digit words to digits. Keep a lone "one" or "un" unless inside a number or joined to one by a dot."""
    words = re.split("[ ,-]+", match[0].lower())
    before = _ENDS_IN_NUMBER.search(
        match.string, max(match.start() - 8, 0), match.start()
    )
    after = _NUMBER_CONTINUATION.match(match.string, match.end())
    is_dotted = any(side and "." in side[0] for side in (before, after))
    return (
        "".join(map(DIGIT_WORDS.get, words))
        if len(words) > 1 or before and after or is_dotted
        else match[0]
    )


def _compile_transducer(
    pattern: str, replacer: Callable[[re.Match], str]
) -> Transducer:
    return Transducer(re.compile(pattern, re.IGNORECASE | re.ASCII), replacer)


TRANSDUCERS = (
    _compile_transducer(_OBFUSCATED_AT, lambda _: "@"),
    _compile_transducer(_BARE_AT, _replace_bare_at),
    _compile_transducer(_OBFUSCATED_DOT, lambda _: "."),
    _compile_transducer(
        rf"\bplus (?=[0-9]|{DIGIT_WORD}\b)|\+ (?={DIGIT_WORD}\b)", lambda _: "+"
    ),
    _compile_transducer(
        rf"\b{DIGIT_WORD}\b(?:[ ,-]{{1,3}}{DIGIT_WORD}\b)*+", _replace_spelled_digits
    ),
    _compile_transducer(
        r"\b(?=[oil]{0,3}[0-9])[0-9oil]++\b",
        lambda match: match[0].translate(LOOKALIKE_LETTERS_TO_DIGITS),
    ),
)


def normalize(text: str, folding_table: CharacterFoldingTable) -> AlignedText:
    """Apply character folding and all transducers, returning the normalized text with its source offsets."""
    aligned = folding_table.apply(text)
    for transducer in TRANSDUCERS:
        aligned = transducer.apply(aligned)
    return aligned
