"""Turning texts into token ids with a published `tokenizers` file."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wakeline.llm.words import text_bytes

ID_TYPE = np.dtype("<u4")
# Together these bound the memory that a worker spends on remembered words, to about 70 MB.
MAX_CACHED_WORDS = 2**19
MAX_CACHED_WORD_BYTES = 20
WORDS_PER_CALL = 96

_BYTES = np.arange(256)
_VISIBLE_ASCII = (_BYTES > 0x20) & (_BYTES < 0x7F)
# All white space beyond ASCII begins with one of the bytes left out here.
_BEGINS_VISIBLE = _VISIBLE_ASCII | (_BYTES > 0xC2) & ~np.isin(
    _BYTES, [0xE1, 0xE2, 0xE3]
)
_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])
_PUNCTUATION = _VISIBLE_ASCII & ~_ALPHANUMERIC
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_BYTE_LEVEL = ("ByteLevel", False, True)
# A byte-level vocabulary spells each visible Latin-1 byte as itself, and the others from U+0100 on.
_INVISIBLE_BYTES = [
    code for code in range(256) if code == 0x20 or not chr(code).isprintable()
]
_BYTE_TO_CODE_POINT = _BYTES.astype("<u2")
_BYTE_TO_CODE_POINT[_INVISIBLE_BYTES] = 256 + np.arange(len(_INVISIBLE_BYTES))
_SEPARATOR = chr(_BYTE_TO_CODE_POINT[0])


class TextEncoder:
    """Gives the ids that the tokenizer gives without special tokens; their names in a text are ordinary text.

    A byte-level tokenizer encodes each word regardless of its neighbours, and most words of a corpus are
    repeats. For such a tokenizer, texts are cut where its own pattern is certain to cut, and only words not
    seen before are encoded. Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_word = _encodes_word_by_word(json.loads(definition))
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids, as the bytes of an `ID_TYPE` array. A null text has none."""
        if not self._by_word:
            return pa.array(
                [self._encode_text(text or "") for text in texts.to_pylist()],
                pa.binary(),
            )
        data, offsets = text_bytes(texts)
        cuts = _safe_split_offsets(data, offsets)
        words = _binary_array(cuts, data).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        _, id_offsets, id_bytes = ids.buffers()
        return _binary_array(
            np.frombuffer(id_offsets, np.int32)[np.searchsorted(cuts, offsets)],
            id_bytes,
        )

    def _encode_words(self, distinct: pa.Array) -> pa.Array:
        words = distinct.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._remembered.get, words), object, len(words))
        new = np.flatnonzero(~ids.astype(bool))
        is_plain = pc.match_substring_regex(
            distinct.take(new).cast(pa.string()), _PLAIN_WORD
        ).to_numpy(False)
        ids[new[is_plain]] = self._merge_only(words[new[is_plain]].tolist())
        for place in new[~is_plain]:
            ids[place] = self._encode_text(words[place].decode())

        short = new[pc.binary_length(distinct).to_numpy()[new] <= MAX_CACHED_WORD_BYTES]
        short = short[: MAX_CACHED_WORDS - len(self._remembered)]
        self._remembered.update(zip(words[short], ids[short]))
        return pa.array(ids, pa.binary())

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        ).tobytes()

    def _merge_only(self, words: list[bytes]) -> np.ndarray:
        """Encode words that the pattern would leave whole, many in one call, parted by a byte that never merges."""
        merger, ids = Tokenizer(self._tokenizer.model), []
        for first in range(0, len(words), WORDS_PER_CALL):
            joined = np.frombuffer(
                b"\0".join(words[first : first + WORDS_PER_CALL]) + b"\0", np.uint8
            )
            ids += merger.encode_batch_fast(
                [_BYTE_TO_CODE_POINT[joined].tobytes().decode("utf-16-le")]
            )[0].ids
        ids = np.array(ids, ID_TYPE)
        ends = np.flatnonzero(ids == merger.token_to_id(_SEPARATOR))
        offsets = np.append(0, ends - np.arange(len(ends))) * ID_TYPE.itemsize
        return _binary_array(offsets, np.delete(ids, ends)).to_numpy(
            zero_copy_only=False
        )


def _encodes_word_by_word(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    word_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
        and (
            splitter.get("type"),
            splitter.get("add_prefix_space"),
            splitter.get("use_regex"),
        )
        == _BYTE_LEVEL
        and model.get("type") == "BPE"
        and not any(map(model.get, word_options))
        and [token for token in model["vocab"] if _SEPARATOR in token] == [_SEPARATOR]
    )


def _safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which the byte-level pattern cuts whatever else surrounds them, and the ends of the texts."""
    is_cut = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_cut[:-2] = (before == ord(" ")) & _BEGINS_VISIBLE.take(after)
    is_cut[1:-1] |= _ALPHANUMERIC.take(before) & _PUNCTUATION.take(after)
    line_ends = np.flatnonzero(after == ord("\n"))
    line_ends = line_ends[_VISIBLE_ASCII.take(before[line_ends])] + 1
    is_cut[line_ends] = True
    is_cut[
        line_ends[_BEGINS_VISIBLE.take(data.take(line_ends + 1, mode="clip"))] + 1
    ] = True
    is_cut[offsets] = True
    return np.flatnonzero(is_cut)


def _binary_array(offsets: np.ndarray, data) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
