"""Load a BPE tokenizer with end-of-word suffixes and encode each distinct word only once.

These tokenizers drop whitespace and never merge across it, so a text's token ids are the
concatenation of its words' ids. Most words repeat, so a cache lookup is far cheaper than
reapplying the BPE merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from coachyard.llm.arrays import (
    Words,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from coachyard.llm.word_cache import WordCache

DEFAULT_FILE = "word_bpe_49k.json"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(0x100)
)

# Normalization and pre-tokenization settings that a supported tokenizer file must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin-1 letters, then optional punctuation: the steps above only lowercase and split the two.
PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
_IS_LETTER = np.isin(np.arange(0x100), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(0x100), list(b"!,.:;?"))
_WHITESPACE_PATTERN = re.compile(rb"\s")
WINDOW_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer JSON, read once and shipped with the job so executors need no local file."""

    content: str

    @classmethod
    def read(cls, path: str | None = None) -> TokenizerFile:
        """Read and validate ``path``, which defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
        content = file.read_text(encoding="utf-8")
        if not _is_supported(json.loads(content)):
            raise ValueError(
                f"{file} is not a lower-casing byte-level BPE with word ends"
            )
        return cls(content)

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_supported(spec: dict) -> bool:
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        spec["model"]["type"] == "BPE"
        and bool(spec["model"]["end_of_word_suffix"])
        and not spec["model"]["continuing_subword_prefix"]
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _PRE_TOKENIZER_PATTERN}
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
    )


def pre_tokenize_plain_word(word: str) -> list[str] | None:
    """Split a plain word into byte-level pre-tokens, or return None for any other word."""
    if word.isascii() and word.isalpha():
        return [word.lower()]
    if not (match := PLAIN_WORD_PATTERN.fullmatch(word)):
        return None
    letters, punctuation = match[1].lower(), match[2]
    if not letters.isascii():
        letters = letters.encode().decode("latin-1").translate(BYTE_SYMBOLS)
    return [letters, punctuation] if punctuation else [letters]


class TextEncoder:
    """Applies a word encoder to texts one window at a time, using a bounded cache."""

    def __init__(
        self, encode_word: Callable[[str], Sequence[int]], cache_bytes: int = 64 << 20
    ):
        self._cache = WordCache(encode_word, cache_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        data, offsets = flatten_bytes(texts)
        id_chunks = [np.zeros(0, np.int32)]
        id_offsets = np.zeros(len(offsets), np.int64)
        for start, end in _iter_windows(data):
            words = Words.of(data[start:end], np.clip(offsets, start, end) - start)
            ids, word_offsets = flatten_lists(
                self._ids_of(words.distinct).take(words.codes)
            )
            id_chunks.append(ids)
            id_offsets += word_offsets[words.offsets]
        # Workers are reused across tasks and would otherwise retain peak hash table memory.
        pa.default_memory_pool().release_unused()
        return np.concatenate(id_chunks), id_offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up token ids, splitting ``Word,`` into ``word`` and ``,`` to share cache entries.

        This matches the tokenizer's output: next to an ASCII letter, neither the initial capital
        nor the trailing punctuation can combine with another character.
        """
        data, offsets = flatten_bytes(words)
        data = np.pad(data, (0, 1))
        first = offsets[:-1]
        last = offsets[1:] - 1
        data[first[_IS_LETTER[data[first]] & _IS_LETTER[data[first + 1]]]] |= 0x20
        has_trailing_punct = (
            (first < last) & _IS_PUNCTUATION[data[last]] & _IS_LETTER[data[last - 1]]
        )
        boundaries = np.insert(
            offsets, np.flatnonzero(has_trailing_punct) + 1, last[has_trailing_punct]
        )
        ids, id_offsets = flatten_lists(
            self._cache.ids_of(binary_array(data, boundaries))
        )
        return list_array(ids, id_offsets[lengths_to_offsets(1 + has_trailing_punct)])


def _iter_windows(data: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(data):
        match = _WHITESPACE_PATTERN.search(data, start + WINDOW_BYTES)
        end = match.end() if match else len(data)
        yield start, end
        start = end


@lru_cache(maxsize=1)
def library_encoder(file: TokenizerFile) -> TextEncoder:
    """Return an encoder backed by the ``tokenizers`` library, cached per worker process."""
    tokenizer = file.load()
    apply_bpe = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if pieces := pre_tokenize_plain_word(word):
            return [token.id for piece in pieces for token in apply_bpe(piece)]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return TextEncoder(encode_word)
