"""Encode the same bytes with both a byte-level BPE and a SentencePiece BPE.

Neither tokenizer merges a space with a preceding visible character, so text can be split at those
boundaries into independent segments. Segments are deduplicated before encoding, and recent results
are cached.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from coachyard.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
)
from coachyard.llm.tokenizer import BYTE_SYMBOLS, PLAIN_WORD_PATTERN
from coachyard.llm.word_cache import WordCache

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

_SPACE = 0x20
_PIECE_SPACE = "▁"
_CACHE_BYTES = 32 << 20


class TokenBatch(NamedTuple):
    """Flattened token ids for a batch of texts, with per-text offsets."""

    ids: np.ndarray
    offsets: np.ndarray


class TokenByteLengths(NamedTuple):
    """Byte length of each token in the vocabularies of tokenizers A and B."""

    a: np.ndarray
    b: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized tokenizers A and B, shipped with the job so executors need no local files.

    A is a byte-level BPE. B is a SentencePiece BPE that prepends a space to every text.
    """

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def read(
        cls, path_a: str | None = None, path_b: str | None = None
    ) -> TokenizerPair:
        """Read and validate both tokenizers, defaulting to the files in ``$TOKENIZER_DIR``."""

        def resolve_path(path: str | None, default_name: str) -> Path:
            return (
                Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / default_name
            )

        content = resolve_path(path_a, BYTE_LEVEL_FILE).read_text(encoding="utf-8")
        spec = json.loads(content)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            spec["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer["use_regex"]
        ):
            raise ValueError(
                "tokenizer A is not a byte-level BPE with the usual splitting"
            )
        pair = cls(content, resolve_path(path_b, SENTENCE_PIECE_FILE).read_bytes())
        if any(b" " in piece.lstrip(b" ") for piece in _piece_bytes(pair.load_b())):
            raise ValueError("tokenizer B has pieces that span words")
        return pair

    @cached_property
    def lengths(self) -> TokenByteLengths:
        """Token byte lengths: enough to read ids back, and far smaller than the tokenizers."""
        vocabs = _byte_level_bytes(self.load_a()), _piece_bytes(self.load_b())
        return TokenByteLengths(
            *(np.array([len(token) for token in vocab], np.int16) for vocab in vocabs)
        )

    def load_a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.byte_level)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def load_b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.sentence_piece)


class _SegmentEncoder:
    """Cached segment encoder for one tokenizer, with a round-trip check on the token bytes."""

    def __init__(
        self, token_bytes: Sequence[bytes], encode: Callable[[str], Sequence[int]]
    ):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._cache = WordCache(encode, _CACHE_BYTES)

    def encode(self, segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each segment's token ids and whether they decode back to its exact bytes."""
        id_lists = self._cache.ids_of(segments)
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_bytes(self.spellings.take(ids))
        is_lossless = pc.equal(binary_array(data, byte_offsets[offsets]), segments)
        return id_lists, is_lossless.to_numpy(zero_copy_only=False)


class PairEncoder:
    """Encodes space-prefixed text with both tokenizers, treating special tokens as plain text."""

    def __init__(self, pair: TokenizerPair):
        tokenizer_a = pair.load_a()
        tokenizer_b = pair.load_b()
        apply_bpe = tokenizer_a.model.tokenize

        def encode_a(segment: str) -> list[int]:
            if not (match := PLAIN_WORD_PATTERN.fullmatch(segment, 1)):
                return tokenizer_a.encode(segment, add_special_tokens=False).ids
            word = f" {match[1]}".encode().decode("latin-1").translate(BYTE_SYMBOLS)
            return [
                token.id
                for piece in (word, match[2])
                if piece
                for token in apply_bpe(piece)
            ]

        self.a = _SegmentEncoder(_byte_level_bytes(tokenizer_a), encode_a)
        self.b = _SegmentEncoder(
            _piece_bytes(tokenizer_b), lambda segment: tokenizer_b.encode(segment[1:])
        )

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Encode ``texts`` with both tokenizers.

        A text gets no tokens if it is null, empty or fails to round-trip through either tokenizer.
        """
        data, offsets = flatten_bytes(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], _SPACE)
        offsets = offsets + lengths_to_offsets(is_non_empty)
        boundaries = _find_segment_boundaries(data, offsets)
        segments = binary_array(data, boundaries).dictionary_encode()
        codes, code_offsets = segments.indices.to_numpy(), np.searchsorted(
            boundaries, offsets
        )

        (ids_a, lossless_a), (ids_b, lossless_b) = (
            encoder.encode(segments.dictionary) for encoder in (self.a, self.b)
        )
        is_lossless = run_sums(~(lossless_a & lossless_b)[codes], code_offsets) == 0
        codes, code_offsets = codes[
            is_lossless[offsets_to_run_ids(code_offsets)]
        ], lengths_to_offsets(np.diff(code_offsets) * is_lossless)
        encodings = [flatten_lists(id_lists.take(codes)) for id_lists in (ids_a, ids_b)]
        # Workers are reused across tasks and would otherwise retain peak hash table memory.
        pa.default_memory_pool().release_unused()
        return tuple(
            TokenBatch(ids, id_offsets[code_offsets]) for ids, id_offsets in encodings
        )


@lru_cache(maxsize=1)
def pair_encoder(pair: TokenizerPair) -> PairEncoder:
    """Return an encoder that is cached for the lifetime of the worker process."""
    return PairEncoder(pair)


def _find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the offset of each space that follows a visible character.

    Three- and four-byte characters and those just above ASCII are skipped, since some of them are
    whitespace. A text's last byte is also skipped, because B encodes a lone space to no tokens.
    """
    is_visible = (data > _SPACE) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == _SPACE)
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_level_bytes(tokenizer: Tokenizer) -> list[bytes]:
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
    vocab_size = tokenizer.get_vocab_size(with_added_tokens=False)
    return [
        bytes(map(symbol_to_byte.get, tokenizer.id_to_token(token_id)))
        for token_id in range(vocab_size)
    ]


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    def decode_piece(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_PIECE_SPACE, " ").encode()

    return [decode_piece(token_id) for token_id in range(len(model))]
