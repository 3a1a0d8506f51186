"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

The merge list bounds how far ahead a symbol can be and still affect a token (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). The encoder computes that lookahead once and emits
every token that falls behind it, so its memory use is independent of word length.

Only Unicode normalisation and pre-tokenisation use the ``tokenizers`` library, since they must
match its Unicode tables. Null texts and id lists are treated as empty. Rows are processed
independently, so duplicate rows give duplicate results and empty input gives empty output.
"""

from __future__ import annotations

import codecs
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from coachyard.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    struct_array,
)
from coachyard.llm.tables import text_or_empty
from coachyard.llm.tokenizer import (
    BYTE_SYMBOLS,
    WINDOW_BYTES,
    TextEncoder,
    TokenizerFile,
    pre_tokenize_plain_word,
)
from coachyard.llm.workers import sliced_udf

_IDS_PER_STEP = 1 << 16


def encode_texts(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``ids``, the array of token ids of the whole ``text``, with no special tokens added."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        return list_array(*streaming_encoder(tokenizer_bc.value).encode(texts))

    encode_udf = sliced_udf(docs.sparkSession, encode, "array<int>", WINDOW_BYTES)
    return docs.withColumn("ids", encode_udf(text_or_empty()))


def decode_ids(
    df: DataFrame, tokenizer: TokenizerFile, as_tokens: bool = False
) -> DataFrame:
    """Add ``decoded``, the text decoded from the ``ids`` array. Null and unknown ids are skipped.

    Each end-of-word suffix becomes a space. With ``as_tokens``, the result is instead the raw
    vocabulary tokens joined by spaces, matching ``Tokenizer.decode`` without a decoder.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_all(tokenizer_bc.value, as_tokens, *flatten_lists(id_lists))

    decode_udf = sliced_udf(df.sparkSession, decode, "string")
    return df.withColumn("decoded", decode_udf(array_compact("ids")))


def round_trip(
    docs: DataFrame, tokenizer: TokenizerFile, as_tokens: bool = False
) -> DataFrame:
    """Add ``packed_ids`` (four little-endian bytes per id) and ``decoded`` in a single pass."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids, offsets = streaming_encoder(tokenizer_bc.value).encode(texts)
        return struct_array(
            packed_ids=binary_array(ids.astype("<u4"), 4 * offsets).cast(pa.binary()),
            decoded=_decode_all(tokenizer_bc.value, as_tokens, ids, offsets),
        )

    result = sliced_udf(
        docs.sparkSession,
        encode_and_decode,
        "packed_ids binary, decoded string",
        WINDOW_BYTES,
    )(text_or_empty())
    return docs.withColumns({name: result[name] for name in ("packed_ids", "decoded")})


def compute_lookahead_bound(
    merges: Sequence[Sequence[str]], end_of_word_suffix: str
) -> int:
    """Return a lookahead, in symbols, such that any token starting further back is final.

    Unread input makes the end of the buffer unstable. A merge can extend the unstable region over
    its left token if its right token can lie at the region's boundary; after that, only later
    merges can extend it further. ``max_distance`` is the furthest the boundary can be from the end
    of the buffer while a given token lies at it.
    """
    token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    max_distance: dict[str, int] = defaultdict(int)
    for rank, (left, right) in enumerate(merges):
        if max(token_ranks.get(left, -1), token_ranks.get(right, -1)) > rank:
            raise ValueError(f"merge {rank} uses a token that a later merge makes")
        max_distance[left] = max(
            max_distance[left],
            len(left.removesuffix(end_of_word_suffix)) + max_distance[right],
        )
        max_distance[left + right] = max(max_distance[left + right], max_distance[left])
    return max(max_distance.values(), default=0)


class Transducer:
    """A streaming BPE encoder that converts symbols to ids word by word, with a bounded buffer."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ):
        self.lookahead = compute_lookahead_bound(merges, end_of_word_suffix)
        self.capacity = 2 * self.lookahead + 2
        self._inner = {token: id_ for token, id_ in vocab.items() if len(token) == 1}
        self._final = {
            symbol: vocab[symbol + end_of_word_suffix] for symbol in self._inner
        }
        self._stride = max(vocab.values()) + 1
        self._ranks = {
            vocab[left] * self._stride + vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._results = [vocab[left + right] for left, right in merges]
        self._lengths = {id_: len(token) for token, id_ in vocab.items()}
        self.pending = ""

    def feed(self, symbols: str) -> Iterator[int]:
        """Consume more symbols of the current word and yield the tokens that have become stable."""
        offset = 0
        while len(self.pending) + len(symbols) - offset >= self.capacity:
            free_space = self.capacity - len(self.pending)
            self.pending += symbols[offset : offset + free_space]
            offset += free_space
            # Exclude the last symbol: it may end the word, which would change its id.
            for token in self._merge(
                [self._inner[symbol] for symbol in self.pending[:-1]]
            ):
                if len(self.pending) - 1 <= self.lookahead:
                    break
                self.pending = self.pending[self._lengths[token] :]
                yield token
        self.pending += symbols[offset:]

    def end_word(self) -> list[int]:
        """Flush the buffer and return the remaining tokens of the current word."""
        pending, self.pending = self.pending, ""
        if not pending:
            return []
        return self._merge(
            [*map(self._inner.__getitem__, pending[:-1]), self._final[pending[-1]]]
        )

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply the lowest-ranking merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        stride = self._stride
        merged_ids = self._results
        no_merge = len(merged_ids)
        ranks = [
            get_rank(left * stride + right, no_merge)
            for left, right in pairwise(tokens)
        ]
        while ranks and (min_rank := min(ranks)) != no_merge:
            index = ranks.index(min_rank)
            tokens[index] = merged = merged_ids[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    tokens[index - 1] * stride + merged, no_merge
                )
            if index < len(ranks):
                ranks[index] = get_rank(merged * stride + tokens[index + 1], no_merge)
        return tokens


class Detokenizer:
    """An incremental decoder from token ids to text.

    Its state is the bytes of any incomplete UTF-8 character and the number of leading separator
    bytes still to skip.
    """

    def __init__(self, token_bytes: Iterable[bytes], separator: bytes = b""):
        self._spellings = pa.array([*(separator + token for token in token_bytes), b""])
        self._separator = len(separator)
        self._skip = self._separator
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode ``ids`` and return the completed characters. Invalid UTF-8 becomes U+FFFD."""
        clamped_ids = np.minimum(ids.astype(np.uint64), len(self._spellings) - 1)
        new_bytes = flatten_bytes(self._spellings.take(clamped_ids))[0].tobytes()
        data = self._unfinished + new_bytes[self._skip :]
        text, n_consumed = codecs.utf_8_decode(data, "replace", False)
        self._skip, self._unfinished = (
            max(0, self._skip - len(new_bytes)),
            data[n_consumed:],
        )
        return text

    def finish(self) -> str:
        """Flush any remaining bytes and reset the state for the next text."""
        text = self._unfinished.decode(errors="replace")
        self._skip, self._unfinished = self._separator, b""
        return text


@lru_cache(maxsize=1)
def streaming_encoder(file: TokenizerFile) -> TextEncoder:
    """Return an encoder backed by a :class:`Transducer`, cached per worker process."""
    config = json.loads(file.content)
    tokenizer = file.load()
    model = config["model"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    transducer = Transducer(model["vocab"], merges, model["end_of_word_suffix"])
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    longest_first = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    added_token_pattern = re.compile(f"({longest_first or '(?!)'})")

    def encode_pieces(pieces: Iterable[str]) -> list[int]:
        ids: list[int] = []
        for piece in pieces:
            ids += transducer.feed(piece)
            ids += transducer.end_word()
        return ids

    def encode_word(word: str) -> list[int]:
        if pieces := pre_tokenize_plain_word(word):
            return encode_pieces(pieces)
        ids = []
        for part in added_token_pattern.split(word):
            if part in added_tokens:
                ids.append(added_tokens[part])
            else:
                ids += encode_pieces(
                    piece for piece, _ in pre_tokenize(normalize(part))
                )
        return ids

    return TextEncoder(encode_word)


@lru_cache(maxsize=2)
def detokenizer(file: TokenizerFile, as_tokens: bool) -> Detokenizer:
    tokenizer = file.load()
    tokens = [tokenizer.id_to_token(id_) for id_ in range(tokenizer.get_vocab_size())]
    if as_tokens:
        return Detokenizer((token.encode() for token in tokens), separator=b" ")
    end_of_word_suffix = tokenizer.model.end_of_word_suffix
    return Detokenizer(
        bytes(map(BYTE_SYMBOLS.index, token.removesuffix(end_of_word_suffix)))
        + b" " * token.endswith(end_of_word_suffix)
        for token in tokens
    )


def _decode_all(
    file: TokenizerFile, as_tokens: bool, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    decoder = detokenizer(file, as_tokens)

    def decode(token_ids: np.ndarray) -> str:
        chunk_starts = range(0, len(token_ids), _IDS_PER_STEP)
        return (
            "".join(
                decoder.feed(token_ids[i : i + _IDS_PER_STEP]) for i in chunk_starts
            )
            + decoder.finish()
        )

    return pa.array(
        [decode(ids[start:end]) for start, end in pairwise(offsets)], pa.string()
    )
