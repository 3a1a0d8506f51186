"""Marginal likelihoods over all segmentations of a text into pieces from a fixed vocabulary.

A segmentation's probability is the product of its pieces' probabilities. The forward algorithm sums
over all segmentations, and a backward pass computes the expected count of each piece.

No piece can span a byte pair that never occurs in the vocabulary. Texts are split at these
boundaries into independent segments whose likelihoods multiply, and each distinct segment is
evaluated once. The result is exact.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from coachyard.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)

DEFAULT_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file, with one base64-encoded piece per line.

    The bytes are serialized with this object, so executors need no local copy of the file.
    """

    content: bytes

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read ``path``, defaulting to the multilingual vocabulary in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY_FILE
        )
        return cls(file.read_bytes())

    def pieces(self) -> list[bytes]:
        """Return the distinct pieces plus any missing single bytes, so any text can be segmented."""
        decoded = [
            base64.b64decode(line.split()[0])
            for line in self.content.splitlines()
            if line
        ]
        return list(
            filter(None, dict.fromkeys([*decoded, *(bytes([b]) for b in range(256))]))
        )


class PieceIndex:
    """A trie of reversed pieces for vectorized lookup of the pieces ending at each byte."""

    def __init__(self, pieces: Sequence[bytes]):
        self.lengths = np.array([len(piece) for piece in pieces])
        self._joinable = np.zeros((256, 256), bool)
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        suffixes = sorted(
            {piece[start:] for piece in pieces for start in range(len(piece))}
        )
        suffixes.sort(key=len)
        nodes = {suffix: node for node, suffix in enumerate([b"", *suffixes])}
        node_rows: dict[int, int] = {}
        node_pieces, transitions = [[]], []
        for suffix in suffixes:
            parent = nodes[suffix[1:]]
            transitions.append(
                (node_rows.setdefault(parent, len(node_rows) + 1), suffix[0])
            )
            exact_match = [piece_ids[suffix]] if suffix in piece_ids else []
            node_pieces.append(node_pieces[parent] + exact_match)
            if len(suffix) > 1:
                self._joinable[suffix[0], suffix[1]] = True
        # Only internal nodes get their own transition row. Node 0 (the root) also means "no child".
        self._rows = np.zeros(len(nodes), np.int64)
        self._rows[list(node_rows)] = np.array(list(node_rows.values())) * 256
        self._children = np.zeros((len(node_rows) + 1) * 256, np.int32)
        self._children[np.array(transitions) @ [256, 1]] = np.arange(1, len(nodes))
        self._counts = np.array([len(matches) for matches in node_pieces])
        self._firsts = lengths_to_offsets(self._counts)
        self._pieces = np.array(
            [piece_id for matches in node_pieces for piece_id in matches]
        )

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split ``texts`` into independent segments and dictionary-encode them.

        Return the distinct segments, the dictionary index of each segment in order, and each
        text's offset into those indices.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = binary_array(data, boundaries).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def ending_at(
        self, data: np.ndarray, end_positions: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the pieces ending at each of ``end_positions`` (inclusive), up to ``max_lengths``.

        Return the flattened piece ids and each position's offset into them.
        """
        deepest = self._children.take(
            self._rows[0] + data.take(end_positions).astype(np.int64)
        )
        active = np.arange(len(end_positions))
        nodes = deepest
        depth = 1
        while len(active):
            prev_bytes = data.take(end_positions.take(active) - depth)
            nodes = self._children.take(self._rows.take(nodes) + prev_bytes)
            matched = np.flatnonzero((nodes > 0) & (max_lengths.take(active) > depth))
            active = active.take(matched)
            nodes = nodes.take(matched)
            depth = depth + 1
            deepest[active] = nodes
        counts = self._counts.take(deepest)
        return self._pieces.take(
            concat_ranges(self._firsts.take(deepest), counts)
        ), lengths_to_offsets(counts)


@lru_cache(maxsize=1)
def piece_index(vocabulary: Vocabulary) -> PieceIndex:
    """Build the index for ``vocabulary``, cached per worker process."""
    return PieceIndex(vocabulary.pieces())


class Lattice:
    """A segmentation lattice for a batch of non-empty texts.

    Each occurrence of a piece is an edge between two byte positions. Texts are sorted by descending
    length, and positions by their offset within the text. The n-th positions of all texts are
    therefore contiguous, so each forward or backward step is vectorized across the batch.
    """

    def __init__(self, index: PieceIndex, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        self._steps = lengths_to_offsets(
            np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1]
        )
        self._finals = self._steps[lengths] + np.argsort(order)

        step = offsets_to_run_ids(self._steps)[len(lengths) :]
        rank = np.arange(len(lengths), self._steps[-1]) - self._steps[step]
        self._pieces, edge_offsets = index.ending_at(
            data, offsets[order][rank] + step - 1, step
        )
        targets = offsets_to_run_ids(edge_offsets)
        self._sources = (
            self._steps.take(step[targets] - index.lengths.take(self._pieces))
            + rank[targets]
        )
        self._edges = np.concatenate([np.zeros_like(lengths), edge_offsets])

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood over all segmentations, indexed by model and text."""
        return self._forward(log_probabilities).take(self._finals, axis=1)

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighted by text frequency."""
        (forward,) = self._forward(log_probabilities[None])
        targets = offsets_to_run_ids(self._edges)
        edge_flow = np.exp(
            forward[self._sources] + log_probabilities[self._pieces] - forward[targets]
        )
        node_flow = np.zeros(len(forward))
        node_flow[self._finals] = weights
        bounds = self._edges[self._steps[1:]].tolist()
        for edges in map(slice, bounds[-2::-1], bounds[:0:-1]):
            edge_flow[edges] *= node_flow.take(targets[edges])
            node_flow[self._sources[edges]] += edge_flow[edges]
        return np.bincount(self._pieces, edge_flow, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(log_probabilities), self._steps[-1]))
        steps = self._steps.tolist()
        in_degrees = np.diff(self._edges)
        for start, end in zip(steps[1:-1], steps[2:], strict=True):
            edges = slice(self._edges[start], self._edges[end])
            edge_offsets = self._edges[start:end] - edges.start
            scores = forward.take(self._sources[edges], axis=1)
            scores += log_probabilities.take(self._pieces[edges], axis=1)
            max_scores = np.maximum.reduceat(scores, edge_offsets, axis=1)
            scores -= max_scores.repeat(in_degrees[start:end], axis=1)
            exp_sums = np.add.reduceat(np.exp(scores, out=scores), edge_offsets, axis=1)
            forward[:, start:end] = max_scores + np.log(exp_sums)
        return forward
