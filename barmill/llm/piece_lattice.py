"""Segmentation lattice: all tokenizations of a batch of texts under a SentencePiece vocabulary.

Texts are split into *words* at boundaries that no piece can span. Every path passes through these
boundaries, so the edges from a position depend only on the remaining suffix of its word. A batch of
texts therefore needs just one node per distinct word suffix.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from barmill.errors import SettingsError
from barmill.llm import arrays

WORD_END = -1

_SPACE_MARK = "▁"
_DRAW_BITS = 30


@dataclass(frozen=True)
class Vocabulary:
    """Each piece's bytes and log-probability, and a trie over those bytes.

    The trie's root is state 0. State ``i + 1`` is reached by ``transitions[i]``, encoded as
    ``256 * state + byte``. ``piece_at[i]`` is the id of the piece that ends there, or -1 if none.
    """

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    transitions: pd.Index
    piece_at: np.ndarray
    can_join: np.ndarray
    leads_with_space: bool

    @staticmethod
    def load(model_file: str) -> "Vocabulary":
        """Load the vocabulary of a SentencePiece model with byte fallback.

        A unigram model's scores are log-probabilities. A BPE model only stores merge ranks, so its
        log-probabilities are estimated using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_pieces)):
            raise SettingsError(
                f"{model_file} has no byte pieces, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(i).replace(_SPACE_MARK, " ").encode(): i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        scores = np.array([model.get_score(i) for i in piece_to_id.values()])
        if (scores == np.rint(scores)).all():
            frequencies = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(frequencies / frequencies.sum())
        log_probabilities = np.full(len(ids), scores.min())
        log_probabilities[list(piece_to_id.values())] = scores

        prefixes = sorted(
            {piece[: i + 1] for piece in piece_to_id for i in range(len(piece))}
        )
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes])}
        can_join = np.zeros((256, 256), bool)
        can_join[
            tuple(zip(*(prefix[-2:] for prefix in prefixes if len(prefix) > 1)))
        ] = True
        can_join[:, 0x80:0xC0] = True
        id_to_bytes = {i: piece for piece, i in piece_to_id.items()}
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(byte_pieces)}
        return Vocabulary(
            pa.array(
                [id_to_bytes.get(i, b"") for i in range(len(ids) + 1)],
                pa.large_binary(),
            ),
            log_probabilities,
            np.array(byte_pieces, np.int32),
            pd.Index([256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes]),
            np.array([piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32),
            can_join,
            model.normalize("a").startswith(_SPACE_MARK),
        )


class Path(NamedTuple):
    """The edges of one segmentation, and the byte offset in the text at which each starts."""

    edges: np.ndarray
    places: np.ndarray


class SegmentationLattice:
    """A lattice with one node per distinct word suffix and one edge per piece that prefixes it.

    A path's probability is proportional to the product of its piece probabilities raised to
    ``alpha``. ``log_choice`` holds the exact log-probability of each edge given its source node.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary, alpha: float) -> None:
        data, offsets = arrays.flatten_binary(texts)
        needs_space = (np.diff(offsets) > 0) & vocabulary.leads_with_space
        data = np.insert(data, offsets[:-1][needs_space], ord(" "))
        self._text_bounds = arrays.lengths_to_offsets(np.diff(offsets) + needs_space)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.can_join.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self._text_bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.build_binary_array(data, word_offsets).dictionary_encode()
        dict_bytes, dict_offsets = arrays.flatten_binary(words.dictionary)
        node_at, positions, level_offsets = _index_suffixes(dict_bytes, dict_offsets)
        self._word_places = word_offsets[:-1]
        self._word_nodes = node_at[dict_offsets[:-1]].take(words.indices.to_numpy())

        suffix_lengths = np.repeat(
            np.arange(1, len(level_offsets)), np.diff(level_offsets)
        )
        degree, self.length, self.piece = _build_edges(
            dict_bytes, positions, suffix_lengths, vocabulary
        )
        self._first_edge = arrays.lengths_to_offsets(degree)
        next_nodes = node_at.take(
            np.repeat(positions, degree) + self.length, mode="clip"
        )
        self.target = np.where(
            self.length == np.repeat(suffix_lengths, degree), WORD_END, next_nodes
        )
        log_weights = (alpha * vocabulary.log_probabilities).take(self.piece)
        self.log_choice = self._normalised(log_weights, level_offsets, degree)

        # Integer arithmetic keeps each draw's outcome independent of the other words in the batch.
        cumulative = arrays.lengths_to_offsets(
            (np.exp(self.log_choice) * 2**_DRAW_BITS).astype(np.int64)
        )
        node_base = np.repeat(cumulative[self._first_edge[:-1]], degree)
        self._draw_limit = (cumulative[1:] - node_base).astype(np.int32)
        self._draw_limit[self._first_edge[1:] - 1] = 2**_DRAW_BITS

    def edges_at(self, node: int) -> range:
        """Return the outgoing edges of a node."""
        return range(self._first_edge.item(node), self._first_edge.item(node + 1))

    def rivals(self, edge: int) -> list[int]:
        """Return the other edges that share this edge's source node."""
        node = int(self._first_edge.searchsorted(edge, "right")) - 1
        return [other for other in self.edges_at(node) if other != edge]

    def random_paths(self, seeds: np.ndarray) -> list[Path]:
        """Sample one path per text, using that text's seed.

        Sampling is vectorized across words. Each draw depends only on the seed and text position.
        """
        offsets = self._text_bounds
        sampled_edges = np.full(offsets[-1], -1, np.int32)
        positions, nodes = self._word_places, self._word_nodes
        salts = arrays.splitmix64_mix(seeds) - offsets[:-1].view(np.uint64)
        salts = np.repeat(salts, np.diff(np.searchsorted(positions, offsets)))
        while len(positions):
            random_bits = arrays.splitmix64_mix(salts + positions.view(np.uint64))
            draws = (random_bits >> (64 - _DRAW_BITS)).astype(np.int32)
            edges = self._first_edge.take(nodes)
            pending = np.flatnonzero(draws >= self._draw_limit.take(edges))
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    draws.take(pending) >= self._draw_limit.take(edges.take(pending))
                ]
            sampled_edges[positions] = edges
            nodes = self.target.take(edges)
            active = np.flatnonzero(nodes != WORD_END)
            positions = positions.take(active) + self.length.take(edges.take(active))
            nodes = nodes.take(active)
            salts = salts.take(active)
        positions = np.flatnonzero(sampled_edges >= 0)
        edges, ranges = sampled_edges.take(positions).astype(np.int64), pairwise(
            np.searchsorted(positions, offsets)
        )
        return [
            Path(edges[a:b], positions[a:b] - start)
            for (a, b), start in zip(ranges, offsets)
        ]

    def _normalised(
        self, log_weights: np.ndarray, level_offsets: np.ndarray, degree: np.ndarray
    ) -> np.ndarray:
        """Run the backward pass to compute each edge's log-probability given its source node."""
        log_total = np.zeros(len(degree) + 1)
        log_choice = np.empty(len(log_weights))
        for start, stop in pairwise(level_offsets):
            edges = slice(self._first_edge[start], self._first_edge[stop])
            edge_scores = log_weights[edges] + log_total.take(self.target[edges])
            totals = np.logaddexp.reduceat(
                edge_scores, self._first_edge[start:stop] - edges.start
            )
            log_total[start:stop] = totals
            log_choice[edges] = edge_scores - np.repeat(totals, degree[start:stop])
        return log_choice


def _index_suffixes(
    word_bytes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign a node id to each distinct word suffix, shortest first.

    Returns the node id at each byte position, a representative position for each node, and the
    first node id for each suffix length.
    """
    node_at = np.empty(len(word_bytes), np.int32)
    node_positions = [offsets[:0]]
    level_offsets = [0]
    starts = offsets[:-1]
    positions = offsets[1:] - 1
    nodes = np.zeros(len(offsets) - 1, np.int64)
    while len(positions):
        nodes, distinct = pd.factorize(256 * nodes + word_bytes.take(positions))
        node_positions.append(np.empty(len(distinct), np.int64))
        node_positions[-1][nodes], node_at[positions] = (
            positions,
            nodes + level_offsets[-1],
        )
        level_offsets.append(level_offsets[-1] + len(distinct))
        active = np.flatnonzero(positions > starts)
        starts = starts.take(active)
        positions = positions.take(active) - 1
        nodes = nodes.take(active)
    return node_at, np.concatenate(node_positions), np.array(level_offsets)


def _build_edges(
    word_bytes: np.ndarray,
    positions: np.ndarray,
    suffix_lengths: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's out-degree and each edge's byte length and piece id.

    Edges are ordered by node, then longest first. Characters that have no piece of their own get a
    byte fallback edge.
    """
    char_lengths = np.digitize(np.arange(256), [0, 0xC0, 0xE0, 0xF0]).take(
        word_bytes.take(positions)
    )
    needs_fallback = np.ones(len(positions), bool)
    degree = np.zeros(len(positions), np.int64)
    nodes = np.arange(len(positions))
    states = np.zeros(len(positions), np.int64)
    length = 0
    matches = []
    while len(nodes):
        next_bytes = word_bytes.take(positions.take(nodes) + length)
        transitions = vocabulary.transitions.get_indexer(256 * states + next_bytes)
        in_trie = np.flatnonzero(transitions >= 0)
        length = length + 1
        nodes = nodes.take(in_trie)
        transitions = transitions.take(in_trie)
        pieces = vocabulary.piece_at.take(transitions)
        terminal = np.flatnonzero(pieces >= 0)
        sources = nodes.take(terminal)
        matches.append((sources, length, pieces.take(terminal)))
        degree[sources] += 1
        needs_fallback[sources] &= char_lengths.take(sources) != length
        active = np.flatnonzero(suffix_lengths.take(nodes) > length)
        nodes = nodes.take(active)
        states = transitions.take(active) + 1
    sources = np.flatnonzero(needs_fallback)
    matches.insert(
        0, (sources, 1, vocabulary.byte_pieces[word_bytes[positions[sources]]])
    )

    degree += needs_fallback
    lengths = np.empty(degree.sum(), np.int16)
    pieces = np.empty(degree.sum(), np.int32)
    write_offsets = np.cumsum(degree)
    for sources, length, piece in matches:
        slots = write_offsets[sources] = write_offsets.take(sources) - 1
        lengths[slots], pieces[slots] = length, piece
    return degree, lengths, pieces
