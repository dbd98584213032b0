"""Subword segmentation lattices, with Viterbi decoding and N-best search.

A node is a position between two bytes, and an edge is a piece. The forward pass computes the best
score of any path to each node. That score is an exact heuristic for the backward search, so A*
yields paths best first with no wasted expansions (Soong and Huang, ICASSP 1991; Nagata,
COLING 1994).
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickerloom.llm.batches import to_list_array
from tickerloom.llm.vocabulary import SPACE_MARK, adds_leading_space, read_vocabulary

# This byte never occurs in valid UTF-8. It precedes each word and acts as that word's start node.
SEPARATOR_BYTE = 0xFF


@dataclass(frozen=True)
class PieceModel:
    """An array-backed SentencePiece vocabulary.

    Attributes:
        surfaces: The surface bytes of each piece id.
        scores: The score of each id; negative infinity for ``unknown``, which marks a missing edge.
        trie: Transition keys ``256 * node + byte``; a key's position plus one is the child node.
        piece_at: The id of the piece that ends at each trie node, or ``unknown``.
        byte_ids: The byte fallback id of each raw byte, for characters that have no piece.
        separates: Indexed by ``256 * byte + next_byte``; true if the second byte starts a character
            and no piece contains the pair, so every path has a piece boundary between them.
    """

    surfaces: pa.Array
    scores: np.ndarray
    trie: pd.Index
    piece_at: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    prefix: bytes
    separates: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file, which must have byte fallback so that any text can be encoded."""
        model = SentencePieceProcessor(model_proto=read_vocabulary(path))
        vocab_size = model.get_piece_size()
        unk_id = model.unk_id()
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if unk_id in byte_ids:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )

        surfaces = {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        transitions: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        separates = np.tile(_is_utf8_char_start(np.arange(256)), 256)
        for piece_id in sorted(set(range(vocab_size)) - set(byte_ids)):
            if (
                piece_id == unk_id
                or model.is_control(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces[piece_id] = model.decode([piece_id]).encode()
                continue
            surfaces[piece_id], node = (
                model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode(),
                0,
            )
            for byte in surfaces[piece_id]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_by_node[node] = piece_id
            separates[
                [
                    256 * byte + next_byte
                    for byte, next_byte in pairwise(surfaces[piece_id])
                ]
            ] = False

        piece_at = np.full(len(transitions) + 1, unk_id, np.min_scalar_type(vocab_size))
        piece_at[list(piece_by_node)] = list(piece_by_node.values())
        scores = np.array([model.get_score(piece_id) for piece_id in range(vocab_size)])
        scores[unk_id] = -np.inf
        return cls(
            surfaces=pa.array(
                [surfaces[piece_id] for piece_id in range(vocab_size)],
                pa.large_binary(),
            ),
            scores=scores,
            trie=pd.Index(list(transitions)),
            piece_at=piece_at,
            byte_ids=np.array(byte_ids),
            unknown=unk_id,
            prefix=b" " if adds_leading_space(model) else b"",
            separates=separates,
        )


class Lattice:
    """The lattices of a batch of words, built and scored together with vectorized operations.

    Attributes:
        best_scores: The score of each word's best path.
        regrets: The score gap to each word's second-best path; infinite if there is none.
    """

    def __init__(
        self, model: PieceModel, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._model = model
        self._data = np.insert(data, offsets, SEPARATOR_BYTE)
        self._fences = offsets + np.arange(len(offsets))
        self._ends = self._fences[1:] - 1
        self._ending = self._find_edges()
        self._forward, self._last_size, regrets = self._viterbi()
        self._edges_into: dict[int, list[tuple[float, int, int]]] = {}
        self.best_scores, self.regrets = self._forward[self._ends], regrets[self._ends]

    def best_paths(self) -> pa.ListArray:
        """Return the piece ids on each word's best path."""
        on_path = np.zeros(len(self._data), bool)
        nodes = self._ends
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._last_size[nodes]
            nodes = nodes[self._data[nodes] != SEPARATOR_BYTE]
        nodes = np.flatnonzero(on_path)
        ids = self._ending[self._last_size[nodes] - 1, nodes]
        return to_list_array(np.searchsorted(nodes, self._fences), ids.astype(np.int32))

    def search(
        self, word_indices: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through a sequence of words, best first, using backward A*.

        Each result is the loss relative to the best path and the piece ids of every word. Ties go
        to the path closest to the goal, so they cannot make the search fan out.
        """
        starts = self._fences[word_indices].tolist()
        ends = self._ends[word_indices].tolist()
        tiebreaker = count()
        frontier = [(0.0, len(word_indices) - 1, ends[-1], next(tiebreaker), None)]
        while frontier:
            loss, word_idx, node, _, path = heapq.heappop(frontier)
            if node == starts[word_idx]:
                if word_idx == 0:
                    yield loss, _path_to_ids(path, len(word_indices))
                    continue
                word_idx, node = word_idx - 1, ends[word_idx - 1]
            for edge_loss, source, piece_id in self._incoming(node):
                entry = (
                    loss + edge_loss,
                    word_idx,
                    source,
                    next(tiebreaker),
                    (word_idx, piece_id, path),
                )
                heapq.heappush(frontier, entry)

    def _incoming(self, node: int) -> list[tuple[float, int, int]]:
        """Return a node's incoming edges as (loss relative to the best, source node, piece id)."""
        if node not in self._edges_into:
            forward = self._forward.item
            scores = self._model.scores.item
            self._edges_into[node] = [
                (
                    forward(node) - (forward(node - size) + scores(piece_id)),
                    node - size,
                    piece_id,
                )
                for size, piece_id in enumerate(self._ending[:, node].tolist(), 1)
                if piece_id != self._model.unknown
            ]
        return self._edges_into[node]

    def _find_edges(self) -> np.ndarray:
        """Build the table of piece ids, indexed by ``[size in bytes - 1, end node]``."""
        model, data = self._model, self._data
        char_starts = np.flatnonzero(_is_utf8_char_start(data))
        nodes = char_starts
        states = np.zeros(len(char_starts), np.int64)
        matches = []
        while len(nodes):
            states = model.trie.get_indexer(256 * states + data[nodes]) + 1
            nodes = nodes[states > 0]
            states = states[states > 0]
            matches.append((nodes, model.piece_at[states]))
            nodes = nodes + 1

        char_widths = np.diff(char_starts, append=len(data))
        max_size = max(len(matches), char_widths.max())
        edges = np.full((max_size, len(data)), model.unknown, model.piece_at.dtype)
        for row, (nodes, piece_ids) in zip(edges, matches, strict=False):
            row[nodes] = piece_ids
        is_unknown_char = (
            edges[char_widths - 1, char_starts + char_widths - 1] == model.unknown
        )
        needs_fallback = np.repeat(is_unknown_char, char_widths) & (
            data != SEPARATOR_BYTE
        )
        edges[0, needs_fallback] = model.byte_ids[data[needs_fallback]]
        return edges

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each node's best score, last piece size and gap to the second-best path."""
        forward = np.zeros(len(self._data))
        regrets = np.full(len(self._data), np.inf)
        last_size = np.ones(len(self._data), np.int64)
        nodes, depth = self._fences[:-1] + 1, 1
        while len(nodes):
            # Try the longest piece first, so ties break the same way as in the backward search.
            sizes = np.arange(min(depth, len(self._ending)), 0, -1)[:, None]
            candidate_scores = (
                forward[nodes - sizes]
                + self._model.scores[self._ending[sizes - 1, nodes]]
            )
            best_idx = candidate_scores.argmax(axis=0), np.arange(len(nodes))
            forward[nodes], last_size[nodes] = (
                candidate_scores[best_idx],
                sizes[best_idx[0], 0],
            )
            candidate_scores[best_idx] = -np.inf
            with np.errstate(invalid="ignore"):
                margin = forward[nodes] - candidate_scores.max(axis=0)
            regrets[nodes] = np.fmin(margin, regrets[nodes - last_size[nodes]])
            nodes = nodes[self._data[nodes + 1] != SEPARATOR_BYTE] + 1
            depth = depth + 1
        return forward, last_size, regrets


def _is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _path_to_ids(path: tuple | None, num_words: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(num_words)]
    while path:
        word_idx, piece_id, path = path
        ids[word_idx].append(piece_id)
    return ids
