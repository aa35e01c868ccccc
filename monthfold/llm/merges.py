"""Byte-pair encoding (BPE) merges over independent word fragments.

If two bytes are never adjacent in any vocabulary token, no merge can join them. A word can be
split at every such pair, and its fragments encoded independently and concatenated.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from monthfold.llm.words import run_sums, run_offsets

# Longer fragments are merged individually with a heap to avoid time quadratic in their length.
_MAX_VECTORIZED_LENGTH = 48
_NONE = -1


class MergeTable:
    """Merge rules for a byte-level vocabulary that represents each byte as one character."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        left, right, self._merged = (
            np.array(
                [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
                np.int64,
            )
            .reshape(-1, 3)
            .T
        )
        self._pairs = pd.Index(left << 32 | right)
        self._rank_of = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

        alphabet = [
            *map(chr, range(1 + max(ord(t) for t in vocabulary if len(t) == 1)))
        ]
        self._inner_id = np.array([vocabulary.get(byte, _NONE) for byte in alphabet])
        self._final_id = np.array(
            [vocabulary.get(byte + suffix, _NONE) for byte in alphabet]
        )

        code_points, lengths = _code_points(
            [(a + b).removesuffix(suffix) for a, b in merges]
        )
        non_start_idx = np.setdiff1d(np.arange(len(code_points)), run_offsets(lengths))
        self._joinable = np.zeros((len(alphabet), len(alphabet)), bool)
        self._joinable[code_points[non_start_idx - 1], code_points[non_start_idx]] = (
            True
        )

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words into a flat array of token ids and a token count per word."""
        code_points, lengths = _code_points(words)
        ids = self._inner_id[code_points]
        last_idx = np.cumsum(lengths) - 1
        ids[last_idx] = self._final_id[code_points[last_idx]]

        starts = self.fragment_starts(code_points, lengths)
        sizes = np.diff(starts, append=len(code_points))
        self._merge_in_bulk(ids, starts, sizes)
        for start, size in zip(
            starts[sizes > _MAX_VECTORIZED_LENGTH],
            sizes[sizes > _MAX_VECTORIZED_LENGTH],
        ):
            ids[start : start + size] = self._merge_from_heap(
                ids[start : start + size].tolist()
            )
        return ids[ids != _NONE], run_sums(ids != _NONE, lengths)

    def fragment_starts(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the safe split offsets: at word starts and between bytes that no token joins."""
        is_boundary = ~self._joinable[np.roll(code_points, 1), code_points]
        is_boundary[run_offsets(lengths)] = True
        return np.flatnonzero(is_boundary)

    def _merge_in_bulk(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge all short fragments in place, as rows of a matrix that loses one column per step.

        At each step, a row either merges its lowest-ranked pair or is written back as finished.
        Fragments whose length matches the new width are then appended to the matrix.
        """
        max_width = min(sizes.max(initial=1), _MAX_VECTORIZED_LENGTH)
        rows = np.empty((0, max_width), np.int64)
        row_starts = starts[:0]
        for width in range(max_width, 1, -1):
            new_starts = starts[sizes == width]
            positions = new_starts[:, None] + np.arange(width)
            rows = np.concatenate([rows, ids[positions]])
            row_starts = np.concatenate([row_starts, new_starts])
            ids[positions] = _NONE

            ranks = self._pairs.get_indexer((rows[:, :-1] << 32 | rows[:, 1:]).ravel())
            ranks = ranks.reshape(-1, width - 1)
            # Viewed as unsigned, the -1 of an unknown pair sorts after every valid rank.
            best_idx = ranks.view(np.uintp).argmin(axis=1)
            row_idx = np.arange(len(rows))
            rank = ranks[row_idx, best_idx]
            can_merge = rank != _NONE
            ids[row_starts[~can_merge, None] + np.arange(width)] = rows[~can_merge]

            rows[row_idx[can_merge], best_idx[can_merge]] = self._merged[
                rank[can_merge]
            ]
            keep_mask = can_merge[:, None] & (np.arange(width) != best_idx[:, None] + 1)
            rows = rows[keep_mask].reshape(-1, width - 1)
            row_starts = row_starts[can_merge]
        ids[row_starts] = rows[:, 0]

    def _merge_from_heap(self, ids: list[int]) -> list[int]:
        end = len(ids)
        prev_pos = [*range(-1, end)]
        next_pos = [*range(1, end + 1)]
        heap = []

        def rank_at(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end:
                return None
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := rank_at(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(end))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos] = int(self._merged[rank]), _NONE
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_candidates(prev_pos[pos], pos)
        return ids


def _code_points(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return code_points, np.fromiter(map(len, words), np.int64, len(words))
