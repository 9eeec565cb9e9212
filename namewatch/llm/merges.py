"""Apply ranked byte-pair encoding (BPE) merges and compute the lookahead needed for stable tokens."""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from namewatch.llm.batches import concat_bytes, lengths_to_offsets

# Pieces up to this many bytes use the vectorized merge, which takes time quadratic in piece length.
_SHORT_PIECE_BYTES = 128
_NO_MERGE = np.iinfo(np.uint32).max
_DELETED = -1
_BORDER = ((1, 1), (0, 0))


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return a lookahead, in bytes, beyond which further input cannot change a token.

    Appended input first affects the last token. The change then propagates one token left for each merge
    (left, right) that it enables or prevents, where `right` starts with the previously changed token and the merge
    ranks after the previous one. The result is the maximum distance covered by such a chain.
    """
    max_distance: dict[bytes, int] = {}
    for left, right in merges:
        prefix_distance = max(
            max_distance.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        max_distance[left] = max(max_distance.get(left, 0), prefix_distance + len(left))
    return max(max_distance.values(), default=0)


class MergeList:
    """Encodes byte sequences as token ids, merging the lowest-rank pair first and breaking ties left to right."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(token, -1) >= rank
            for rank, merge in enumerate(merges)
            for token in merge
        ):
            raise ValueError(
                "a merge uses a token that a later merge makes, so no lookahead is sufficient"
            )
        self.lookahead = sufficient_lookahead(merges)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._rank_of = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        if len(self._rank_of) < len(merges):
            raise ValueError("a merge is listed twice")
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._results = np.array(
            [ids[left + right] for left, right in merges], np.int32
        )

    def apply(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each piece. Pieces must be non-empty."""
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = lengths_to_offsets(lengths)
        ids = self._byte_ids[np.frombuffer(concat_bytes(pieces), np.uint8)]
        tokens = np.full(len(ids), _DELETED, np.int32)
        is_short = lengths <= _SHORT_PIECE_BYTES
        self._merge_side_by_side(ids, offsets[:-1][is_short], lengths[is_short], tokens)
        for piece_idx in np.flatnonzero(~is_short):
            span = slice(offsets[piece_idx], offsets[piece_idx + 1])
            tokens[span] = self._merge_with_heap(ids[span])
        token_mask = tokens != _DELETED
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_mask)[offsets], tokens[token_mask]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Unknown pairs get -1, which wraps to `_NO_MERGE` when cast to unsigned."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, out: np.ndarray
    ) -> None:
        """Merge short pieces into `out`, vectorized as columns of a matrix padded above and below with `_DELETED`.

        Pieces are processed longest first. Each iteration applies one merge per column, after which the pieces
        whose length matches the new token count are added to the matrix.
        """
        active_offsets = np.empty(0, np.int64)
        for length in range(lengths.max(initial=0), 0, -1):
            if not len(active_offsets):
                tokens = np.empty((length + 2, 0), np.int32)
                ranks = np.empty((length + 1, 0), np.uint32)
            positions = np.arange(length)[:, None]
            if len(new_offsets := offsets[lengths == length]):
                new_tokens = np.pad(
                    ids[new_offsets + positions], _BORDER, constant_values=_DELETED
                )
                new_ranks = np.pad(
                    self._ranks(new_tokens[1:-2], new_tokens[2:-1]),
                    _BORDER,
                    constant_values=_NO_MERGE,
                )
                active_offsets = np.concatenate([active_offsets, new_offsets])
                tokens = np.hstack([tokens, new_tokens])
                ranks = np.hstack([ranks, new_ranks])
            if len(active_offsets):
                best_merges = (
                    ranks << 8 | np.arange(length + 1, dtype=np.uint32)[:, None]
                ).min(axis=0)
                can_merge = best_merges >> 8 < len(self._results)
                out[active_offsets[~can_merge] + positions] = tokens[1:-1].compress(
                    ~can_merge, axis=1
                )
                active_offsets = active_offsets[can_merge]
                best_merges = best_merges[can_merge]
                tokens = tokens.compress(can_merge, axis=1)
                ranks = ranks.compress(can_merge, axis=1)
                tokens, ranks = self._merge_rows(
                    tokens, ranks, best_merges & 0xFF, best_merges >> 8
                )

    def _merge_rows(
        self,
        tokens: np.ndarray,
        ranks: np.ndarray,
        row_indices: np.ndarray,
        merge_ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each column's token at `row_indices` with the next one, and update the two adjacent pair ranks."""
        n_columns = len(row_indices)
        shift_mask = np.arange(len(ranks), dtype=np.uint32)[:, None] >= row_indices
        tokens = tokens[:-1] + np.diff(tokens, axis=0) * shift_mask
        ranks = ranks[:-1] + np.diff(ranks, axis=0) * shift_mask[:-1]
        flat_indices = row_indices.astype(np.int64) * n_columns + np.arange(n_columns)
        merged_ids = self._results.take(merge_ranks)
        tokens.put(flat_indices, merged_ids)
        ranks.put(
            flat_indices - n_columns,
            self._ranks(tokens.take(flat_indices - n_columns), merged_ids),
        )
        ranks.put(
            flat_indices, self._ranks(merged_ids, tokens.take(flat_indices + n_columns))
        )
        return tokens, ranks

    def _merge_with_heap(self, ids: np.ndarray) -> list[int]:
        """Merge one long piece in O(n log n). Each token is stored at its first byte, with `_DELETED` elsewhere."""
        # The trailing sentinel marks both ends of the piece, since index -1 also refers to it.
        tokens = [*ids.tolist(), _DELETED]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 2))

        def get_rank(pos: int) -> int | None:
            return (
                None
                if tokens[pos] == _DELETED
                else self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])
            )

        heap = [
            rank << 32 | pos
            for pos in range(len(ids))
            if (rank := get_rank(pos)) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), 1 << 32)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._results[rank]), _DELETED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for pair_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(pair_pos)) is not None:
                        heappush(heap, rank << 32 | pair_pos)
        return tokens[:-1]
