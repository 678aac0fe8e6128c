"""Pack a bounded pool of documents into context windows, and windows into training steps."""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from operator import attrgetter

import numpy as np

_get_remaining_capacity = attrgetter("gap")


@dataclass(slots=True)
class Piece:
    """A contiguous slice of a document's token `ids`, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return (
            Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length]),
            Piece(self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]),
        )


@dataclass(slots=True)
class ContextWindow:
    size: int
    gap: int
    pieces: list[Piece] = field(default_factory=list)
    # Attention does not cross piece boundaries, so each piece costs the square of its length.
    attention: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.gap -= len(piece)
        self.attention += len(piece) ** 2


def pack_pool(
    pieces: Iterable[Piece], tiers: Sequence[int], max_padding: int
) -> tuple[list[ContextWindow], list[Piece]]:
    """Pack `pieces` into context windows, returning the packed windows and the leftover pieces.

    Tiers are packed from longest to shortest. Each takes the pieces that are too long for the next,
    and fills its remaining capacity with pieces pending for a shorter tier. Only the longest tier's
    windows may be padded, by up to `max_padding` tokens, instead of splitting a piece to fill them.
    The leftover pieces together fit in one window of the shortest tier.
    """
    sizes = sorted(tiers, reverse=True)
    pending, packed = sorted(pieces, key=len), []
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        open_windows = _best_fit_decreasing(
            _take_tier_pieces(pending, size, next_size), size
        )
        packed += _fill_gaps(
            open_windows, pending, max_padding if size == sizes[0] else 0
        )
    return packed, pending


def balance_step(
    windows: Sequence[ContextWindow], num_ranks: int
) -> list[list[ContextWindow]]:
    """Assign a step's windows to ranks in rounds, giving the costliest to the least-loaded rank."""
    batches = [[] for _ in range(num_ranks)]
    windows_by_cost = sorted(windows, key=attrgetter("attention"), reverse=True)
    for start in range(0, len(windows), num_ranks):
        batches_by_load = sorted(
            batches, key=lambda batch: sum(w.attention for w in batch)
        )
        for batch, window in zip(
            batches_by_load, windows_by_cost[start : start + num_ranks]
        ):
            batch.append(window)
    return batches


def _take_tier_pieces(pending: list[Piece], size: int, next_size: int) -> list[Piece]:
    """Remove this tier's pieces from `pending`, split to fit `size`. Short tails are requeued."""
    start = bisect_right(pending, next_size, key=len)
    long_pieces, pending[start:] = pending[start:], []
    tier_pieces = []
    for piece in long_pieces:
        while len(piece) > size:
            head, piece = piece.cut(size)
            tier_pieces.append(head)
        if len(piece) > next_size:
            tier_pieces.append(piece)
        else:
            insort(pending, piece, key=len)
    return tier_pieces


def _best_fit_decreasing(pieces: list[Piece], size: int) -> deque[ContextWindow]:
    """Bin-pack `pieces` without splitting them, and return the windows fullest first."""
    windows = []
    for piece in sorted(pieces, key=len, reverse=True):
        best_idx = bisect_left(windows, len(piece), key=_get_remaining_capacity)
        window = (
            windows.pop(best_idx)
            if best_idx < len(windows)
            else ContextWindow(size, size)
        )
        window.add(piece)
        insort(windows, window, key=_get_remaining_capacity)
    return deque(windows)


def _fill_gaps(
    open_windows: deque[ContextWindow], pending: list[Piece], max_padding: int
) -> list[ContextWindow]:
    """Fill open windows from `pending` and return those that could be filled.

    When `pending` runs out, the emptiest windows are unpacked to supply more pieces.
    """
    packed = []
    while open_windows:
        window = open_windows.popleft()
        while pending and len(pending[0]) <= window.gap or window.gap > max_padding:
            if not pending and not open_windows:
                pending += sorted(window.pieces, key=len)
                return packed
            if not pending:
                pending += sorted(open_windows.pop().pieces, key=len)
            window.add(_take_filler(pending, window.gap))
        packed.append(window)
    return packed


def _take_filler(pending: list[Piece], capacity: int) -> Piece:
    """Pop the longest piece that fits, or else the head of the shortest, to keep splits rare."""
    if num_fitting := bisect_right(pending, capacity, key=len):
        return pending.pop(num_fitting - 1)
    head, pending[0] = pending[0].cut(capacity)
    return head
