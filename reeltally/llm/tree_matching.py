"""Simple tree matching (Yang, 1991): find the maximum order-preserving matching of two trees.

The result is exact for trees of any size. Identical subtrees are interned, so one comparison is
reused for all copies, and a common prefix of children needs no comparison. Aligning the remaining
m and n children takes O(m * n) time, but only a few rows of the dynamic programming (DP) table are
held in memory at once.
"""

from collections.abc import Generator, Iterable, Sequence
from dataclasses import dataclass
from typing import Any
from weakref import WeakValueDictionary

import numpy as np

# The score cache is cleared at this size, and scores are recomputed on demand.
SCORE_CACHE_MAX_SIZE = 1 << 19

Call = Generator["Call", Any, Any]


def run(call: Call) -> Any:
    """Trampoline a generator that yields its recursive calls, avoiding the recursion limit."""
    stack, result = [call], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result


@dataclass(slots=True, eq=False, weakref_slot=True)
class Shape:
    """A labelled tree and its node count."""

    label: str
    children: tuple["Shape", ...] = ()
    size: int = 1


class TreeMatcher:
    """Builds interned shapes and matches them, caching the scores."""

    def __init__(self) -> None:
        self._shapes: WeakValueDictionary[tuple, Shape] = WeakValueDictionary()
        self._scores: dict[tuple[Shape, Shape], int] = {}

    def shape(self, label: str, children: Iterable[Shape] = ()) -> Shape:
        child_shapes = tuple(children)
        if not (shape := self._shapes.get((label, child_shapes))):
            size = 1 + sum(child.size for child in child_shapes)
            shape = self._shapes[label, child_shapes] = Shape(label, child_shapes, size)
        return shape

    def partners(self, reference: Shape, candidate: Shape) -> dict[int, int]:
        """Map the index of each matched child of ``candidate`` to its index in ``reference``."""
        prefix_len = _common_prefix_length(reference, candidate)
        matches = {index: index for index in range(prefix_len)}
        if prefix_len == min(len(reference.children), len(candidate.children)):
            return matches
        columns = _Columns(reference.children[prefix_len:])

        def backtrack(start: int, end: int, start_scores: np.ndarray) -> Call:
            """Match rows ``start:end`` in reverse and return the number of remaining columns."""
            if end - start > 1:
                mid = (start + end) // 2
                mid_scores = yield self._advance(
                    columns, candidate.children[start:mid], start_scores
                )
                column = yield backtrack(mid, end, mid_scores)
                return (yield backtrack(start, mid, start_scores[: column + 1]))
            end_scores = yield self._advance(
                columns, candidate.children[start:end], start_scores
            )
            column = int(end_scores.argmax())
            if end_scores[column] > start_scores[column]:
                column -= 1
                matches[start] = prefix_len + column
            return column

        run(backtrack(prefix_len, len(candidate.children), columns.unmatched))
        return matches

    def _score(self, reference: Shape, candidate: Shape) -> Call:
        """Return the maximum number of matched nodes for two trees with the same root label."""
        prefix_len = _common_prefix_length(reference, candidate)
        score = 1 + sum(child.size for child in candidate.children[:prefix_len])
        if prefix_len < min(len(reference.children), len(candidate.children)):
            columns = _Columns(reference.children[prefix_len:])
            dp_row = yield self._advance(
                columns, candidate.children[prefix_len:], columns.unmatched
            )
            score += int(dp_row[-1])
        if len(self._scores) >= SCORE_CACHE_MAX_SIZE:
            self._scores.clear()
        self._scores[reference, candidate] = score
        return score

    def _advance(
        self, columns: "_Columns", rows: Sequence[Shape], dp_row: np.ndarray
    ) -> Call:
        """Return ``dp_row``, the best score for each column prefix, after processing ``rows``."""
        for row in rows:
            if same_label_shapes := columns.by_label.get(row.label):
                scores = np.zeros(columns.n_kinds, np.int32)
                for shape_id, shape in same_label_shapes:
                    scores[shape_id] = self._scores.get((shape, row)) or (
                        yield self._score(shape, row)
                    )
                match_scores = dp_row[:-1] + scores[columns.kinds[: len(dp_row) - 1]]
                dp_row = dp_row.copy()
                np.maximum.accumulate(
                    np.maximum(dp_row[1:], match_scores), out=dp_row[1:]
                )
        return dp_row


class _Columns:
    """The columns of the DP table, dictionary-encoded so that identical shapes share an id."""

    def __init__(self, shapes: Sequence[Shape]) -> None:
        shape_ids: dict[Shape, int] = {}
        self.kinds = np.array(
            [shape_ids.setdefault(shape, len(shape_ids)) for shape in shapes]
        )
        self.n_kinds = len(shape_ids)
        self.unmatched = np.zeros(len(shapes) + 1, np.int32)
        self.by_label: dict[str, list[tuple[int, Shape]]] = {}
        for shape, shape_id in shape_ids.items():
            self.by_label.setdefault(shape.label, []).append((shape_id, shape))


def _common_prefix_length(left: Shape, right: Shape) -> int:
    """Count the identical leading children. Matching these to each other is always optimal."""
    prefix_len = 0
    for left_child, right_child in zip(left.children, right.children):
        if left_child is not right_child:
            break
        prefix_len += 1
    return prefix_len
