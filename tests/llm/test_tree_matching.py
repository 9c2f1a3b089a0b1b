import random
from itertools import pairwise

import pytest

from reeltally.llm.tree_matching import TreeMatcher


def count_max_matched_nodes(left, right):
    if left.label != right.label:
        return 0
    prev_row = [0] * (len(left.children) + 1)
    for right_child in right.children:
        curr_row = [0]
        for i, left_child in enumerate(left.children):
            curr_row.append(
                max(
                    curr_row[i],
                    prev_row[i + 1],
                    prev_row[i] + count_max_matched_nodes(left_child, right_child),
                )
            )
        prev_row = curr_row
    return 1 + prev_row[-1]


@pytest.mark.parametrize("width", [3, 40, 150])
def test_alignment_preserves_order_and_maximizes_matched_nodes(width):
    rng, matcher = random.Random(width), TreeMatcher()

    def generate_tree(label, max_children, depth):
        n_children = rng.randint(0, max_children) if depth else 0
        children = [
            generate_tree(rng.choice("ab"), 3, depth - 1) for _ in range(n_children)
        ]
        return matcher.shape(label, children)

    for _ in range(20):
        reference_tree, new_tree = generate_tree("top", width, 3), generate_tree(
            "top", width, 3
        )
        pairs = sorted(matcher.partners(reference_tree, new_tree).items())
        assert all(pair[1] < next_pair[1] for pair, next_pair in pairwise(pairs))
        match_counts = [
            count_max_matched_nodes(
                reference_tree.children[reference_index], new_tree.children[new_index]
            )
            for new_index, reference_index in pairs
        ]
        assert all(match_counts) and 1 + sum(match_counts) == count_max_matched_nodes(
            reference_tree, new_tree
        )
