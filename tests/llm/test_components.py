"""Test star contraction of edges against brute-force connected components."""

from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from courtlake.llm import components
from tests.llm.corpora import brute_force_components


def reference_components(edges: list[tuple]) -> dict:
    return brute_force_components(range(12), lambda low, high: (high, low) in edges)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))), st.integers(1, 9))
def test_contraction_keeps_one_edge_per_node_for_any_buffer_size(pairs, buffer_size):
    edges = sorted((max(pair), min(pair)) for pair in pairs)
    with patch.object(components, "MAX_LINKS_IN_MEMORY", buffer_size):
        batches = list(
            components.contract_edge_batches(np.array([edge]).T for edge in edges)
        )
        hub_batches = components.contract_edge_batches(
            np.array([[11], [parent]]) for parent in range(11)
        )
        assert sum(batch["node"].to_pylist().count(11) for batch in hub_batches) == 1
    contracted = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert reference_components(contracted) == reference_components(edges) and len(
        contracted
    ) <= len(edges)
