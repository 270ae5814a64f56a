import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import rows
from tierwise.operators.components import connected_components, label_local_components
from tierwise.runtime import create_small_dataframe


def brute_force_components(edges):
    """Compute connected components by merging node sets one edge at a time."""
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_labels_each_node_with_min_id_in_component(edges):
    roots = label_local_components(
        20, *np.array(edges, dtype=np.int64).reshape(-1, 2).T
    )
    for component in brute_force_components(
        edges + [(node, node) for node in range(20)]
    ):
        assert set(roots[list(component)]) == {min(component)}


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_path_star_and_random_graphs_match_brute_force(spark, layout, kind):
    graphs = [
        [(node, node + 1) for node in range(400)],
        [(7, leaf) for leaf in range(300)],
        np.random.default_rng(0).integers(0, 400, (220, 2)).tolist(),
    ]
    to_node_id = str if kind == "string" else int
    graphs = [[(to_node_id(a), to_node_id(b)) for a, b in edges] for edges in graphs]
    edges = [(graph, *edge) for graph, edges in enumerate(graphs) for edge in edges]
    actual = {}
    edges_df = create_small_dataframe(
        spark, edges, f"graph int, node {kind}, other {kind}"
    )
    for graph, node, component in rows(connected_components(edges_df)):
        actual.setdefault(graph, {}).setdefault(component, set()).add(node)
    for graph, edges in enumerate(graphs):
        assert set(map(frozenset, actual[graph].values())) == brute_force_components(
            edges
        )
