"""Compare connected components with a brute-force implementation that merges sets per edge."""

import random

from marketbars.distributed.components import connected_components


def brute_force_components(edges):
    components = set()
    for edge in edges:
        incident = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - incident | {frozenset(edge).union(*incident)}
    return components


def test_matches_brute_force_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [
        *((f"chain {k:03}", f"chain {k + 1:03}") for k in range(150)),
        *(("hub", f"spoke {k}") for k in range(100)),
        *((str(rng.randrange(120)), str(rng.randrange(120))) for _ in range(60)),
        ("loop", "loop"),
        ("", "hub"),
        ("hub", ""),
    ]
    actual = {}
    for node, component in connected_components(spark.createDataFrame(edges)).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, brute_force_components(edges))
    )
