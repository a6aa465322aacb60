"""Tests for community detection on a graph that is too large to broadcast."""

from random import Random

from tests.support import collect_multiset, create_df, shuffles
from tunelake.operators.communities import _Graph
from tunelake.workspace import scratch


def test_sweep_shuffles_each_edge_once_and_matches_broadcast_result(
    spark, cluster, monkeypatch
):
    rng = Random(2)
    edges = {
        (a, rng.randrange(a % 4, 2_000, 4)) for a in range(2_000) for _ in range(12)
    }
    edges |= {(node, 2_000) for node in range(2_000)}
    rows = [(*edge[::direction], 1) for edge in sorted(edges) for direction in (1, -1)]
    sweep_calls, original_moved = [], _Graph._moved
    monkeypatch.setattr(
        _Graph,
        "_moved",
        lambda *args: sweep_calls.append(args) or original_moved(*args),
    )

    results = []
    for session in (spark, cluster):
        sweep_calls.clear()
        with scratch(session) as workspace:
            graph = _Graph(
                workspace.keep(
                    create_df(session, "node int, other int, weight int", rows)
                ),
                workspace,
            )
            with shuffles(session) as shuffle_metrics:
                results.append(
                    collect_multiset(graph.improve(graph.singletons(), 0.01)[0])
                )
    assert results[0] == results[1]
    assert 0 < shuffle_metrics["rows"] < (1 + 1.5 * len(sweep_calls)) * len(rows)
