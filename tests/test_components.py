"""Connected components of made-up graphs."""

from __future__ import annotations

from logweave.operators.components import connected_components


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (80, 90), (7, 7)], "x long, y long")
    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {(k, 0) for k in range(41)} | {(80, 80), (90, 80)}
