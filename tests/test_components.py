"""Connected components of long, bushy and odd graphs."""

from nestlake.operators.graph import connected_components, shortest_path_lengths


def test_a_long_path_is_one_component(spark):
    path = spark.range(2_000).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in connected_components(path).select("component").distinct().collect()} == {0}


def test_stars_loops_and_nulls(spark):
    rows = [(5, 1), (6, 1), (7, 5), (9, 9), (None, 3), (20, 30), (30, 20), (20, 30)]
    edges = spark.createDataFrame(rows, "a long, b long")
    found = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert found == {1: 1, 5: 1, 6: 1, 7: 1, 9: 9, 20: 20, 30: 20}
    assert connected_components(edges.limit(0)).count() == 0


def test_shortest_paths_along_a_path(spark):
    edges = spark.range(12).selectExpr("id as src", "id + 1 as dst")
    assert {(r.src, r.dst): r.hops for r in shortest_path_lengths(edges).collect()} == {
        (i, j): j - i for i in range(12) for j in range(i + 1, 13)
    }
