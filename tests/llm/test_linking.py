import random
from collections import Counter

from pyspark.sql import functions as F

from loanstrata.llm.linking import linked_groups, filter_shared_postings, assign_tiles
from loanstrata.sources.scratch import materialize
from tests.builders import to_multiset, table
from tests.llm.corpora import brute_force_components


def test_connected_components_match_brute_force(spark):
    rng = random.Random(1)
    node_keys = {node: set(rng.sample(range(25), 2)) for node in range(120)}
    postings = table(
        spark,
        "key bigint, node bigint",
        *((key, node) for node in node_keys for key in node_keys[node]),
    )

    roots = linked_groups(
        materialize(filter_shared_postings(postings)),
        lambda pairs: pairs.where("(one + other) % 13 = 0"),
    )

    expected = brute_force_components(
        list(node_keys), lambda i, j: node_keys[i] & node_keys[j] and (i + j) % 13 == 0
    )
    assert dict(roots.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_candidate_pair_count_is_linear_in_component_size(spark):
    postings = spark.range(3_000).selectExpr(
        "id AS node", "explode(array(1L, 2L, 3L)) AS key"
    )
    pair_counts = []

    def link_all_but_last_two_nodes(pairs):
        pair_counts.append(pairs.count())
        return pairs.where("one < 2998 AND other < 2998")

    roots = linked_groups(
        materialize(filter_shared_postings(postings)), link_all_but_last_two_nodes
    )

    assert to_multiset(roots, "root") == {(0,): 2_997}
    assert sum(pair_counts) < 3 * 3_000


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    hot_key_df = spark.range(300).selectExpr(
        "0 AS key", "id AS node", "id < 100 AS is_left"
    )
    tiled_df = assign_tiles(
        hot_key_df.union(
            table(
                spark,
                "key int, node bigint, is_left boolean",
                (1, 0, True),
                (1, 1, False),
            )
        ),
        20,
    )

    left = tiled_df.where("is_left").selectExpr("key", "tile", "node AS one")
    right = tiled_df.where("NOT is_left")
    joined_pairs = to_multiset(left.join(right, ["key", "tile"]), "key", "one", "node")
    assert joined_pairs == Counter(
        [(1, 0, 1), *((0, i, j) for i in range(100) for j in range(100, 300))]
    )
    assert tiled_df.groupBy("key", "tile").count().agg(F.max("count")).first()[0] < 80
