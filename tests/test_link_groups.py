"""Link tables: connected groups numbered by their least item, with null as an item."""

import pytest

from variantgraph.operators import components as comp


def links(spark, tokens):
    """Each token is one row of two one-letter items; '_' stands for null."""
    rows = [tuple(None if ch == "_" else ch for ch in t) for t in tokens.split()]
    return spark.createDataFrame(rows, "node_l string, node_r string")


@pytest.mark.parametrize(
    "tokens, expected",
    [
        ("pq rs tq uu vs wx", {1: "p,q,t", 2: "r,s,v", 3: "u", 4: "w,x"}),
        ("hm h_ nh kh hh kh ab", {1: "NULL,h,k,m,n", 2: "a,b"}),
        ("yy zy zz", {1: "y,z"}),
    ],
)
def test_link_groups(spark, tokens, expected):
    groups = comp.link_groups(links(spark, tokens))
    members = {r.group_id: r.members for r in comp.group_members(groups).collect()}
    assert members == expected
    nodes = [r.node for r in groups.collect()]
    assert len(nodes) == len(set(nodes))


def test_repeated_rows_change_nothing(spark):
    once = comp.group_members(comp.link_groups(links(spark, "ab cd"))).collect()
    twice = comp.group_members(comp.link_groups(links(spark, "ab cd ab dc cc"))).collect()
    assert sorted(once) == sorted(twice)
