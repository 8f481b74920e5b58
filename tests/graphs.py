"""Small graphs for tests, as Spark DataFrames."""

from variantgraph.operators.graph import Graph, class_graph

VERTEX_DDL = "id long, program string, class string"
EDGE_DDL = "src long, dst long, type string"


def make_graph(spark, vertices, edges) -> Graph:
    return class_graph(spark.createDataFrame(vertices, VERTEX_DDL), spark.createDataFrame(edges, EDGE_DDL))


# Sales programs. Three baskets are related in a triangle, with a till and a tax class hanging on it in a
# row; two price classes are related both ways; an admin class has a 'none' link to one of them.
SALES_V = [(21, "web", "Basket"), (22, "web", "Price"), (23, "web", "Tax"), (28, "web", "Admin"),
           (24, "app", "Basket"), (25, "app", "Price"), (26, "kiosk", "Basket"), (27, "kiosk", "Till")]
SALES_E = [(21, 24, "parametric"), (24, 26, "subtyping"), (26, 21, "parametric"), (27, 26, "overloading"),
           (23, 27, "parametric"), (22, 25, "subtyping"), (25, 22, "overloading"), (28, 25, "none")]

# A path 31 - 34 - 32 - 35, every vertex in its own program.
PATH_V = [(31, "k", "Item"), (32, "l", "Item"), (34, "m", "Item"), (35, "n", "Item")]
PATH_E = [(31, 34, "parametric"), (34, 32, "parametric"), (32, 35, "subtyping")]

# Two triangles sharing an edge, a pendant edge and an isolated vertex.
CLIQUES_V = [(i, "p", f"c{i}") for i in range(1, 7)]
CLIQUES_E = [(1, 2, "none"), (1, 3, "none"), (2, 3, "none"), (2, 4, "none"), (3, 4, "none"), (4, 5, "none")]
