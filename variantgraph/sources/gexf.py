"""GEXF 1.2 export of a class graph (static, directed), for graph viewers.

The file has fixed frame lines, one line per node and one per edge, each with a section number
and sort keys. A global sort followed by merging the sorted
partitions into one keeps the line order, so the single output file is valid XML. Labels are
escaped (& first, then <, > and ").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantgraph.functions.text import xml_escape
from variantgraph.operators.graph import Graph

_HEAD = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    '  <graph mode="static" defaultedgetype="directed">',
    "    <nodes>",
]
_MIDDLE = ["    </nodes>", "    <edges>"]
_TAIL = ["    </edges>", "  </graph>", "</gexf>"]


def node_label():
    """The node label: '(' program ',' class ')'."""
    return F.concat(F.lit("("), F.col("program"), F.lit(","), F.col("class"), F.lit(")"))


def gexf_elements(graph: Graph) -> DataFrame:
    """``(element, label, source, target)`` describing the file, with labels unescaped."""
    nodes = graph.vertices.select(
        F.lit("node").alias("element"), node_label().alias("label"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("target"),
    )
    named = graph.vertices.select("id", node_label().alias("_l"))
    edges = (
        graph.edges.join(named.select(F.col("id").alias("src"), F.col("_l").alias("source")), "src")
        .join(named.select(F.col("id").alias("dst"), F.col("_l").alias("target")), "dst")
        .select(F.lit("edge").alias("element"), F.col("type").alias("label"), "source", "target")
    )
    return nodes.unionByName(edges)


def gexf_parts(graph: Graph) -> DataFrame:
    """``(section, key_a, key_b, label)``: what each line of the file is made of, in which order.

    Nodes have their id in ``key_a``, edges their ends in ``key_a`` and ``key_b``; frame lines are whole in ``label``.
    """
    spark = graph.vertices.sparkSession
    frame = [(section, i, 0, line) for section, lines in ((0, _HEAD), (2, _MIDDLE), (4, _TAIL)) for i, line in enumerate(lines)]
    nodes = graph.vertices.select(
        F.lit(1).alias("section"), F.col("id").alias("key_a"), F.lit(0).cast("long").alias("key_b"), node_label().alias("label")
    )
    edges = graph.edges.select(
        F.lit(3).alias("section"), F.col("src").alias("key_a"), F.col("dst").alias("key_b"), F.coalesce("type", F.lit("")).alias("label")
    )
    return spark.createDataFrame(frame, "section int, key_a long, key_b long, label string").unionByName(nodes).unionByName(edges)


def gexf_line():
    """The line of text for a row of :func:`gexf_parts`."""
    first, second, label = F.col("key_a").cast("string"), F.col("key_b").cast("string"), xml_escape(F.col("label"))
    node = F.concat(F.lit('      <node id="'), first, F.lit('" label="'), label, F.lit('" />'))
    edge = F.concat(F.lit('      <edge source="'), first, F.lit('" target="'), second, F.lit('" label="'), label, F.lit('" />'))
    return F.when(F.col("section") == 1, node).when(F.col("section") == 3, edge).otherwise(F.col("label"))


def write_gexf(graph: Graph, path: str) -> None:
    """Write the graph as one GEXF file (a single text part) in folder ``path``.

    One task writes the file, so it is sent ids and labels; the longer lines are made where they are written.
    """
    parts = gexf_parts(graph).orderBy("section", "key_a", "key_b", "label")
    parts.select(gexf_line().alias("line")).coalesce(1).write.mode("errorifexists").text(path)
