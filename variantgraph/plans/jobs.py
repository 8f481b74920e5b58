"""Jobs: read input files, validate, compute, and write result tables.

Every job takes its input and output locations as arguments and writes under the output
folder only. Nothing is deleted: a target that exists makes the job fail, and source files
are left as they are. Each job returns its main result, read back from what it wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantgraph.functions.labels import DEFAULT_THRESHOLD, is_not_none_type
from variantgraph.operators import components as comp
from variantgraph.operators import families, followup, history, merging
from variantgraph.operators import graph as gr
from variantgraph.operators import metrics as met
from variantgraph.operators import mining as mine
from variantgraph.operators import relations as rel
from variantgraph.sources import csv as csvio
from variantgraph.sources.gexf import gexf_elements, write_gexf
from variantgraph.session import scratch_path, short_lived
from variantgraph.sources.tables import (
    COMPARISON_COLUMNS,
    PAIR_KEYS,
    RELATION_DDL,
    exports_as_relations,
    read_table,
    unusable_exports,
    usable_exports,
)
from variantgraph.streaming import intake


def read_comparisons(spark: SparkSession, path: str, input_format: str = "csv") -> DataFrame:
    """Comparison rows as the 17 declared text columns plus ``input_file``.

    CSV files must carry a header; columns are bound by name. A parquet table with the same
    column names is read the same way.
    """
    if input_format == "csv":
        return csvio.read_comparisons_text(spark, path)
    table = spark.read.parquet(path)
    return table.select(
        *[F.col(c).cast("string").alias(c) for c in COMPARISON_COLUMNS],
        F.col("_metadata.file_path").alias("input_file"),
    )


def read_exports(spark: SparkSession, path: str, input_format: str = "csv") -> DataFrame:
    """Exported relation rows bound by position (CSV part files without header) or by name
    (parquet), with the file each row came from in ``export_file``."""
    if input_format == "csv":
        return csvio.read_relation_exports(spark, path, header=False)
    return spark.read.parquet(path)


def _relation_parts(spark: SparkSession, input_path: str, output: str, input_format: str, thresholds: tuple) -> DataFrame:
    """Write ``quarantine`` and the CSV parts of ``relations``, and read these back."""
    rows = read_comparisons(spark, input_path, input_format)
    no_key = F.greatest(*[F.col(c).isNull() for c in PAIR_KEYS])
    needed = (*PAIR_KEYS, "result")
    # Both tables come from one pass over the files. Only rows set aside need more than what is counted.
    rows = rows.select(*[c if c in needed else F.when(no_key, F.col(c)).alias(c) for c in rows.columns])
    with short_lived(spark, "comparisons") as write:
        rows = write(rows, "rows")
        rel.null_key_rows(rows).write.mode("errorifexists").parquet(f"{output}/quarantine")
        csvio.write_csv(rel.class_relations(rel.keyed_rows(rows), *thresholds), f"{output}/relations", header=True)
    return csvio.read_csv(spark, f"{output}/relations", header=True, schema=RELATION_DDL)


def _single_relation_file(spark: SparkSession, output: str) -> None:
    csvio.consolidate(spark, source=f"{output}/relations", target=f"{output}/relations_single",
                      schema=RELATION_DDL, n_files=1, source_header=True, header=True)


def class_relations_job(spark: SparkSession, input_path: str, output: str,
                        threshold: float = DEFAULT_THRESHOLD, input_format: str = "csv",
                        subtyping_threshold: float | None = None, overloading_threshold: float | None = None) -> DataFrame:
    """Comparison files to the relation table of every ordered program pair.

    ``threshold`` is for parametric relations; each of the others defaults to the one before it.

    Writes ``quarantine`` (rows with a null key, with their file), ``relations`` (CSV parts
    with a header) and ``relations_single`` (the same rows as one CSV file).
    """
    thresholds = threshold, subtyping_threshold, overloading_threshold
    relations = _relation_parts(spark, input_path, output, input_format, thresholds)
    _single_relation_file(spark, output)
    return relations


def variability_job(spark: SparkSession, input_path: str, output: str, m: int = 2,
                    threshold: float = DEFAULT_THRESHOLD, input_format: str = "csv",
                    subtyping_threshold: float | None = None, overloading_threshold: float | None = None) -> DataFrame:
    """Comparison files to per-program variability degrees.

    Writes the relation table as :func:`class_relations_job` does, then ``variability``
    (parquet): program, k, pv, sv, ov, psv, with components over non-'none' relations.
    """
    thresholds = threshold, subtyping_threshold, overloading_threshold
    relations = _relation_parts(spark, input_path, output, input_format, thresholds)
    # One task writes the single file, so the degrees are computed meanwhile.
    with ThreadPoolExecutor(1) as aside:
        single = aside.submit(_single_relation_file, spark, output)
        result = met.variability_degree(gr.graph_of_relations(relations).checkpointed(), m)
        result.write.mode("errorifexists").parquet(f"{output}/variability")
        single.result()
    return spark.read.parquet(f"{output}/variability")


def relation_export_load(spark: SparkSession, input_path: str, output: str, input_format: str = "csv") -> DataFrame:
    """Relation part files to a clean relation table.

    Header lines and rows with a null key or total go to ``quarantine``; usable rows are
    de-duplicated across part files, renamed to the relation schema and written to ``relations``.
    """
    exports = read_exports(spark, input_path, input_format)
    unusable_exports(exports).write.mode("errorifexists").parquet(f"{output}/quarantine")
    exports_as_relations(usable_exports(exports)).write.mode("errorifexists").parquet(f"{output}/relations")
    return spark.read.parquet(f"{output}/relations")


def relation_graph_job(spark: SparkSession, input_path: str, output: str, input_format: str = "csv") -> DataFrame:
    """Relation part files to the graph's ``vertices`` (id, program, class) and ``edges``
    (src, dst, type) tables; fails if two classes get the same id. Returns per-program counts."""
    graph = gr.relation_graph(read_exports(spark, input_path, input_format))
    graph.vertices.write.mode("errorifexists").parquet(f"{output}/vertices")
    graph.edges.write.mode("errorifexists").parquet(f"{output}/edges")
    stored = gr.Graph(spark.read.parquet(f"{output}/vertices"), spark.read.parquet(f"{output}/edges"))
    return gr.relation_graph_program_summary(stored)


def gexf_export_job(spark: SparkSession, input_path: str, output: str, src_program: str = "P03",
                    dst_program: str = "P06", input_format: str = "parquet") -> DataFrame:
    """Typed relations from one program to another as a GEXF file; every vertex stays."""
    graph = gr.relation_graph(read_exports(spark, input_path, input_format)).checkpointed()
    kept = graph.with_edges(gr.subgraph_by_edge(graph, gr.typed_between(src_program, dst_program)))
    write_gexf(kept, f"{output}/graph.gexf")
    return gexf_elements(kept)


def gexf_export(spark: SparkSession, input_path: str, output: str, input_format: str = "parquet") -> DataFrame:
    """The whole relation graph as a GEXF file."""
    graph = gr.relation_graph(read_exports(spark, input_path, input_format)).checkpointed()
    write_gexf(graph, f"{output}/graph.gexf")
    return gexf_elements(graph)


def variability_report_job(spark: SparkSession, input_path: str, output: str, m: int = 2,
                           input_format: str = "csv") -> DataFrame:
    """Relation part files to the variability report: a row per program and qualifying class."""
    graph = gr.relation_graph(read_exports(spark, input_path, input_format)).checkpointed()
    met.variability_report_rows(graph, m).write.mode("errorifexists").parquet(f"{output}/report")
    return spark.read.parquet(f"{output}/report")


def link_groups_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """A link table to ``groups`` (node, group_id) and ``members`` (group_id, n_items, members)."""
    groups = comp.link_groups(spark.read.parquet(input_path))
    groups.write.mode("errorifexists").parquet(f"{output}/groups")
    stored = spark.read.parquet(f"{output}/groups")
    comp.group_members(stored).write.mode("errorifexists").parquet(f"{output}/members")
    return spark.read.parquet(f"{output}/members")


def connected_subgraph_scoring_job(spark: SparkSession, input_path: str, output: str,
                                   src_program: str = "P03", dst_program: str = "P06",
                                   input_format: str = "parquet") -> DataFrame:
    """Every connected vertex set of the typed relations from one program to another, scored
    by programs spanned and relation densities; members as sorted 'program:class' texts."""
    graph = gr.relation_graph(read_exports(spark, input_path, input_format)).checkpointed()
    kept = graph.with_edges(gr.subgraph_by_edge(graph, gr.typed_between(src_program, dst_program)))
    scored = mine.score_sets(kept, mine.connected_sets(kept))
    names = graph.vertices.select("id", F.concat_ws(":", "program", "class").alias("_name"))
    named = (
        scored.select("members", F.explode("members").alias("id"))
        .join(names, "id")
        .groupBy("members")
        .agg(F.array_sort(F.collect_list("_name")).alias("names"))
    )
    result = scored.join(named, "members").select(
        F.col("names").alias("members"), "k", "m_color", "ps", "ss", "os", "ns"
    )
    result.write.mode("errorifexists").parquet(f"{output}/scores")
    return spark.read.parquet(f"{output}/scores")


def _stored(result: DataFrame, path: str) -> DataFrame:
    result.write.mode("errorifexists").parquet(path)
    return result.sparkSession.read.parquet(path)


def comparison_validation_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """A comparison table to a fault ``report`` per tool file, and its null-key rows in ``quarantine``."""
    rows = spark.read.parquet(input_path)
    rel.null_key_rows(rows).write.mode("errorifexists").parquet(f"{output}/quarantine")
    return _stored(rel.comparison_validation(rows), f"{output}/report")


def comparison_intake_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Comparison files not taken in before to ``accepted`` rows, and to ``null_keys`` and ``broken`` what can't be used.

    Returns the report of all files so far: how many of their rows went where, and needed columns that
    they lack. Run it again as files arrive; see ``streaming.intake``.
    """
    intake.start_intake(spark, input_path, output, f"{output}/progress").awaitTermination()
    return intake.file_report(spark, output).drop("version")


def relation_change_job(spark: SparkSession, input_path: str, earlier_path: str, output: str,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Comparisons and earlier exports (both parquet) to ``changes``: relations added, removed or retyped."""
    new = rel.class_relations(rel.keyed_rows(spark.read.parquet(input_path)), threshold)
    earlier = exports_as_relations(usable_exports(spark.read.parquet(earlier_path)))
    return _stored(followup.relation_changes(new, earlier), f"{output}/changes")


def sharing_blocks_job(spark: SparkSession, input_path: str, output: str, input_format: str = "parquet") -> DataFrame:
    """Exports to ``classes``, each with the programs that share its family, and ``blocks``, a row per such set."""
    graph = gr.relation_graph(read_exports(spark, input_path, input_format)).checkpointed()
    classes = _stored(met.program_blocks(graph), f"{output}/classes")
    return _stored(met.sharing_blocks(graph, classes), f"{output}/blocks")


def next_comparisons_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """A comparison table to ``pairs``: the classes to compare next."""
    return _stored(followup.next_comparisons(spark.read.parquet(input_path)), f"{output}/pairs")


def method_counterparts_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """A comparison table to ``counterparts``: each method's closest match in every other program."""
    return _stored(followup.method_counterparts(spark.read.parquet(input_path)), f"{output}/counterparts")


def variation_points_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """A comparison table to ``points``: members that only some of the programs with a class use."""
    return _stored(merging.variation_points(spark.read.parquet(input_path)), f"{output}/points")


def renamed_classes_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """A comparison table to ``pairs``: classes that another program holds under a different name."""
    return _stored(merging.renamed_classes(spark.read.parquet(input_path)), f"{output}/pairs")


def relation_history_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """A comparison table to ``history``: from when to when each class relation had which type."""
    return _stored(history.relation_history(spark.read.parquet(input_path)), f"{output}/history")


def feature_hierarchy_job(spark: SparkSession, input_path: str, output: str, input_format: str = "parquet") -> DataFrame:
    """Exports to ``requirements``: which blocks of shared classes presuppose which others."""
    graph = gr.relation_graph(read_exports(spark, input_path, input_format)).checkpointed()
    return _stored(merging.block_requirements(met.program_blocks(graph)), f"{output}/requirements")


def class_families_job(spark: SparkSession, vertices_path: str, edges_path: str, output: str) -> DataFrame:
    """A class graph (parquet) to ``families``: every class with its family of closely related classes."""
    graph = gr.class_graph(spark.read.parquet(vertices_path), spark.read.parquet(edges_path))
    related = graph.with_edges(graph.edges.where(is_not_none_type("type"))).checkpointed()
    return _stored(families.class_families(related), f"{output}/families")


def append_relations_job(spark: SparkSession, relations: DataFrame, folder: str) -> DataFrame:
    """Append relation rows to a folder of headerless CSV parts, grouped by program pair, and
    return the folder's rows read back by position."""
    csvio.append_relations(relations, folder, header=False)
    return csvio.read_relations(spark, folder, header=False)


# ---------------------------------------------------------------- runs over a folder of tables


def csv_append_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the relation table of the comparisons to a new folder and read it back."""
    relations = rel.class_relations(read_table(spark, data_dir, "method_comparisons"))
    return append_relations_job(spark, relations, scratch_path(spark, "csv-append"))


def gexf_export_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole relation graph of the exports table as GEXF."""
    return gexf_export(spark, f"{data_dir}/relation_exports.parquet", scratch_path(spark, "gexf"))


def gexf_export_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed P03-to-P06 relations of the exports table as GEXF."""
    return gexf_export_job(spark, f"{data_dir}/relation_exports.parquet", scratch_path(spark, "gexf-pair"))


def link_groups_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the link table and write both group tables."""
    return link_groups_job(spark, f"{data_dir}/link_pairs.parquet", scratch_path(spark, "link-groups"))


def connected_subgraph_scoring_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the connected sets of the typed P03-to-P06 relations of the exports table."""
    return connected_subgraph_scoring_job(
        spark, f"{data_dir}/relation_exports.parquet", scratch_path(spark, "connected-sets")
    )


def comparison_validation_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the comparisons table, writing the report and the rows set aside."""
    return comparison_validation_job(spark, f"{data_dir}/method_comparisons.parquet", scratch_path(spark, "validation"))


def relation_change_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations of the comparisons table held against the exports table."""
    return relation_change_job(spark, f"{data_dir}/method_comparisons.parquet", f"{data_dir}/relation_exports.parquet",
                               scratch_path(spark, "relation-changes"))


def sharing_blocks_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of programs that share classes, from the exports table."""
    return sharing_blocks_job(spark, f"{data_dir}/relation_exports.parquet", scratch_path(spark, "sharing-blocks"))


def next_comparisons_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class pairs to compare next, from the comparisons table."""
    return next_comparisons_job(spark, f"{data_dir}/method_comparisons.parquet", scratch_path(spark, "next-comparisons"))


def method_counterparts_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest counterparts of all methods, from the comparisons table."""
    return method_counterparts_job(spark, f"{data_dir}/method_comparisons.parquet", scratch_path(spark, "counterparts"))


def variation_points_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variation points of the comparisons table."""
    return variation_points_job(spark, f"{data_dir}/method_comparisons.parquet", scratch_path(spark, "variation-points"))


def renamed_classes_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed classes of the comparisons table."""
    return renamed_classes_job(spark, f"{data_dir}/method_comparisons.parquet", scratch_path(spark, "renamed-classes"))


def relation_history_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the class relations of the comparisons table."""
    return relation_history_job(spark, f"{data_dir}/method_comparisons.parquet", scratch_path(spark, "relation-history"))


def feature_hierarchy_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requirements between the blocks of the exports table."""
    return feature_hierarchy_job(spark, f"{data_dir}/relation_exports.parquet", scratch_path(spark, "feature-hierarchy"))


def class_families_job_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of the class graph's tables."""
    return class_families_job(spark, f"{data_dir}/class_vertices.parquet", f"{data_dir}/class_edges.parquet",
                              scratch_path(spark, "class-families"))
