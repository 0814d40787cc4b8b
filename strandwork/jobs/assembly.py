"""Read clustering and de novo assembly based on shared k-mers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, length, lit, struct

from strandwork.functions.dna import format_fasta_record, has_valid_kmer
from strandwork.operators import kmer_graph
from strandwork.operators.components import connected_components
from strandwork.operators.graph_edits import EditedGraph
from strandwork.operators.read_links import link_reads_by_shared_kmers
from strandwork.plans.joins import materialize_lookup
from strandwork.plans.scratch import (
    MaterializedTable,
    keeping_last_table,
    materialize,
    store,
)
from strandwork.sinks.text import write_parts
from strandwork.study import Study, StudySource


def cluster_reads_by_kmers(
    spark: SparkSession, study: StudySource, *, k: int = 31
) -> DataFrame:
    """Cluster each sample's reads into connected components by shared canonical k-mers.

    The cluster ID is the smallest ``line_id`` in the cluster.
    """
    reads = Study.of(spark, study).reads()
    members = connected_components(link_reads_by_shared_kmers(reads, k)).toDF(
        "line_id", "component"
    )
    clusters = members.groupBy("component").agg(
        F.min("line_id").alias("first_id"), count("*").alias("size")
    )
    assignments = members.join(materialize_lookup(clusters), "component")
    valid_reads = reads.filter(has_valid_kmer("bases", k))
    return valid_reads.join(assignments, "line_id", "left").select(
        "line_id",
        "sample_uuid",
        coalesce("first_id", "line_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def assemble_unitigs(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    k: int = 31,
    min_count: int = 3,
) -> DataFrame:
    """Assemble the study's frequent k-mers into unitigs (maximal non-branching paths).

    Writes ``unitigs.fa`` to ``output``, if set.
    """
    unitigs = kmer_graph.decode_single_strand(
        _build_unitigs(Study.of(spark, study), k, min_count).rows, k
    )
    return unitigs if output is None else _write_fasta(unitigs, output, "unitigs.fa")


def assemble_contigs(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    k: int = 31,
    min_count: int = 3,
    max_artefact_nodes: int = 62,
) -> DataFrame:
    """Assemble contigs by removing tips and bubbles from the k-mer graph until none remain.

    Errors and variants add short branches that fragment unitigs. Each iteration prunes branches of
    up to ``max_artefact_nodes`` nodes that have a better-supported alternative, then compacts the
    non-branching paths. Only the first iteration scans the whole graph; later ones check around the
    latest changes. The schema is the same as for unitigs. Writes ``contigs.fa`` to ``output``, if set.
    """
    graph = EditedGraph(k, _build_unitigs(Study.of(spark, study), k, min_count))
    artefact_ends = _find_tip_and_bubble_ends(
        kmer_graph.explode_junctions(graph.paths(), k), k, max_artefact_nodes
    )
    artefacts = store(artefact_ends.drop("junction"))
    while artefacts.row_count:
        graph, changed = graph.without(artefacts)
        artefacts.release()
        artefacts = _find_adjacent_artefacts(changed, graph, max_artefact_nodes)
        changed.release()
    contigs = kmer_graph.decode_single_strand(graph.paths(), k)
    return contigs if output is None else _write_fasta(contigs, output, "contigs.fa")


@keeping_last_table()
def _build_unitigs(study: Study, k: int, min_count: int) -> MaterializedTable:
    nodes = kmer_graph.build_frequent_nodes(study.reads(), k, min_count)
    return kmer_graph.join_unbranched(nodes, k)


@keeping_last_table()
def _find_adjacent_artefacts(
    changed: MaterializedTable, graph: EditedGraph, max_nodes: int
) -> MaterializedTable:
    """Return the ``head`` and ``tail`` of the paths that the latest changes made prunable.

    A previously retained path can only become prunable at a junction of a changed path. Whether
    the paths there are tips depends on their other junctions, so those are checked too.
    """
    adjacent_paths = store(graph.ends_beside(changed).select("head", "tail").distinct())
    artefact_ends = _find_tip_and_bubble_ends(
        graph.ends_beside(adjacent_paths), graph.k, max_nodes
    )
    return store(
        artefact_ends.join(graph.junctions(changed), "junction", "left_semi").drop(
            "junction"
        )
    )


def _find_tip_and_bubble_ends(
    path_ends: DataFrame, k: int, max_nodes: int
) -> DataFrame:
    """Return ``head``, ``tail`` and ``junction`` for each short tip or bubble branch to prune.

    A tip is pruned if any sibling path is not a dead end, is long, or has higher support. A path
    and its reverse complement have the same support, so both strands are pruned consistently.
    """
    node_count = length("letters")
    support = struct(
        (col("count_sum") / node_count).alias("mean_count"),
        least("least_node", "least_mirror").alias("tie_break"),
    )
    is_short = node_count <= max_nodes
    scored_ends = path_ends.select(
        "head",
        "tail",
        "junction",
        "leaves",
        is_short.alias("short"),
        support.alias("support"),
    )

    by_junction = Window.partitionBy("junction")
    by_side = Window.partitionBy("junction", "leaves")
    by_endpoints = Window.partitionBy("junction", "leaves", kmer_graph.exit_junction(k))
    is_weaker_branch = (
        col("leaves")
        & col("short")
        & (col("support") < F.max("support").over(by_endpoints))
    )
    is_dead_end = F.min("leaves").over(by_junction) == F.max("leaves").over(by_junction)
    is_tip = col("short") & F.max("leads_nowhere").over(Window.partitionBy("head"))
    priority = struct((~col("is_stub")).alias("is_sound"), "support")
    return (
        scored_ends.withColumn("leads_nowhere", is_dead_end)
        .withColumn("is_detour", is_weaker_branch)
        .withColumn("is_stub", is_tip)
        .withColumn(
            "loses", col("is_stub") & (priority < F.max(priority).over(by_side))
        )
        .filter("loses OR is_detour")
        .select("head", "tail", "junction")
    )


def _write_fasta(sequences: DataFrame, output: str, name: str) -> DataFrame:
    sequences = materialize(sequences)
    record = format_fasta_record("first_kmer")
    write_parts(sequences, output, name=lit(name), order=["first_kmer"], line=record)
    return sequences
