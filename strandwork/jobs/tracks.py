"""Jobs that compare and combine annotation tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from strandwork.functions.arithmetic import div
from strandwork.functions.intervals import (
    overlap_bases,
    overlap_end,
    overlap_start,
    interval_length,
)
from strandwork.operators.bed import REGION_COLUMNS
from strandwork.operators.components import connected_components
from strandwork.operators.intervals import disjoint_intervals, find_gaps
from strandwork.operators.overlaps import IntervalIndex
from strandwork.operators.similarity import unordered_pairs
from strandwork.plans.joins import with_join_hint, materialize_lookup
from strandwork.plans.partitions import full_width
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import materialize, store
from strandwork.study import EXCLUSIONS_FILE, GENES_FILE, PEAK_FILES, Study, StudySource


def subtract_exclusions(
    spark: SparkSession, study: StudySource, *, exclusions: str = EXCLUSIONS_FILE
) -> DataFrame:
    """Subtract the exclusion regions from all other tracks and return the remaining intervals."""
    study = Study.of(spark, study)
    features = study.features().filter(col("track") != exclusions)
    allowed_regions = find_gaps(study.features(exclusions), features).select(
        *REGION_COLUMNS
    )
    overlaps = IntervalIndex(allowed_regions).pairs(features)
    return overlaps.select(
        "line_id",
        "track",
        "chrom",
        "name",
        overlap_start().cast("int").alias("start_pos"),
        overlap_end().cast("int").alias("end_pos"),
    )


def track_jaccard(spark: SparkSession, study: StudySource) -> DataFrame:
    """Compute the base-level Jaccard similarity of every pair of annotation tracks."""
    intervals = materialize(
        disjoint_intervals(Study.of(spark, study).features(), ["track", "chrom"])
    )
    track_sizes = store(
        intervals.groupBy("track").agg(F.sum(interval_length()).alias("bases"))
    )
    intersections = (
        IntervalIndex(intervals.withColumnRenamed("track", "track_b"))
        .pairs(intervals.withColumnRenamed("track", "track_a"))
        .filter("track_a < track_b")
        .groupBy("track_a", "track_b")
        .agg(F.sum(overlap_bases()).alias("shared"))
    )
    shared_bases = zeroifnull("shared")
    union_bases = col("bases_a") + col("bases_b") - shared_bases
    pairs = unordered_pairs(track_sizes, "track").join(
        intersections, ["track_a", "track_b"], "left"
    )
    return pairs.select(
        "track_a",
        "track_b",
        shared_bases.alias("shared_bases"),
        union_bases.alias("union_bases"),
        (shared_bases / union_bases).alias("jaccard"),
    )


def cluster_replicate_peaks(
    spark: SparkSession, study: StudySource, *, replicates: tuple[str, ...] = PEAK_FILES
) -> DataFrame:
    """Build consensus peaks by single-linkage clustering on at least 50% reciprocal overlap.

    Peaks with nearly the same position and length always meet the threshold, so they form a
    *clique* without pairwise comparison. One edge is enough to connect two cliques, so edges are
    found with a semi join, which avoids enumerating all pairs in a pileup of peaks.
    """
    peaks = _with_clique(Study.of(spark, study).features(*replicates))
    distinct_intervals = store(peaks.select(*REGION_COLUMNS, "clique").distinct())
    clique_bounds = distinct_intervals.rows.groupBy(
        "chrom", col("clique").alias("other_clique")
    ).agg(
        F.min("start_pos").alias("start_pos"),
        F.max("end_pos").alias("end_pos"),
        F.min(interval_length()).alias("shortest"),
    )
    clique_members = with_join_hint(distinct_intervals).selectExpr(
        "clique AS member_of", "start_pos AS other_start", "end_pos AS other_end"
    )
    has_reciprocal_overlap = 2 * overlap_bases() >= greatest(
        interval_length(), interval_length("other_start", "other_end")
    )
    edges = (
        IntervalIndex(clique_bounds)
        .pairs(distinct_intervals.rows)
        .filter("clique < other_clique")
        .filter(2 * overlap_bases() >= greatest(interval_length(), "shortest"))
        .select(*REGION_COLUMNS, "clique", "other_clique")
        .join(
            clique_members,
            (col("other_clique") == col("member_of")) & has_reciprocal_overlap,
            "left_semi",
        )
        .selectExpr("chrom", "clique AS a", "other_clique AS b")
        .distinct()
    )
    clusters = connected_components(edges, near=["chrom"]).toDF("clique", "cluster")
    return (
        peaks.join(clusters, "clique", "left")
        .groupBy(coalesce("cluster", "clique").alias("cluster"), "chrom")
        .agg(
            F.min("line_id").alias("cluster_id"),
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            F.count("*").alias("peak_count"),
            count_distinct("track").alias("track_count"),
        )
        .select("cluster_id", *REGION_COLUMNS, "peak_count", "track_count")
    )


def shuffled_overlap_enrichment(
    spark: SparkSession,
    study: StudySource,
    *,
    genes: str = GENES_FILE,
    trials: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Run a permutation test of whether each track overlaps genes more often than by chance.

    Each trial moves every feature to a random position on its chromosome. Positions are derived
    from a hash of the seed, line ID and trial, so they are deterministic across task retries and
    reruns. Trial 0 keeps the original positions.
    """
    study = Study.of(spark, study)
    features = study.genome.with_length(study.features().filter(col("track") != genes))
    in_bounds_features = materialize(
        features.filter("end_pos <= chrom_length").select(
            "line_id",
            "track",
            "chrom",
            "chrom_length",
            "start_pos",
            interval_length().alias("length"),
        )
    )
    trial, hits = col("trial"), col("hits")
    position_hash = xxhash64(lit(seed), "line_id", trial)
    random_start = 1 + pmod(position_hash, col("chrom_length") - col("length") + 1)
    trial_features = (
        in_bounds_features.repartition(full_width(in_bounds_features))
        .withColumn("trial", explode(sequence(lit(0), lit(trials))))
        .withColumn(
            "start_pos", when(trial == 0, col("start_pos")).otherwise(random_start)
        )
        .withColumn("end_pos", col("start_pos") + col("length") - 1)
    )
    hit_counts = (
        IntervalIndex.outline_of(study.features(genes))
        .hits(trial_features)
        .groupBy("track", "trial")
        .agg(F.count("*").alias("hits"))
        .groupBy("track")
        .agg(
            F.max(when(trial == 0, hits)).alias("observed"),
            F.sum(when(trial > 0, hits)).alias("all_trials"),
            collect_list(when(trial > 0, hits)).alias("by_trial"),
        )
    )
    # Trials with no hits have no entry; they count toward the p-value only if observed is zero.
    observed = zeroifnull("observed")
    extreme_trial_count = size(F.filter("by_trial", lambda count: count >= observed))
    return (
        in_bounds_features.groupBy("track")
        .agg(F.count("*").alias("feature_count"))
        .join(hit_counts, "track", "left")
        .select(
            "track",
            "feature_count",
            observed.alias("observed_hits"),
            (zeroifnull("all_trials") / trials).alias("expected_hits"),
            when(observed == 0, 1.0)
            .otherwise((1 + extreme_trial_count) / (1 + trials))
            .alias("p_value"),
        )
    )


def _with_clique(peaks: DataFrame) -> DataFrame:
    """Add ``clique``, the minimum ``line_id`` among peaks with the same start and end bins.

    A bin is at most a quarter of the peak's length, so such peaks have at least 50% reciprocal
    overlap.
    """
    bin_width = F.pow(2, greatest(length(F.bin(interval_length())) - 3, lit(0)))
    binned_peaks = with_columns_once(
        peaks, cell_width=bin_width.cast("long")
    ).withColumns(
        {
            f"{endpoint}_cell": div(endpoint, col("cell_width"))
            for endpoint in ("start_pos", "end_pos")
        }
    )
    bin_keys = ["chrom", "cell_width", "start_pos_cell", "end_pos_cell"]
    cliques = binned_peaks.groupBy(*bin_keys).agg(F.min("line_id").alias("clique"))
    return binned_peaks.join(materialize_lookup(cliques), bin_keys).select(
        "line_id", "track", *REGION_COLUMNS, "clique"
    )
