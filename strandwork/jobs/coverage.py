"""Jobs that compute the depth and breadth of fragment coverage across the genome."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
    zeroifnull,
)

from strandwork.functions.arithmetic import div
from strandwork.functions.intervals import overlap_bases, interval_length
from strandwork.functions.paths import with_suffix
from strandwork.functions.text import format_tsv_line
from strandwork.operators.bed import REGION_COLUMNS
from strandwork.operators.intervals import (
    depth_segments,
    depth_runs,
    disjoint_intervals,
    merge_depth_segments,
    merge_intervals,
)
from strandwork.operators.overlaps import IntervalIndex
from strandwork.plans.partitions import estimate_num_partitions
from strandwork.plans.scratch import materialize
from strandwork.sinks.text import write_parts
from strandwork.study import TARGETS_FILE, Study, StudySource

# Minimum depth for a target position to count as well covered.
GOOD_DEPTH = 30
# Partition sizing for binning: bins per block within a file, and stored input bytes per task.
BINS_PER_BLOCK = 256
INPUT_BYTES_PER_TASK = 2 << 20


def grid_bin_counts(
    spark: SparkSession, study: StudySource, *, grid_size: int = 100
) -> DataFrame:
    """Aggregate fragments into fixed-size bins, giving a coarse track of coverage hotspots.

    Position ``p`` maps to bin ``p // grid_size + 1``. Bins are pre-aggregated per file, with the
    partition count scaled to the input size, so no task has to hold all bins of an input split.
    """
    fragments = Study.of(spark, study).fragments().select("file_path", *REGION_COLUMNS)
    first_bin = div("start_pos", grid_size) + 1
    last_bin = div("end_pos", grid_size) + 1
    blocks = sequence(div(first_bin, BINS_PER_BLOCK), div(last_bin, BINS_PER_BLOCK))
    block_first_bin = col("block") * BINS_PER_BLOCK
    bins = sequence(
        greatest(first_bin, block_first_bin),
        least(last_bin, block_first_bin + BINS_PER_BLOCK - 1),
    )
    bin_start = (col("bin_no") - 1) * grid_size
    return (
        fragments.withColumn("block", explode(blocks))
        .repartition(
            estimate_num_partitions(fragments, INPUT_BYTES_PER_TASK),
            "file_path",
            "chrom",
            "block",
        )
        .withColumn("bin_no", explode(bins))
        .withColumns({"other_start": bin_start, "other_end": bin_start + grid_size - 1})
        .groupBy("file_path", "chrom", "block", "bin_no")
        .agg(
            count("*").alias("fragment_count"),
            F.sum(overlap_bases()).alias("base_count"),
        )
        .groupBy("chrom", "bin_no")
        .agg(
            F.sum("fragment_count").alias("fragment_count"),
            count("file_path").alias("file_count"),
            F.sum("base_count").alias("base_count"),
        )
    )


def merge_sample_intervals(spark: SparkSession, study: StudySource) -> DataFrame:
    """Merge each sample's overlapping fragments into disjoint intervals."""
    fragments = (
        Study.of(spark, study).sample_fragments().withColumn("fragment_count", lit(1))
    )
    merged = merge_intervals(fragments, ["sample_uuid", "chrom"], fragment_count=F.sum)
    return _cast_positions_to_int(merged)


def coverage_runs(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Run-length encode each sample's per-base depth, omitting zero-depth runs.

    If ``output`` is set, a sorted, tab-separated ``SAMPLE.tsv`` track is written for each sample.
    """
    runs = depth_runs(
        Study.of(spark, study).sample_fragments(), ["sample_uuid", "chrom"]
    )
    runs = _cast_positions_to_int(runs).select("sample_uuid", *REGION_COLUMNS, "depth")
    if output is not None:
        runs = materialize(runs)
        file_name = with_suffix("sample_uuid", ".tsv")
        line = format_tsv_line(*REGION_COLUMNS, "depth")
        write_parts(
            runs, output, name=file_name, order=["chrom", "start_pos"], line=line
        )
    return runs


def depth_histogram(spark: SparkSession, study: StudySource) -> DataFrame:
    """Count the genome bases at each depth per sample, including depth 0."""
    study = Study.of(spark, study)
    genome_size = study.genome.size()
    segments = depth_segments(study.sample_fragments(), ["sample_uuid", "chrom"])
    clipped_end = least("end_pos", zeroifnull("chrom_length"))
    clipped_length = greatest(interval_length("start_pos", clipped_end), lit(0))
    # Depth 0 starts at the genome size. Each segment adds its length to its own depth and
    # subtracts it from depth 0.
    deltas = stack(
        lit(2), "depth", clipped_length, lit(0).cast("long"), -clipped_length
    )
    base_count = F.sum("bases") + when(col("depth") == 0, genome_size).otherwise(0)
    cumulative_window = Window.partitionBy("sample_uuid").orderBy(desc("depth"))
    return (
        study.genome.with_length(segments)
        .select("sample_uuid", deltas.alias("depth", "bases"))
        .groupBy("sample_uuid", "depth")
        .agg(base_count.alias("base_count"))
        .filter("base_count > 0")
        .withColumn(
            "share_at_least",
            F.sum("base_count").over(cumulative_window) / max(genome_size, 1),
        )
    )


def target_coverage(
    spark: SparkSession, study: StudySource, *, targets: str = TARGETS_FILE
) -> DataFrame:
    """Compute study-wide depth and breadth of coverage for each capture panel target."""
    study = Study.of(spark, study)
    panel = study.features(targets)
    index = IntervalIndex(panel.select(*REGION_COLUMNS).distinct())
    segments = depth_segments(index.hits(study.fragments()), ["chrom"])
    depth = col("depth")
    overlap_length = overlap_bases()
    target_stats = (
        index.pairs(segments)
        .groupBy("chrom", "other_start", "other_end")
        .agg(
            F.sum(overlap_length).alias("covered"),
            F.min(depth).alias("least_positive"),
            F.max(depth).alias("max_depth"),
            F.sum(overlap_length * depth).alias("depth_sum"),
            F.sum(when(depth >= GOOD_DEPTH, overlap_length)).alias("well_covered"),
        )
        .withColumnsRenamed({"other_start": "start_pos", "other_end": "end_pos"})
    )
    min_depth = when(
        col("covered") == interval_length(), col("least_positive")
    ).otherwise(0)
    return panel.join(target_stats, REGION_COLUMNS, "left").select(
        "line_id",
        "name",
        min_depth.alias("min_depth"),
        zeroifnull("max_depth").alias("max_depth"),
        (zeroifnull("depth_sum") / interval_length()).alias("mean_depth"),
        zeroifnull("well_covered").alias(f"bases_at_{GOOD_DEPTH}"),
    )


def low_coverage_gaps(
    spark: SparkSession, study: StudySource, *, min_depth: int = 3
) -> DataFrame:
    """Return the regions where the depth pooled across all files is below ``min_depth``."""
    study = Study.of(spark, study)
    clipped = (
        study.genome.with_length(study.fragments())
        .filter("start_pos <= chrom_length")
        .select("chrom", "start_pos", least("end_pos", "chrom_length").alias("end_pos"))
    )
    # Add a sentinel interval spanning each chromosome so uncovered regions also produce segments.
    chromosomes = study.genome.lengths().select("chrom", lit(1), "chrom_length")
    low_depth_segments = (
        depth_segments(clipped.union(chromosomes), ["chrom"])
        .withColumn("depth", col("depth") - 1)
        .filter(col("depth") < min_depth)
        .withColumn(
            "uncovered_bases", when(col("depth") == 0, interval_length()).otherwise(0)
        )
    )
    return merge_depth_segments(low_depth_segments, ["chrom"], uncovered_bases=F.sum)


def consensus_regions(spark: SparkSession, study: StudySource) -> DataFrame:
    """Return the regions covered by at least half of the samples, with the summit of each."""
    fragments = Study.of(spark, study).sample_fragments()
    covered_intervals = materialize(
        disjoint_intervals(fragments, ["sample_uuid", "chrom"])
    )
    sample_count = covered_intervals.select("sample_uuid").distinct().count()
    consensus_segments = (
        depth_segments(covered_intervals, ["chrom"])
        .filter(2 * col("depth") >= sample_count)
        .withColumn(
            "summit", struct("depth", (-col("start_pos")).alias("negated_position"))
        )
    )
    return _cast_positions_to_int(
        merge_depth_segments(consensus_segments, ["chrom"], summit=F.max)
    ).select(
        *REGION_COLUMNS,
        col("summit.depth").alias("max_samples"),
        (-col("summit.negated_position")).cast("int").alias("summit_pos"),
    )


def _cast_positions_to_int(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: col(name).cast("int") for name in ("start_pos", "end_pos")}
    )
