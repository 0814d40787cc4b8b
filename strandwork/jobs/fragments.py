"""Fragment-level metrics: duplicates, lengths, base composition and end motifs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    replace,
    row_number,
    shiftright,
    size,
    struct,
    try_divide,
    upper,
    when,
    xxhash64,
)

from strandwork.functions.dna import BASES, known_bases, reverse_complement
from strandwork.functions.intervals import midpoint, interval_length, window_start
from strandwork.functions.paths import with_suffix
from strandwork.operators import bed
from strandwork.operators.extraction import SequenceIndex
from strandwork.operators.overlaps import IntervalIndex
from strandwork.operators.samples import sample_key, sample_keys
from strandwork.operators.similarity import compute_pairwise_overlap
from strandwork.plans.joins import materialize_lookup, with_group_totals
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import materialize, store
from strandwork.sinks.text import write_parts
from strandwork.study import EXCLUSIONS_FILE, Study, StudySource

# Deduplication key: fragments that match on these columns come from the same molecule.
MOLECULE_COLUMNS = [*bed.REGION_COLUMNS, "strand"]
END_MOTIF_BASES = 4
MAX_DRAW_BUCKET_BITS = 14


def mark_duplicate_fragments(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Flag all but the first fragment per sample and molecule as PCR duplicates.

    If ``output`` is set, a deduplicated ``SAMPLE.bed`` is written for each sample.
    """
    fragments = Study.of(spark, study).sample_fragments()
    dedup_keys = ["sample_uuid", *MOLECULE_COLUMNS]
    duplicate_groups = (
        fragments.groupBy(*dedup_keys)
        .agg(count("*").alias("copies"), F.min("line_id").alias("first_line_id"))
        .filter("copies > 1")
    )
    kept_line_id = coalesce("first_line_id", "line_id")
    dedup_columns = {
        "family_size": coalesce("copies", lit(1)),
        "kept_line_id": kept_line_id,
        "is_duplicate": kept_line_id != col("line_id"),
    }
    marked = fragments.join(
        materialize_lookup(duplicate_groups), dedup_keys, "left"
    ).withColumns(dedup_columns)
    if output is not None:
        marked = materialize(marked)
        _write_sample_beds(marked.filter(~col("is_duplicate")), output)
    return marked.select("sample_uuid", "line_id", *dedup_columns)


def shared_fragments_between_samples(
    spark: SparkSession, study: StudySource
) -> DataFrame:
    """Count the molecules shared by each sample pair to detect swaps or cross-contamination.

    ``containment`` is the fraction of the smaller sample's molecules that are shared.
    """
    study = Study.of(spark, study)
    fragments = study.sample_fragments()
    molecules = fragments.groupBy("start_pos", "end_pos", "chrom", "strand").agg(
        collect_set(sample_key()).alias("holders")
    )
    unit_counts = array_repeat(lit(1), size("holders"))
    pairs = compute_pairwise_overlap(
        molecules.withColumn("counts", unit_counts), sample_keys(study.labels())
    )
    containment = col("shared_count") / least("count_a", "count_b")
    return pairs.filter("shared_count > 0").select(
        "sample_a", "sample_b", "shared_count", containment.alias("containment")
    )


def fragment_length_histogram(spark: SparkSession, study: StudySource) -> DataFrame:
    """Compute the exact fragment length distribution for each sample."""
    sample_window = Window.partitionBy("sample_uuid")
    count_sum = F.sum("fragment_count")
    cumulative_fraction = count_sum.over(
        sample_window.orderBy("fragment_length")
    ) / count_sum.over(sample_window)
    return (
        Study.of(spark, study)
        .sample_fragments()
        .groupBy("sample_uuid", interval_length().cast("int").alias("fragment_length"))
        .agg(count("*").alias("fragment_count"))
        .withColumn("cumulative_share", cumulative_fraction)
    )


def approx_length_quantiles(
    spark: SparkSession,
    study: StudySource,
    *,
    percent_levels: tuple[int, ...] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate length quantiles per sample and chromosome, with relative rank error 1/accuracy."""
    probabilities = [level / 100 for level in percent_levels]
    summaries = (
        Study.of(spark, study)
        .sample_fragments()
        .groupBy("sample_uuid", "chrom")
        .agg(
            percentile_approx(
                interval_length().cast("int"), probabilities, accuracy
            ).alias("length_estimate"),
            count("*").alias("fragment_count"),
        )
    )
    quantiles = arrays_zip(
        lit(list(percent_levels)).alias("percent_level"), "length_estimate"
    )
    return summaries.select("sample_uuid", "chrom", inline(quantiles), "fragment_count")


def short_fragment_share_windows(
    spark: SparkSession,
    study: StudySource,
    *,
    exclusions: str = EXCLUSIONS_FILE,
    window_size: int = 5000,
    short_length: int = 150,
) -> DataFrame:
    """Compute the fraction of short fragments per sample and genomic window.

    Fragments overlapping excluded artifact regions are dropped. ``relative_share`` is the window's
    fraction divided by the sample-wide fraction.
    """
    study = Study.of(spark, study)
    window_start_col = (
        window_start(midpoint(), window_size).cast("int").alias("window_start")
    )
    window_counts = materialize(
        IntervalIndex.outline_of(study.features(exclusions))
        .misses(study.sample_fragments())
        .groupBy("sample_uuid", "chrom", window_start_col)
        .agg(
            count("*").alias("fragment_count"),
            count_if(interval_length() <= short_length).alias("short_count"),
        )
    )
    sample_share = F.sum("short_count") / F.sum("fragment_count")
    relative_share = try_divide(
        col("short_count") / col("fragment_count"), "sample_share"
    )
    with_sample_share = with_group_totals(
        window_counts, ["sample_uuid"], sample_share=sample_share
    )
    return with_sample_share.select(
        *window_counts.columns, relative_share.alias("relative_share")
    )


def fragment_gc_histogram(spark: SparkSession, study: StudySource) -> DataFrame:
    """Compute each sample's fragment GC content histogram from the reference sequence."""
    study = Study.of(spark, study)

    def encode_gc(bases: Column) -> Column:
        """Map C and G to C, A and T to A, and anything else to N."""
        without_g = replace(known_bases(bases), lit("G"), lit("C"))
        return replace(without_g, lit("T"), lit("A"))

    fragments = study.sample_fragments().select(
        "sample_uuid", "line_id", *bed.REGION_COLUMNS
    )
    encoded_pieces = SequenceIndex(study.genome, encode_gc).pieces(fragments)
    # ASCII "C" has three set bits and "A" has two, so a fast popcount yields the GC count.
    base_counts = with_columns_once(
        encoded_pieces.withColumn("bases", replace("bases", lit("N")).cast("binary")),
        known="length(bases)",
        strong="bitmap_count(bases) - 2L * length(bases)",
    )
    gc_percent = expr("int(100 * strong div nullif(known, 0))")
    is_whole = col("is_whole")
    is_first = col("piece_no") == 0
    # Unsplit fragments can be pre-aggregated by GC percentage, since summing preserves it.
    group_key = when(is_whole, gc_percent).otherwise(col("line_id"))
    return (
        base_counts.groupBy("sample_uuid", is_whole, group_key)
        .agg(
            *(F.sum(name).alias(name) for name in ("known", "strong")),
            count_if(is_first).alias("fragments"),
            F.sum(when(is_first, interval_length())).alias("lengths"),
        )
        .filter("known > 0")
        .groupBy("sample_uuid", gc_percent.alias("gc_percent"))
        .agg(
            F.sum("fragments").alias("fragment_count"),
            (F.sum("lengths") / F.sum("fragments")).alias("mean_length"),
        )
    )


def fragment_end_motifs(spark: SparkSession, study: StudySource) -> DataFrame:
    """Count the 4-mer end motifs per sample, reading 5' to 3' from each fragment end."""
    study = Study.of(spark, study)
    index = SequenceIndex(study.genome)
    valid_fragments = index.wholly_on_genome(
        study.sample_fragments().filter(interval_length() >= END_MOTIF_BASES)
    )
    motif_offset = END_MOTIF_BASES - 1
    end_regions = valid_fragments.selectExpr(
        "sample_uuid",
        "chrom",
        f"stack(2, false, start_pos, start_pos + {motif_offset}, true, end_pos - {motif_offset}, end_pos)"
        " AS (is_far_end, start_pos, end_pos)",
    )
    oriented_motif = when(col("is_far_end"), reverse_complement("bases")).otherwise(
        col("bases")
    )
    sample_window = Window.partitionBy("sample_uuid")
    return (
        index.pieces(end_regions)
        .groupBy("sample_uuid", "is_far_end", "bases")
        .count()
        .filter(~col("bases").rlike(f"[^{BASES}{BASES.lower()}]"))
        .groupBy("sample_uuid", upper(oriented_motif).alias("motif"))
        .agg(F.sum("count").alias("motif_count"))
        .withColumn(
            "motif_share", col("motif_count") / F.sum("motif_count").over(sample_window)
        )
    )


def downsample_fragments(
    spark: SparkSession, study: StudySource, output: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Randomly downsample every sample to exactly the fragment count of the smallest sample.

    Uses bottom-k sampling on a hash of the seed, sample and line ID. A histogram of the hashes
    locates the bucket containing each sample's cutoff, so only that bucket needs to be ranked.
    If ``output`` is set, the selected lines are written to ``SAMPLE.bed``.
    """
    columns = ["sample_uuid", "line_id", *bed.REGION_COLUMNS]
    fragments = Study.of(spark, study).sample_fragments()
    materialized = store(fragments.select(*columns) if output is None else fragments)
    bucket_bits = min(
        MAX_DRAW_BUCKET_BITS, 1 + materialized.row_count.bit_length() // 3
    )
    row_hash = xxhash64(lit(seed), "sample_uuid", "line_id")
    bucket = shiftright(row_hash, 64 - bucket_bits)
    hashed_fragments = materialized.rows.withColumns(
        {"ticket": struct(row_hash, "line_id"), "bucket": bucket}
    )
    downsampled = hashed_fragments.join(
        materialize_lookup(_compute_sampling_cutoffs(hashed_fragments)), "sample_uuid"
    ).filter("ticket <= last_ticket")
    if output is not None:
        downsampled = materialize(downsampled)
        _write_sample_beds(downsampled, output)
    return downsampled.select(*columns)


def _compute_sampling_cutoffs(hashed_fragments: DataFrame) -> DataFrame:
    """Return each sample's cutoff as ``last_ticket``.

    The cutoff is the k-th smallest ``ticket``, where k is the size of the smallest sample.
    """
    sample_window = Window.partitionBy("sample_uuid")
    preceding_count = F.sum("count").over(sample_window.orderBy("bucket")) - col(
        "count"
    )
    buckets = store(
        hashed_fragments.groupBy("sample_uuid", "bucket")
        .count()
        .withColumns(
            {
                "lower_draws": preceding_count,
                "sample_size": F.sum("count").over(sample_window),
            }
        ),
        quota=F.min("sample_size"),
    )
    remaining_quota = lit(buckets.metrics["quota"]) - col("lower_draws")
    cutoff_buckets = materialize_lookup(
        buckets.rows.filter(remaining_quota.between(1, col("count")))
    )
    return (
        hashed_fragments.join(cutoff_buckets, ["sample_uuid", "bucket"])
        .withColumn("place", row_number().over(sample_window.orderBy("ticket")))
        .filter(col("place") == remaining_quota)
        .selectExpr("sample_uuid", "ticket AS last_ticket")
    )


def _write_sample_beds(fragments: DataFrame, output: str) -> None:
    file_name = with_suffix("sample_uuid", ".bed")
    sort_keys = ["file_path", "line_id"]
    write_parts(
        fragments, output, name=file_name, order=sort_keys, line=bed.record_line()
    )
