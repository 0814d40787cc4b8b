"""Jobs that profile, search and mask the reference genome."""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    repeat,
    struct,
    substring,
    when,
    zeroifnull,
)

from strandwork.functions.dna import (
    BASES,
    COMPLEMENTS,
    format_fasta_record,
    known_bases,
)
from strandwork.functions.intervals import overlap_bases, overlap_start
from strandwork.functions.kmer_codes import decode_kmer
from strandwork.functions.paths import FASTA_SUFFIX, with_suffix
from strandwork.functions.text import concat_in_order, format_tsv_line
from strandwork.operators.bed import REGION_COLUMNS
from strandwork.operators.genome import split_long_lines, compute_window_composition
from strandwork.operators.intervals import disjoint_intervals, merge_intervals
from strandwork.operators.kmer_counts import count_codes
from strandwork.operators.kmers import explode_codes, lookup_kmers
from strandwork.operators.overlaps import IntervalIndex
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import materialize, store
from strandwork.sinks.text import write_files
from strandwork.study import EXCLUSIONS_FILE, PEAK_FILES, Study, StudySource

# Maps each recognition motif to the maximum number of mismatches allowed per site.
DEFAULT_MOTIFS = MappingProxyType({"CCGG": 0, "GGTCTC": 0, "TTGACAGCTA": 1})
MOTIF_TILE_BASES = 1024
WINDOWS_PER_TILE = 16
MASKED_RUNS_FILE = "masked_runs.bed"


def reference_window_composition(
    spark: SparkSession, study: StudySource, *, window_size: int = 1000
) -> DataFrame:
    """Compute GC content, CpG pairs, and unknown and repetitive bases per genome window."""
    return compute_window_composition(Study.of(spark, study).genome, window_size)


def reference_masked_runs(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """List the genome's assembly gaps (runs of N) and repeats (runs of other lower-case letters).

    If ``output`` is set, write the sorted runs to ``masked_runs.bed`` in that directory.
    """
    chunks = split_long_lines(Study.of(spark, study).genome.stretches)
    run_array = regexp_extract_all("bases", lit("[Nn]+|[a-mo-z]+|[^Na-z]+"), 0)
    run = col("run")
    run_start = col("start_pos") + length(array_join(F.slice("runs", 1, "run_no"), ""))
    chunk_runs = (
        with_columns_once(chunks.filter(col("bases").rlike("[Na-z]")), runs=run_array)
        .select("*", posexplode("runs").alias("run_no", "run"))
        .filter(run.rlike(r"\A[Na-z]"))
        .select(
            "chrom",
            when(run.rlike(r"\A[Nn]"), "gap").otherwise("repeat").alias("run_kind"),
            run_start.alias("start_pos"),
            (run_start + length(run) - 1).alias("end_pos"),
        )
    )
    runs = merge_intervals(chunk_runs, ["chrom", "run_kind"], touching=True)
    runs = runs.select(*REGION_COLUMNS, "run_kind")
    if output is not None:
        runs = materialize(runs)
        name = lit(MASKED_RUNS_FILE)
        line = format_tsv_line(*runs.columns)
        write_files(runs, output, name=name, order=["chrom", "start_pos"], line=line)
    return runs


def find_cpg_islands(
    spark: SparkSession, study: StudySource, *, window_size: int = 200, step: int = 50
) -> DataFrame:
    """Find CpG islands, which mark many gene starts, by merging CpG-rich sliding windows.

    A window is CpG-rich if its GC content exceeds 50% and its observed/expected CpG ratio exceeds
    0.6. ``max_cpg_ratio`` is the highest ratio among an island's windows.
    """
    if not 1 <= step <= window_size:
        raise ValueError(f"step must lie between 1 and window_size, got {step}")
    tiles = Study.of(spark, study).genome.tiles(
        WINDOWS_PER_TILE * step, window_size - step
    )
    offset_expr = (
        f"explode(sequence(0, length(bases) - {window_size}, {step})) AS skipped"
    )
    windows = (
        tiles.filter(length("bases") >= window_size)
        .withColumn("bases", known_bases("bases"))
        .selectExpr("*", offset_expr)
        .withColumn("bases", expr(f"substring(bases, skipped + 1, {window_size})"))
    )
    count_exprs = {
        name: f"({window_size} - octet_length(replace(bases, '{pattern}'))) div {len(pattern)}"
        for name, pattern in {"c": "C", "g": "G", "cpg": "CG"}.items()
    }
    cpg_rich = (
        with_columns_once(windows, **count_exprs)
        .filter(f"2 * (c + g) > {window_size} AND 10 * cpg * {window_size} > 6 * c * g")
        .selectExpr(
            "chrom",
            "tile_start + skipped AS start_pos",
            f"tile_start + skipped + {window_size - 1} AS end_pos",
            "1 AS window_count",
            f"cpg * {window_size} / (c * g) AS max_cpg_ratio",
        )
    )
    return merge_intervals(
        cpg_rich, ["chrom"], touching=True, window_count=F.sum, max_cpg_ratio=F.max
    )


def mask_reference(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    exclusions: str = EXCLUSIONS_FILE,
) -> DataFrame:
    """Hard-mask excluded regions with N, preserving line breaks and the case of other bases.

    If ``output`` is set, write one FASTA file per chromosome, reusable as a reference directory.
    """
    study = Study.of(spark, study)
    line_keys = ["chrom", "row_no"]
    chunks = split_long_lines(study.genome.rows.repartition(*line_keys))
    chunks = chunks.withColumn("end_pos", col("start_pos") + length("bases") - 1)
    is_excluded = col("other_start").isNotNull()
    mask = struct(
        (overlap_start() - col("start_pos") + 1).cast("int").alias("start"),
        overlap_bases().cast("int").alias("length"),
    )
    masks = IntervalIndex(
        disjoint_intervals(study.features(exclusions), ["chrom"])
    ).summarize(
        chunks,
        collect_list(when(is_excluded, mask)).alias("masks"),
        F.sum(when(is_excluded, overlap_bases()).otherwise(0)).alias("excluded"),
    )

    def apply_mask(bases: Column, region: Column) -> Column:
        return overlay(bases, repeat(lit("N"), region["length"]), region["start"])

    masked = masks.groupBy(*line_keys).agg(
        concat_in_order("start_pos", aggregate("masks", "bases", apply_mask)).alias(
            "bases"
        ),
        F.sum("excluded").cast("int").alias("excluded_count"),
    )
    if output is not None:
        masked = materialize(masked)
        text = when(col("row_no") == 0, format_fasta_record("chrom")).otherwise(
            col("bases")
        )
        name = with_suffix("chrom", FASTA_SUFFIX)
        write_files(masked, output, name=name, order=["row_no"], line=text)
    return masked


def find_motif_sites(
    spark: SparkSession,
    study: StudySource,
    *,
    motifs: Mapping[str, int] = DEFAULT_MOTIFS,
) -> DataFrame:
    """Find motif matches on both strands of the genome, within each motif's mismatch limit.

    Each motif is split into m + 1 seeds. A site with at most m mismatches matches at least one
    seed exactly, so the base-by-base comparison only runs on seed hits.
    """
    tiles = Study.of(spark, study).genome.tiles(
        MOTIF_TILE_BASES, max(map(len, motifs)) - 1
    )
    searches = array(
        *(
            _build_motif_search(*stranded, motifs)
            for stranded in _iter_stranded_patterns(motifs)
        )
    )
    is_mismatch = "i -> substring(rest, i, 1) != substring(pattern, i, 1)"
    candidates = (
        tiles.withColumn("bases", known_bases("bases"))
        .select("*", inline(searches))
        .selectExpr("*", "explode(regexp_extract_all(bases, finder, 1)) AS rest")
        .filter("length(rest) >= length(pattern)")
    )
    scored = with_columns_once(
        candidates,
        skipped="octet_length(bases) - octet_length(rest)",
        mismatches=f"size(filter(sequence(1, length(pattern)), {is_mismatch}))",
    )
    return scored.filter(
        f"skipped < {MOTIF_TILE_BASES} AND mismatches <= allowance"
    ).selectExpr(
        "motif", "chrom", "tile_start + skipped AS start_pos", "strand", "mismatches"
    )


def reference_kmer_uniqueness(
    spark: SparkSession, study: StudySource, *, k: int = 24, window_size: int = 1000
) -> DataFrame:
    """Compute a mappability track: the number of k-mers per window that are unique genome-wide."""
    tiles = materialize(Study.of(spark, study).genome.kmer_tiles(k, window_size))
    repeated_kmers = store(count_codes(tiles, k, above=1).toDF("code", "value"))
    return (
        lookup_kmers(tiles, repeated_kmers, k)
        .withColumnRenamed("value", "copies")
        .groupBy("chrom", col("tile_start").alias("window_start"))
        .agg(
            count("*").alias("kmer_count"),
            count_if(col("copies").isNull()).alias("unique_count"),
            coalesce(F.max("copies"), lit(1)).alias("max_multiplicity"),
        )
    )


def peak_kmer_enrichment(
    spark: SparkSession,
    study: StudySource,
    *,
    replicates: tuple[str, ...] = PEAK_FILES,
    k: int = 6,
) -> DataFrame:
    """Compare canonical k-mer frequencies inside and outside peaks for motif discovery.

    A k-mer counts as inside only if it is fully contained in a single peak.
    """
    study = Study.of(spark, study)
    # Both sides of the join are ranges of k-mer start positions.
    peaks = study.features(*replicates).withColumn("end_pos", col("end_pos") - (k - 1))
    peak_ranges = disjoint_intervals(peaks.filter("start_pos <= end_pos"), ["chrom"])
    tiles = study.genome.kmer_tiles(k).withColumnRenamed("tile_start", "start_pos")
    tiles = materialize(
        tiles.withColumn("end_pos", col("start_pos") + length("bases") - k)
    )
    peak_bases = substring(
        "bases", overlap_start() - col("start_pos") + 1, overlap_bases() + k - 1
    )
    peak_sequences = (
        IntervalIndex(peak_ranges).pairs(tiles).select(peak_bases, lit(True))
    )
    sequences = tiles.select("bases", lit(False).alias("in_peak")).union(peak_sequences)

    inside_count = count_if("in_peak")
    total_count = count_if(~col("in_peak"))
    counts = store(
        explode_codes(sequences, k)
        .groupBy("code")
        .agg(
            inside_count.alias("inside_count"),
            (total_count - inside_count).alias("outside_count"),
        ),
        inside_count=zeroifnull(F.sum("inside_count")),
        outside_count=zeroifnull(F.sum("outside_count")),
    )
    inside_freq, outside_freq = (
        (col(name) + 1) / (counts.metrics[name] + 1)
        for name in ("inside_count", "outside_count")
    )
    return counts.rows.select(
        decode_kmer("code", k).alias("kmer"),
        "inside_count",
        "outside_count",
        (inside_freq / outside_freq).alias("enrichment"),
    )


def _build_motif_search(
    motif: str, strand: str, pattern: str, max_mismatches: Mapping[str, int]
) -> Column:
    """Build a search struct whose ``finder`` regex captures the tile suffix at each candidate."""
    num_seeds = max_mismatches[motif] + 1
    seed_bounds = pairwise(len(pattern) * i // num_seeds for i in range(num_seeds + 1))
    seed_regex = "|".join(
        "." * start + pattern[start:end] for start, end in seed_bounds
    )
    return expr(
        f"struct('{motif}' AS motif, '{strand}' AS strand, '{pattern}' AS pattern,"
        f" {num_seeds - 1} AS allowance, '(?=((?:{seed_regex}).*))' AS finder)"
    )


def _iter_stranded_patterns(
    motifs: Mapping[str, int],
) -> Iterator[tuple[str, str, str]]:
    """Yield ``(motif, strand, pattern)`` for both strands, or only ``+`` for palindromes."""
    for motif in motifs:
        if not motif or set(motif) - set(BASES):
            raise ValueError(
                f"A motif must consist of the letters {BASES}, got {motif!r}"
            )
        yield motif, "+", motif
        reverse_complement = motif.translate(str.maketrans(BASES, COMPLEMENTS))[::-1]
        if reverse_complement != motif:
            yield motif, "-", reverse_complement
