"""Exact statistics for sample k-mers consisting of A, C, G and T.

A *canonical* k-mer is the smaller of a k-mer and its reverse complement, and represents both.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    try_divide,
    when,
)

from strandwork.functions.arithmetic import chi_square_terms
from strandwork.functions.dna import has_valid_kmer
from strandwork.functions.kmer_codes import decode_kmer
from strandwork.operators.kmer_counts import count_codes, count_codes_colocated
from strandwork.operators.kmers import explode_codes, build_kmer_profiles
from strandwork.operators.samples import sample_key, sample_keys, with_sample_uuid
from strandwork.operators.similarity import compute_pairwise_overlap
from strandwork.plans.joins import with_join_hint, materialize_lookup
from strandwork.plans.scratch import materialize, store
from strandwork.sinks.tables import write_table
from strandwork.study import Study, StudySource


def canonical_kmer_counts(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    k: int = 31,
    above: int = 1,
) -> DataFrame:
    """Count canonical k-mers across the study, along with the number of samples containing each.

    If ``output`` is set, write the counts as a table sorted by k-mer.
    """
    counts = (
        count_codes_colocated(Study.of(spark, study).reads(), k, "sample_key")
        .groupBy("code")
        .agg(
            F.sum("kmer_count").alias("kmer_count"),
            count("*").alias("sample_count"),
            F.max("kmer_count").alias("max_sample_count"),
        )
        .filter(col("kmer_count") > above)
        .withColumn("code", decode_kmer("code", k))
        .withColumnRenamed("code", "kmer")
    )
    return (
        counts
        if output is None
        else write_table(materialize(counts).orderBy("kmer"), output)
    )


def kmer_spectrum(spark: SparkSession, study: StudySource, *, k: int = 21) -> DataFrame:
    """Compute the canonical k-mer abundance histogram for each sample.

    ``kmers_above`` is the number of distinct k-mers with a count greater than ``multiplicity``.
    """
    study = Study.of(spark, study)
    window = Window.partitionBy("sample_key").orderBy(desc("multiplicity"))
    spectrum = (
        count_codes(study.reads(), k, "sample_key")
        .groupBy("sample_key", col("kmer_count").alias("multiplicity"))
        .agg(count("*").alias("distinct_kmers"))
        .withColumn(
            "kmers_above", F.sum("distinct_kmers").over(window) - col("distinct_kmers")
        )
    )
    return with_sample_uuid(spectrum, study.read_samples())


def top_kmers_per_sample(
    spark: SparkSession, study: StudySource, *, k: int = 12, top: int = 20
) -> DataFrame:
    """Return each sample's most frequent forward k-mers, to detect adapters and artefacts.

    Read counts are computed in a second pass, for the top k-mers only.
    """
    study = Study.of(spark, study)
    reads = study.reads()
    rank_window = Window.partitionBy("sample_key").orderBy(desc("kmer_count"), "code")
    top_kmers = (
        count_codes(reads, k, "sample_key", "forward")
        .withColumn("kmer_rank", row_number().over(rank_window))
        .filter(col("kmer_rank") <= top)
    )
    ranked = (
        explode_codes(reads.select("sample_key", "line_id", "bases"), k, "forward")
        .join(materialize_lookup(top_kmers), ["sample_key", "code"])
        .groupBy("sample_key", "kmer_rank", "code", "kmer_count")
        .agg(count_distinct("line_id").alias("read_count"))
        .withColumn("code", decode_kmer("code", k))
        .withColumnRenamed("code", "kmer")
    )
    return with_sample_uuid(ranked, study.read_samples())


def kmer_profile_vectors(
    spark: SparkSession, study: StudySource, output: str | None = None, *, k: int = 5
) -> DataFrame:
    """Build the dense samples-by-k-mers frequency matrix, with k-mers in alphabetical order.

    If ``output`` is set, write the matrix as a table.
    """
    study = Study.of(spark, study)
    counts = count_codes(study.reads(), k, "sample_key", "forward")
    profiles = build_kmer_profiles(counts, k, ["sample_key"])
    matrix = (
        with_sample_uuid(profiles, study.read_samples())
        .join(study.labels(), "sample_uuid", "left")
        .select("sample_uuid", "diagnosis", "kmer_total", "frequencies")
    )
    return matrix if output is None else write_table(matrix, output)


def sample_kmer_distances(
    spark: SparkSession, study: StudySource, *, k: int = 21
) -> DataFrame:
    """Compute the Jaccard index and Bray-Curtis distance of canonical k-mers per sample pair."""
    study = Study.of(spark, study)
    kmers = (
        count_codes_colocated(study.reads(), k, "sample_key")
        .groupBy("code")
        .agg(collect_list(struct("sample_key", "kmer_count")).alias("holdings"))
        .selectExpr("holdings.sample_key AS holders", "holdings.kmer_count AS counts")
    )
    return compute_pairwise_overlap(
        kmers, sample_keys(study.read_samples()), dense=True
    ).selectExpr(
        "sample_a",
        "sample_b",
        "shared_count AS shared_kmers",
        "shared_count / (count_a + count_b - shared_count) AS jaccard",
        "(weight_a + weight_b - 2 * shared_weight) / (weight_a + weight_b) AS bray_curtis",
    )


def case_control_kmers(
    spark: SparkSession, study: StudySource, *, k: int = 21, min_chi_square: int = 6
) -> DataFrame:
    """Find canonical k-mers whose presence is associated with case/control status."""
    study = Study.of(spark, study)
    labelled_samples = study.labels().filter(col("diagnosis").isin("case", "control"))
    is_case = col("is_case")
    reads = study.reads()
    cohort = store(
        reads.filter(has_valid_kmer("bases", k))
        .select("sample_uuid")
        .distinct()
        .join(labelled_samples, "sample_uuid")
        .select("sample_uuid", (col("diagnosis") == "case").alias("is_case"))
        .withColumn(
            "member_no", 2 * monotonically_increasing_id() + is_case.cast("long")
        ),
        cases=count_if(is_case),
        controls=count_if(~is_case),
    )
    # member_no is odd for cases and even for controls.
    presence_counts = (
        count_codes_colocated(
            reads.join(with_join_hint(cohort), "sample_uuid"), k, "member_no"
        )
        .groupBy("code")
        .agg(
            expr("count_if(member_no % 2 = 1) AS case_samples"),
            expr("count_if(member_no % 2 = 0) AS control_samples"),
        )
    )

    def build_contingency_table(data_type: str) -> tuple:
        a, b = (
            col(name).cast(data_type) for name in ("case_samples", "control_samples")
        )
        return a, b, cohort.metrics["cases"] - a, cohort.metrics["controls"] - b

    # A floating-point prefilter drops most k-mers; the rest are checked with exact decimals.
    chi_square = try_divide(*chi_square_terms(*build_contingency_table("double")))
    numerator, denominator = chi_square_terms(*build_contingency_table("decimal(7, 0)"))
    is_significant = when(
        chi_square >= min_chi_square * 0.999,
        numerator >= denominator * Decimal(min_chi_square),
    )
    a, b, c, d = build_contingency_table("long")
    return presence_counts.filter(is_significant).select(
        decode_kmer("code", k).alias("kmer"),
        "case_samples",
        "control_samples",
        chi_square.alias("chi_square"),
        when(a * d > b * c, "case").otherwise("control").alias("enriched_in"),
    )


def novel_sample_kmers(
    spark: SparkSession, study: StudySource, *, k: int = 25, above: int = 1
) -> DataFrame:
    """Find each sample's canonical k-mers absent from the reference (variants and foreign DNA).

    The reference genome is counted as an extra sample to avoid a join.
    """
    study = Study.of(spark, study)
    # This sentinel cannot collide with a sample name, since those come from path basenames.
    genome_key = sample_key(lit("/genome"))
    tiles = study.genome.kmer_tiles(k).select(genome_key, "bases")
    sequences = study.reads().select("sample_key", "bases").union(tiles)
    is_genome = col("sample_key") == genome_key
    kmer_window = Window.partitionBy("code")
    novel_kmers = (
        count_codes_colocated(sequences, k, "sample_key")
        .filter(is_genome | (col("kmer_count") > above))
        .withColumn("in_genome", F.max(is_genome).over(kmer_window))
        .withColumn("sample_count", count("*").over(kmer_window))
        .filter("NOT in_genome")
        .select(
            "sample_key",
            decode_kmer("code", k).alias("kmer"),
            "kmer_count",
            "sample_count",
        )
    )
    return with_sample_uuid(novel_kmers, study.read_samples())
