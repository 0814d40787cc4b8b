"""Bounded-memory k-mer statistics that avoid shuffling one row per distinct k-mer."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    zeroifnull,
)

from strandwork.functions.kmer_codes import decode_kmer
from strandwork.operators.kmers import explode_codes
from strandwork.operators.samples import with_sample_uuid
from strandwork.operators.similarity import unordered_pairs
from strandwork.plans.joins import with_join_hint
from strandwork.plans.scratch import store
from strandwork.sinks.tables import write_table
from strandwork.study import Study, StudySource

# 2^14 HyperLogLog registers estimate cardinality with a standard error below 1%.
DISTINCT_SKETCH_BITS = 14
# 2^12 retained hashes give a Jaccard index with a standard error below 0.008.
SIMILARITY_SKETCH_BITS = 12
# Hash buckets per potentially frequent k-mer; more buckets mean fewer false-positive candidates.
BUCKETS_PER_FREQUENT_KMER = 3


def approx_distinct_kmers(
    spark: SparkSession, study: StudySource, *, lengths: tuple[int, ...] = (15, 21, 31)
) -> DataFrame:
    """Estimate the number of distinct canonical k-mers per sample, to choose k and size a run."""
    study = Study.of(spark, study)
    reads = study.reads().select("sample_key", "bases")
    distinct_estimate = hll_sketch_estimate(
        hll_sketch_agg("code", DISTINCT_SKETCH_BITS)
    )

    def estimate_for_k(k: int) -> DataFrame:
        return (
            explode_codes(reads, k)
            .groupBy("sample_key")
            .agg(
                lit(k).alias("kmer_length"),
                count("*").alias("kmer_total"),
                distinct_estimate.alias("distinct_estimate"),
            )
        )

    return with_sample_uuid(
        reduce(DataFrame.union, map(estimate_for_k, lengths)), study.read_samples()
    )


def approx_frequent_kmers(
    spark: SparkSession, study: StudySource, *, k: int = 21, one_in: int = 20_000
) -> DataFrame:
    """Find k-mers with a frequency of at least ``1 / one_in`` without counting every k-mer.

    The first pass counts hash buckets. A frequent k-mer always falls in a frequent bucket, so the
    second pass counts only the k-mers in those buckets, and ``count_estimate`` is exact.
    """
    codes = explode_codes(Study.of(spark, study).reads().select("bases"), k, "forward")
    bucket = pmod(xxhash64("code"), lit(BUCKETS_PER_FREQUENT_KMER * one_in))
    codes = codes.withColumn("bucket", bucket)
    bucket_counts = store(
        codes.groupBy("bucket").count(), total=zeroifnull(F.sum("count"))
    )
    total = bucket_counts.metrics["total"]
    is_frequent = col("count") >= -(-total // one_in)
    return (
        codes.join(
            with_join_hint(bucket_counts).filter(is_frequent), "bucket", "left_semi"
        )
        .groupBy("code")
        .count()
        .filter(is_frequent)
        .select(
            decode_kmer("code", k).alias("kmer"),
            col("count").alias("count_estimate"),
            lit(total).cast("long").alias("kmer_total"),
        )
    )


def approx_sample_similarity(
    spark: SparkSession, study: StudySource, output: str | None = None, *, k: int = 21
) -> DataFrame:
    """Estimate the Jaccard index of canonical k-mers for each sample pair using theta sketches.

    Each sketch holds the sample's 4,096 smallest k-mer hashes. If ``output`` is set, write the
    sketches as a table so that ``compare_sketches`` can compare them with those of later samples.
    """
    study = Study.of(spark, study)
    sketches = (
        explode_codes(study.reads().select("sample_key", "bases"), k)
        .groupBy("sample_key")
        .agg(
            lit(k).alias("kmer_length"),
            theta_sketch_agg("code", SIMILARITY_SKETCH_BITS).alias("sketch"),
        )
    )
    sketches = with_sample_uuid(sketches, study.read_samples())
    return compare_sketches(
        sketches if output is None else write_table(sketches, output)
    )


def compare_sketches(sketches: DataFrame) -> DataFrame:
    """Compute ``jaccard_estimate`` for each pair of sketches built with the same k."""
    pairs = unordered_pairs(
        store(sketches.withColumnRenamed("sample_uuid", "sample")), "sample"
    )
    # Size the union to fit both sketches so it samples the same hash range as the intersection.
    union = theta_union("sketch_a", "sketch_b", SIMILARITY_SKETCH_BITS + 1)
    intersection = theta_intersection("sketch_a", "sketch_b")
    jaccard = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    same_k_pairs = pairs.filter("kmer_length_a = kmer_length_b")
    return same_k_pairs.select(
        "sample_a", "sample_b", jaccard.alias("jaccard_estimate")
    )
