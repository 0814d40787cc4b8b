"""Jobs that classify reads by origin: the reference genome, a known contaminant, or neither."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    element_at,
    explode,
    expr,
    length,
    lit,
    log2,
    shiftright,
    struct,
    when,
)

from strandwork.functions.arithmetic import div
from strandwork.functions.dna import CHROMOSOMES, format_fasta_record, has_valid_kmer
from strandwork.functions.kmer_codes import decode_kmer, reverse_complement_code
from strandwork.functions.paths import FASTA_SUFFIX, with_suffix
from strandwork.functions.text import format_tsv_line
from strandwork.operators.bed import REGION_COLUMNS
from strandwork.operators.bloom import BloomTable
from strandwork.operators.fasta import parse_sequence_lines
from strandwork.operators.genome import Genome, split_into_tiles
from strandwork.operators.kmer_counts import count_codes
from strandwork.operators.kmer_runs import (
    SHARD_COLUMN,
    explode_runs,
    copartition_by_minimizer,
)
from strandwork.operators.kmers import CODES_PER_PIECE, explode_codes, kmer_runs
from strandwork.operators.reads import apply_per_distinct_sequence
from strandwork.operators.samples import with_sample_uuid
from strandwork.plans.joins import with_join_hint, materialize_lookup
from strandwork.plans.scratch import materialize, store
from strandwork.sinks.tables import write_table
from strandwork.sinks.text import write_parts
from strandwork.study import Study, StudySource

# Global offset = chromosome number * stride + position. The position may be slightly negative.
CHROMOSOME_OFFSET_STRIDE = 2**48


def screen_contaminant_reads(
    spark: SparkSession, study: StudySource, *, k: int = 21, min_hits: int = 3
) -> DataFrame:
    """Assign each sample's reads to known contaminants using contaminant-specific marker k-mers.

    Each read is assigned to the contaminant with the most hits. Ties go to the first by name.
    """
    study = Study.of(spark, study)
    reads = study.reads().filter(has_valid_kmer("bases", k))
    sort_key = struct((-col("count")).alias("negated_hits"), "contaminant")
    contaminant_counts = (
        explode_codes(reads.select("line_id", "sample_key", "bases"), k)
        .join(
            materialize_lookup(_find_marker_kmers(study.table("screen_lines"), k)),
            "code",
        )
        .groupBy("line_id", "sample_key", "contaminant")
        .count()
        .filter(col("count") >= min_hits)
        .groupBy("line_id", "sample_key")
        .agg(F.min(sort_key)["contaminant"].alias("contaminant"))
        .groupBy("sample_key", "contaminant")
        .agg(count("*").alias("read_count"))
    )
    read_shares = (
        contaminant_counts.join(
            reads.groupBy("sample_key").count(), "sample_key", "left"
        )
        .withColumn("read_share", col("read_count") / col("count"))
        .drop("count")
    )
    return with_sample_uuid(read_shares, study.read_samples())


def approx_host_read_filter(
    spark: SparkSession, study: StudySource, output: str | None = None, *, k: int = 25
) -> DataFrame:
    """Flag reads as host if at least half of their k-mers match a Bloom filter of the genome.

    There are no false negatives, and false positives are rare. The filter is stored as a table,
    so results are identical whether Spark uses a broadcast join or a shuffle join.

    If ``output`` is set, all reads not flagged as host are written there as ``SAMPLE.fa``, with
    their ``line_id`` as the header.
    """
    study = Study.of(spark, study)
    host_filter = BloomTable(
        study.genome.kmer_tiles(k).select("bases"), k, study.genome.size()
    )

    def classify_sequences(texts: DataFrame) -> DataFrame:
        kmers = host_filter.with_membership(texts, "hit")
        return kmers.groupBy("text_id").agg(
            expr("2 * count_if(hit) >= count(*) AS is_host")
        )

    reads = study.reads().select("line_id", "sample_key", "bases")
    classified_reads = apply_per_distinct_sequence(
        reads.filter(has_valid_kmer("bases", k)), classify_sequences
    )
    classified_reads = with_sample_uuid(classified_reads, study.read_samples())
    classified_reads = classified_reads.select("line_id", "sample_uuid", "is_host")
    if output is not None:
        classified_reads = materialize(classified_reads)
        non_host_reads = study.reads().join(
            classified_reads.filter("is_host"), "line_id", "left_anti"
        )
        write_parts(
            materialize(non_host_reads),
            output,
            name=with_suffix("sample_uuid", FASTA_SUFFIX),
            order=["file_path", "line_id"],
            line=format_fasta_record(col("line_id").cast("string")),
            also=study.read_samples(),
        )
    return classified_reads


def place_reads_on_reference(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    k: int = 21,
    min_votes: int = 3,
) -> DataFrame:
    """Map reads to the genome by seed-and-vote, using k-mers that occur exactly once in the genome.

    If ``output`` is set, one BED file per read file is written there, mirroring the input path,
    with the read's ``line_id`` in the name field and its vote count in the score field.
    """
    if k % 2 == 0:
        raise ValueError("k must be odd, so that every k-mer tells its strand")
    study = Study.of(spark, study)
    reads = study.reads().select("line_id", "bases").filter(has_valid_kmer("bases", k))
    mappings = apply_per_distinct_sequence(
        reads, lambda texts: _voted_places(texts, study.genome, k, min_votes)
    )
    if output is not None:
        mappings = materialize(mappings)
        write_parts(
            materialize(
                mappings.join(study.reads().select("line_id", "file_path"), "line_id")
            ),
            output,
            name=with_suffix("file_path", ".bed"),
            order=["line_id"],
            line=format_tsv_line(*REGION_COLUMNS, "line_id", "votes", "strand"),
            also=study.files("read_lines"),
        )
    return mappings


def score_reads_by_markov_model(
    spark: SparkSession, study: StudySource, output: str | None = None, *, k: int = 6
) -> DataFrame:
    """Compute each read's cross-entropy, in bits per base, under a Markov model of the genome.

    The model gives the probability of a k-mer's last base given the preceding bases, estimated
    from counts on both strands with add-one smoothing. If ``output`` is set, these probabilities
    are written there as a table.
    """
    study = Study.of(spark, study)
    forward_counts = count_codes(study.genome.kmer_tiles(k), k, strand="forward")
    both_strands = explode(array("code", reverse_complement_code("code", k))).alias(
        "code"
    )
    pseudocounts = spark.range(4**k).select("id", lit(1))
    context_window = Window.partitionBy(shiftright("code", 2))
    model = store(
        forward_counts.select(both_strands, "kmer_count")
        .union(pseudocounts)
        .groupBy("code")
        .agg(F.sum("kmer_count").alias("count"))
        .select(
            "code",
            (col("count") / F.sum("count").over(context_window)).alias("probability"),
        )
        .withColumn("bits", -log2("probability"))
    )
    if output is not None:
        write_table(
            model.rows.select(decode_kmer("code", k).alias("kmer"), "probability"),
            output,
        )
    return (
        explode_codes(study.reads().select("line_id", "bases"), k, "forward")
        .join(with_join_hint(model), "code")
        .groupBy("line_id")
        .agg(count("*").alias("scored_kmers"), avg("bits").alias("bits_per_base"))
    )


def _find_marker_kmers(screen_lines: DataFrame, k: int) -> DataFrame:
    """Return the canonical ``code`` of each k-mer that is unique to one ``contaminant`` name."""
    sequence_lines = parse_sequence_lines(screen_lines).withColumnRenamed(
        "name", "contaminant"
    )
    tiles = split_into_tiles(
        sequence_lines, ["entry", "contaminant"], CODES_PER_PIECE, k - 1
    )
    return (
        explode_codes(tiles.select("contaminant", "bases"), k)
        .groupBy("code")
        .agg(
            F.min("contaminant").alias("contaminant"),
            F.max("contaminant").alias("last_name"),
        )
        .filter("contaminant = last_name")
        .drop("last_name")
    )


def _extract_genome_runs(genome: Genome, k: int) -> DataFrame:
    """Return the genome's k-mer runs, each with its global ``offset``.

    Chromosomes are numbered in lexicographic order, so offsets sort like (chrom, position).
    """
    chrom_no = array_position(lit(sorted(CHROMOSOMES)), col("chrom"))
    tile_offset = chrom_no * CHROMOSOME_OFFSET_STRIDE + col("tile_start")
    tiles = genome.kmer_tiles(k).select(tile_offset.alias("place"), "bases")
    return (
        kmer_runs(tiles, k).withColumn("offset", expr("place + offset")).drop("place")
    )


def _find_anchor_kmers(genome_runs: DataFrame, k: int) -> DataFrame:
    """Return the k-mers that occur exactly once in the genome.

    ``anchor`` is twice the global offset, plus one if the k-mer is reverse-complemented.
    """
    return (
        explode_runs(genome_runs, k, "oriented")
        .groupBy(SHARD_COLUMN, shiftright("code", 1).alias("canonical"))
        .agg(expr("if(count(*) = 1, min(2 * offset + (code & 1)), null) AS anchor"))
        .filter("anchor IS NOT NULL")
    )


def _voted_places(
    texts: DataFrame, genome: Genome, k: int, min_votes: int
) -> DataFrame:
    """Return the locus and strand with the most anchor votes for each ``text_id``.

    Votes are keyed by the global offset of the read's first k-mer, so vote rows do not need to
    carry the read length.
    """
    read_runs, genome_runs = copartition_by_minimizer(
        kmer_runs(texts, k), _extract_genome_runs(genome, k), genome.size()
    )
    lengths = texts.select("text_id", length("bases").alias("length"))
    sort_key = struct((-col("count")).alias("negated"), "place", "is_reverse")
    chrom_no = div(
        col("best.place") + CHROMOSOME_OFFSET_STRIDE // 2, CHROMOSOME_OFFSET_STRIDE
    )
    start_pos = col("best.place") - chrom_no * CHROMOSOME_OFFSET_STRIDE
    return (
        explode_runs(read_runs, k, "oriented")
        .withColumn("canonical", shiftright("code", 1))
        .join(
            _find_anchor_kmers(genome_runs, k).hint("shuffle_hash"),
            [SHARD_COLUMN, "canonical"],
        )
        .withColumn("is_reverse", expr("((code ^ anchor) & 1) = 1"))
        .withColumn("place", expr("(anchor >> 1) + if(is_reverse, offset, -offset)"))
        .groupBy("text_id", "place", "is_reverse")
        .count()
        .filter(col("count") >= min_votes)
        .join(lengths.hint("merge"), "text_id")
        .withColumn("place", expr(f"place - if(is_reverse, length - {k}, 0)"))
        .groupBy("text_id", "length")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "text_id",
            element_at(lit(sorted(CHROMOSOMES)), chrom_no.cast("int")).alias("chrom"),
            start_pos.alias("start_pos"),
            (start_pos + col("length") - 1).alias("end_pos"),
            when(col("best.is_reverse"), "-").otherwise("+").alias("strand"),
            (-col("best.negated")).alias("votes"),
        )
    )
