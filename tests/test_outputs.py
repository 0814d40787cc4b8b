"""Tests for the files and tables that jobs write when given an output folder."""

import pytest

from strandwork import Study
from strandwork.jobs import (
    audits,
    coverage,
    extraction,
    fragments,
    genome_scans,
    intersection,
    kmer_counting,
    kmer_statistics,
    loading,
    read_correction,
    read_screening,
    variants,
)
from strandwork.operators import fastq
from tests.support import (
    bed_line,
    fasta_lines,
    make_study,
    mirror,
    random_dna,
    rows,
    list_visible_names,
    written_lines,
)

LATE = bed_line("chr1", 9, 12, '"late')
EARLY = bed_line("chr1", 1, 4, "early")
COPY = bed_line("chr1", 9, 12, "copy")
ELSEWHERE = bed_line("chr10", 2, 3)


@pytest.fixture(scope="module")
def study(spark):
    return make_study(
        spark,
        manifest=[("s1", "/in/a.bed", "donor"), ("s2", "/in/b.bed", "donor")],
        bed_lines={
            "/in/a.bed": [LATE, None, ELSEWHERE, EARLY, COPY],
            "/in/b.bed": [EARLY],
        },
        track_lines={
            "/in/targets.bed": [
                bed_line("chr1", 11, 14, "t", 0, "-"),
                bed_line("chr1", 5, 6, "u"),
            ],
            "/in/exclusions.bed": [bed_line("chr1", 4, 7)],
        },
        reference_lines={"/in/chr1.fa": fasta_lines("chr1", "ACGTNNacgtttGGCC", 5)},
        read_lines={
            "/in/s1.fa": ["@z first", "acgt", "+", "IIII", "@a", "TT", "+", "II"],
            "/in/s2.fa": [">z first", "acg", ";remark", "tt", ">a"],
        },
    )


def test_bed_table_and_quarantine_account_for_all_input_rows(spark, study, output):
    loading.load_bed_records(spark, study, output)
    assert rows(spark.read.parquet(output), "line_no") == [(1,), (1,), (3,), (4,), (5,)]
    quarantined = rows(spark.read.parquet(f"{output}/_quarantine"))
    assert quarantined == [("/in/a.bed", 2, None, "unreadable")]


def test_writes_merged_bed_per_donor(spark, study, output):
    loading.merge_subject_bed_files(spark, study, output)
    assert written_lines(f"{output}/donor.bed") == [EARLY, LATE, COPY, ELSEWHERE]


def test_converts_fastq_to_fasta_when_records_span_blocks(
    spark, study, output, monkeypatch
):
    monkeypatch.setattr(fastq, "LINES_PER_BLOCK", 5)
    loading.parse_fastq_records(spark, study, output)
    assert written_lines(f"{output}/in/s1.fa") == [">z", "ACGT", ">a", "TT"]


def test_writes_unwrapped_fasta(spark, study, output):
    loading.unwrap_fasta_records(spark, study, output)
    assert written_lines(f"{output}/in/s2.fa") == [">z", "ACGTT", ">a", ""]


def test_writes_chromosome_lengths(spark, study, output):
    audits.index_reference_files(spark, study, output)
    assert written_lines(f"{output}/chromosome_lengths.tsv") == ["chr1\t16"]


def test_filtered_bed_files_preserve_order_and_may_be_empty(spark, study, output):
    intersection.drop_excluded_fragments(spark, study, output)
    assert written_lines(f"{output}/in/a.bed") == [LATE, ELSEWHERE, COPY]
    assert written_lines(f"{output}/in/b.bed") == []


def test_writes_coverage_tracks(spark, study, output):
    coverage.coverage_runs(spark, study, output)
    expected = ["chr1\t1\t4\t1", "chr1\t9\t12\t2", "chr10\t2\t3\t1"]
    assert written_lines(f"{output}/s1.tsv") == expected


def test_writes_deduplicated_bed(spark, study, output):
    fragments.mark_duplicate_fragments(spark, study, output)
    assert written_lines(f"{output}/s1.bed") == [LATE, ELSEWHERE, EARLY]


def test_writes_feature_sequences_per_track(spark, study, output):
    extraction.extract_stranded_features(spark, study, output)
    assert list_visible_names(output) == ["exclusions.bed.fa", "targets.bed.fa"]
    assert written_lines(f"{output}/targets.bed.fa") == [">t", "ccaa", ">u", "nn"]


def test_on_target_pipeline_writes_every_stage(spark, study, output):
    kmer_counting.on_target_fragment_kmers(spark, study, output, k=2)
    assert written_lines(f"{output}/records/s1.bed") == [LATE, COPY]
    assert written_lines(f"{output}/sequences/s1.fa") == ["GTTT", "GTTT"]
    assert written_lines(f"{output}/kmers/s1") == ["GT, 2", "TT, 4"]


def test_writes_masked_runs_as_bed(spark, study, output):
    genome_scans.reference_masked_runs(spark, study, output)
    assert written_lines(f"{output}/masked_runs.bed") == [
        "chr1\t5\t6\tgap",
        "chr1\t7\t12\trepeat",
    ]


def test_masked_genome_can_be_loaded_as_reference(spark, study, output):
    genome_scans.mask_reference(spark, study, output)
    assert written_lines(f"{output}/chr1.fa") == fasta_lines(
        "chr1", "ACGNNNNcgtttGGCC", 5
    )
    assert Study.from_files(spark, reference=output).genome.size() == 16


def test_writes_canonical_counts_in_sorted_order(spark, study, output):
    kmer_statistics.canonical_kmer_counts(spark, study, output, k=2)
    actual = spark.read.parquet(output).collect()
    assert actual == [("AA", 2, 2, 1), ("AC", 3, 2, 2), ("CG", 2, 2, 1)]


def test_writes_profile_matrix(spark, study, output):
    kmer_statistics.kmer_profile_vectors(spark, study, output, k=1)
    assert rows(spark.read.parquet(output))[1] == ("s2", None, 5, [0.2, 0.2, 0.2, 0.4])


def test_markov_model_is_uniform_for_empty_reference(spark, output):
    study = make_study(spark, reference_lines={}, read_lines={"s.fa": ["ACGTT"]})
    scores_df = read_screening.score_reads_by_markov_model(spark, study, output, k=2)
    assert rows(scores_df, "scored_kmers", "bits_per_base") == [(4, 2.0)]
    assert rows(spark.read.parquet(output)) == [
        (a + b, 0.25) for a in "ACGT" for b in "ACGT"
    ]


def test_writes_read_placements_as_bed(spark, output):
    bases = random_dna(200, 1)
    study = make_study(
        spark,
        reference_lines={"chr2.fa": fasta_lines("chr2", bases)},
        read_lines={"/in/s.fa": [mirror(bases[100:130]), "A" * 30, bases[:25]]},
    )
    read_screening.place_reads_on_reference(spark, study, output)
    first_id, _, last_id = (line_id for (line_id,) in rows(study.reads(), "line_id"))
    expected = [
        bed_line("chr2", 101, 130, first_id, 10, "-"),
        bed_line("chr2", 1, 25, last_id, 5),
    ]
    assert written_lines(f"{output}/in/s.fa.bed") == expected


def test_corrected_read_files_preserve_all_lines(spark, output):
    read = random_dna(70, 2)
    intact = [">name", read, "", read.lower(), mirror(read)]
    study = make_study(
        spark, read_lines={"/in/s.fa": [f"N{read[1:40]}N{read[41:]}", *intact]}
    )
    read_correction.correct_read_errors(spark, study, output)
    assert written_lines(f"{output}/in/s.fa") == [read, *intact]


def test_writes_variants_as_vcf(spark, output):
    ref_seq = f"{random_dna(100, 3)}A{random_dna(100, 4)}"
    alt_seq = f"{ref_seq[:100]}G{ref_seq[101:]}"
    study = make_study(
        spark,
        reference_lines={"chr2.fa": fasta_lines("chr2", ref_seq)},
        read_lines={
            "a.fa": [alt_seq[50:120], mirror(alt_seq[90:])],
            "b.fa": [alt_seq, ref_seq],
        },
    )
    assert rows(variants.call_study_variants(spark, study, output)) == [
        ("chr2", 101, "A", "G", 3, 2, 4, 0.75)
    ]
    expected_line = "chr2\t101\t.\tA\tG\t.\t.\tDP=4;AF=0.7500"
    assert written_lines(f"{output}/variants.vcf") == [
        *variants.VCF_HEADER,
        expected_line,
    ]
