"""Test that jobs return correct rows with bounded data movement. All sequences are synthetic."""

import random
import uuid
from collections import Counter
from contextlib import contextmanager

import pytest

from strandwork import Study
from strandwork.jobs import assembly, kmer_counting
from strandwork.jobs.coverage import grid_bin_counts
from strandwork.jobs.duplications import find_duplicated_segments
from strandwork.jobs.genome_scans import reference_kmer_uniqueness
from strandwork.jobs.kmer_statistics import kmer_spectrum
from strandwork.jobs.read_correction import correct_read_errors
from strandwork.jobs.read_screening import (
    approx_host_read_filter,
    place_reads_on_reference,
)
from strandwork.jobs.variants import call_study_variants
from strandwork.models import genome_states
from strandwork.operators import bloom
from tests.support import (
    bed_line,
    canonical_kmers,
    fasta_lines,
    make_study,
    mirror,
    get_physical_plan,
    random_dna,
    rows,
    settings,
    text_kmer_counts,
)

GENOME = random_dna(100_000, "moved")
STARTS = range(0, len(GENOME) - 100, 50)
READS = [GENOME[start : start + 100] for start in STARTS]
READ_BASES = 100 * len(READS)

pytestmark = pytest.mark.usefixtures("without_broadcast")


@contextmanager
def measured(spark):
    """Yield a counter that is filled on exit with the block's shuffle ``bytes`` and ``rows``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffle_metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }:
        shuffle_metrics["bytes"] += store.lastStageAttempt(stage).shuffleWriteBytes()
        shuffle_metrics["rows"] += store.lastStageAttempt(stage).shuffleWriteRecords()
    assert shuffle_metrics["bytes"] > 0


def make_study_from_reads(spark, reads=READS, genome=GENOME):
    reference = {"chr1.fa": fasta_lines("chr1", genome)}
    return make_study(spark, reference_lines=reference, read_lines={"s.fa": reads})


def naive_corrections(reads_by_id: dict[int, str], k: int) -> list[tuple]:
    counts = Counter(
        kmer for read in reads_by_id.values() for kmer in canonical_kmers(read, k)
    )
    trusted = {kmer for kmer, count in counts.items() if count >= 3}
    trusted |= set(map(mirror, trusted))

    def check_covering_kmers(read: str, pos: int, base: str):
        context = read[max(pos - k + 1, 0) : pos] + base + read[pos + 1 : pos + k]
        return (
            context[start : start + k] in trusted
            for start in range(len(context) - k + 1)
        )

    corrections = []
    for line_id, read in reads_by_id.items():
        for pos, old_base in enumerate(read):
            if len(read) >= k and not any(check_covering_kmers(read, pos, old_base)):
                candidates = [
                    base
                    for base in "ACGT"
                    if all(check_covering_kmers(read, pos, base))
                ]
                if len(candidates) == 1:
                    corrections.append((line_id, pos + 1, old_base, *candidates))
    return corrections


@pytest.mark.parametrize("k", [8, 21, 31])
def test_corrects_errors_at_any_position_in_short_and_long_reads(spark, k):
    rng, source = random.Random(k), GENOME[:2000]
    reads = [source] * 3
    for length in (k, k + 1, k + 6, 2 * k - 6, 2 * k, 390):
        for pos in range(length):
            read = rng.choice([source, mirror(source)])[rng.randrange(1600) :][:length]
            reads.append(read[:pos] + rng.choice("ACGTN") + read[pos + 1 :])
    study = make_study_from_reads(spark, reads)
    expected = naive_corrections(dict(rows(study.reads(), "line_id", "bases")), k)
    assert (
        len(expected) > 150 and rows(correct_read_errors(spark, study, k=k)) == expected
    )


def test_correction_does_not_shuffle_a_row_per_kmer_or_substitution(spark):
    study = make_study_from_reads(
        spark, [*READS, *[READS[9]] * 3, READS[9][:40] + "N" + READS[9][41:]]
    )
    with measured(spark) as shuffle_metrics:
        actual = rows(
            correct_read_errors(spark, study), "read_pos", "old_base", "new_base"
        )
    assert actual == [(41, "N", READS[9][40])]
    assert shuffle_metrics["bytes"] < 25 * READ_BASES


def test_host_bloom_filter_is_built_and_probed_with_kmer_runs(spark, monkeypatch):
    monkeypatch.setattr(bloom, "CODES_PER_SECTION", 4000, raising=False)
    study = make_study_from_reads(
        spark, [*map(mirror, READS), *(random_dna(100, n) for n in range(50))]
    )
    with measured(spark) as shuffle_metrics:
        actual = rows(approx_host_read_filter(spark, study), "line_id", "is_host")
    assert [is_host for _, is_host in actual] == [True] * len(READS) + [False] * 50
    assert shuffle_metrics["bytes"] < 15 * READ_BASES


def test_read_placement_joins_kmer_runs_to_anchors(spark):
    with measured(spark) as shuffle_metrics:
        actual = rows(
            place_reads_on_reference(spark, make_study_from_reads(spark)),
            "start_pos",
            "votes",
        )
    assert actual == [(start + 1, 80) for start in STARTS]
    assert shuffle_metrics["bytes"] < 15 * READ_BASES


def test_variants_are_called_without_shuffling_a_row_per_kmer(spark):
    alt_base = mirror(GENOME[520])
    study = make_study_from_reads(
        spark, [*READS, *[GENOME[470:520] + alt_base + GENOME[521:570]] * 3]
    )
    with measured(spark) as shuffle_metrics:
        actual = rows(call_study_variants(spark, study))
    assert actual == [("chr1", 521, GENOME[520], alt_base, 3, 1, 5, 0.6)]
    assert shuffle_metrics["bytes"] < 18 * READ_BASES


def test_reference_uniqueness_shuffles_kmer_runs(spark):
    study = make_study_from_reads(
        spark, genome=GENOME[:-1] + "N" + mirror(GENOME[:500])
    )
    with measured(spark) as shuffle_metrics:
        actual = rows(reference_kmer_uniqueness(spark, study).drop("chrom"))
    unique_windows = [(start, 1000, 1000, 1) for start in range(1001, 99_001, 1000)]
    assert actual == [
        (1, 1000, 523, 2),
        *unique_windows,
        (99_001, 976, 976, 1),
        (100_001, 477, 0, 2),
    ]
    assert shuffle_metrics["bytes"] < 12 * len(GENOME)


def test_unitig_assembly_shuffles_nodes_once(spark):
    with measured(spark) as shuffle_metrics:
        [(bases,)] = rows(
            assembly.assemble_unitigs(
                spark, make_study_from_reads(spark, [GENOME] * 3)
            ),
            "bases",
        )
    assert bases in (GENOME, mirror(GENOME))
    assert shuffle_metrics["bytes"] < 130 * len(GENOME)


def test_contig_assembly_shuffles_nodes_once(spark):
    bubble = GENOME[470:520] + mirror(GENOME[520]) + GENOME[521:570]
    study = make_study_from_reads(spark, [GENOME] * 4 + [bubble] * 3)
    with measured(spark) as shuffle_metrics:
        [(bases,)] = rows(assembly.assemble_contigs(spark, study), "bases")
    assert bases in (GENOME, mirror(GENOME))
    assert shuffle_metrics["bytes"] < 130 * len(GENOME)


def test_duplicated_segments_are_found_without_shuffling_a_row_per_kmer(spark):
    study = make_study_from_reads(spark, genome=GENOME + "N" + mirror(GENOME[900:2100]))
    with measured(spark) as shuffle_metrics:
        actual = rows(find_duplicated_segments(spark, study))
    assert actual == [("chr1", 901, "chr1", 100_002, "-", 1200)]
    assert shuffle_metrics["bytes"] < 15 * len(GENOME)


def test_reads_and_quality_lines_are_counted_as_kmer_runs(spark):
    qualities = [random_dna(100, n, "#,5:<?ABCDEFGHI") for n in range(1000)]
    lines = [*READS, *READS[:99], *qualities, *qualities[:9] * 2]
    with measured(spark) as shuffle_metrics:
        actual = rows(
            kmer_counting.count_sample_kmers(spark, make_study_from_reads(spark, lines))
        )
    counts = text_kmer_counts(lines, 21)
    assert actual == sorted(
        ("s", kmer, count) for kmer, count in counts.items() if count > 2
    )
    assert shuffle_metrics["bytes"] < 6 * 100 * len(lines)


@pytest.mark.parametrize("k", [11, 12, 31])
def test_kmer_runs_preserve_exact_counts_for_arbitrary_text(spark, k):
    mixed_lines = [
        random_dna(n, n, "ACGT" * 9 + "NÉ 語😀") for n in (*range(1, 80), 2500)
    ]
    lines = [
        *mixed_lines,
        "G" * 200,
        "N" * 200,
        "AC" * 99,
        "É" * (k - 1),
        "T" * k,
        "ACG",
        "ACG",
    ]
    counts_df = kmer_counting.count_sample_kmers(
        spark, make_study_from_reads(spark, lines), k=k, above=0
    )
    assert dict(rows(counts_df, "kmer", "kmer_count")) == text_kmer_counts(lines, k)


def test_spectrum_is_aggregated_locally_after_shuffling_kmer_runs(spark):
    study = make_study_from_reads(spark, [*READS[::2], *map(mirror, READS[1::2])])
    with measured(spark) as shuffle_metrics:
        actual = dict(
            rows(kmer_spectrum(spark, study), "multiplicity", "distinct_kmers")
        )
    counts = Counter(kmer for read in READS for kmer in canonical_kmers(read, 21))
    assert actual == Counter(counts.values())
    assert shuffle_metrics["bytes"] < 4 * READ_BASES


def test_spectrum_does_not_shuffle_a_row_per_kmer_run(spark):
    reads = [*READS, *READS[:500], *["G" * 100] * 70]
    with measured(spark) as shuffle_metrics:
        actual = rows(
            kmer_spectrum(spark, make_study_from_reads(spark, reads)),
            "multiplicity",
            "distinct_kmers",
        )
    counts = Counter(kmer for read in reads for kmer in canonical_kmers(read, 21))
    assert dict(actual) == Counter(counts.values())
    assert shuffle_metrics["rows"] < 3 * len(reads)


def test_genome_state_training_does_not_broadcast_windows(spark, monkeypatch):
    def sum_arrays_spy(df, *args):
        plans.append(get_physical_plan(df))
        return original_sum_arrays(df, *args)

    plans = []
    original_sum_arrays = genome_states.sum_arrays
    monkeypatch.setattr(genome_states, "sum_arrays", sum_arrays_spy)
    lines = {"genes.bed": ["chr1\t1\t900\tn\t0\t+"]}
    reference = {"chr1.fa": fasta_lines("chr1", "A" * 2000)}
    study = make_study(
        spark, reference_lines=reference, bed_lines=lines, track_lines=lines
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        states_df = genome_states.learn_genome_states(spark, study, states=2)
    # The window containing the only fragment's midpoint differs from all others in two features.
    assert rows(states_df, "start_pos", "end_pos") == [
        (1, 400),
        (401, 600),
        (601, 2000),
    ]
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_each_file_bin_is_aggregated_in_one_partition(spark):
    lines = [bed_line("chr1", 100, 999_999)] * 40
    study = make_study(spark, bed_lines={"a.bed": lines, "b.bed": lines})
    with measured(spark) as shuffle_metrics:
        repartitioned_study = Study.from_frames(
            bed_lines=study.table("bed_lines").repartition(16)
        )
        actual = rows(grid_bin_counts(spark, repartitioned_study))
    assert actual == [("chr1", bin_no, 80, 2, 8000) for bin_no in range(2, 10_001)]
    assert shuffle_metrics["bytes"] < 40 * len(actual)
