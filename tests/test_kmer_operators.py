"""Test k-mer counts and lookups against Python dicts, using tiny chunks to hit every split case."""

from collections import Counter

import pytest
from pyspark.sql.functions import collect_list, map_from_entries, struct, upper

from strandwork.functions.kmer_codes import decode_kmer
from strandwork.operators import kmer_counts, read_links, run_counts
from strandwork.operators.kmer_counts import (
    count_codes,
    count_codes_colocated,
    count_kmers,
)
from strandwork.operators.kmers import explode_codes, lookup_kmers
from strandwork.operators.read_links import link_reads_by_shared_kmers
from strandwork.plans.scratch import store
from tests.support import (
    canonical_kmers,
    connected_components,
    make_dataframe,
    random_dna,
    rows,
    settings,
    text_kmer_counts,
)

K = 7
SCHEMA = "sample_key long, line_id long, bases string"
TEXTS = [random_dna(30, n, "ACGTACGTacgtN") for n in range(60)] + ["G" * 40] * 30
READS = [
    (n % 3 * 2 - 1, n - 9, bases)
    for n, bases in enumerate(
        [*TEXTS, random_dna(1500, "long"), "", "ACG", "N" * 30, "é" * 9]
    )
]
COUNTS = Counter(
    (key, kmer) for key, _, bases in READS for kmer in canonical_kmers(bases, K)
)


@pytest.fixture
def reads(spark, monkeypatch):
    for module in (kmer_counts, read_links):
        monkeypatch.setattr(module, "CHUNK_BYTES", 200)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield make_dataframe(spark, SCHEMA, READS)


def test_counts_codes_per_sample(reads):
    counts_df = count_codes(reads, K, "sample_key").withColumn(
        "code", decode_kmer("code", K)
    )
    assert rows(counts_df) == sorted((*key, count) for key, count in COUNTS.items())


@pytest.mark.parametrize(
    "k, strand", [(11, "canonical"), (16, "forward"), (31, "oriented")]
)
def test_counts_large_bucket_in_batches(reads, monkeypatch, k, strand):
    monkeypatch.setattr(run_counts, "RUNS_AT_ONCE", 2)
    monkeypatch.setattr(kmer_counts, "bucket_count", lambda sequences: 1)
    expected_df = explode_codes(reads, k, strand).groupBy("sample_key", "code").count()
    assert rows(count_codes(reads, k, "sample_key", strand)) == rows(expected_df)


def test_counts_input_of_unknown_size(spark):
    counts_df = count_codes(spark.createDataFrame(READS, SCHEMA), K, above=100)
    assert rows(counts_df.withColumn("code", decode_kmer("code", K))) == [
        ("C" * K, 30 * 34)
    ]


def test_colocated_counts_group_by_kmer_with_one_shuffle(reads, capsys):
    counts_by_sample = map_from_entries(
        collect_list(struct("sample_key", "kmer_count"))
    )
    result_df = (
        count_codes_colocated(reads, K, "sample_key")
        .groupBy("code")
        .agg(counts_by_sample)
    )
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert dict(result_df.withColumn("code", decode_kmer("code", K)).collect()) == {
        kmer: {key: COUNTS[key, kmer] for key in (-1, 1, 3) if COUNTS[key, kmer]}
        for _, kmer in COUNTS
    }


@pytest.mark.parametrize("k", [2, K, 32])
def test_counts_encodable_and_non_encodable_kmers_in_one_scan(reads, k, capsys):
    counts_df = count_kmers(reads.withColumn("bases", upper("bases")), k, "sample_key")
    counts_df.explain()
    assert capsys.readouterr().out.count("Scan") == 1
    sequences = {
        key: [bases.upper() for sample_key, _, bases in READS if sample_key == key]
        for key in (-1, 1, 3)
    }
    expected = [
        (key, *entry)
        for key in sequences
        for entry in text_kmer_counts(sequences[key], k).items()
    ]
    assert rows(counts_df) == sorted(expected)


def test_links_connect_reads_with_shared_kmers(reads):
    kmers = {
        line: {(key, kmer) for kmer in canonical_kmers(bases, K)}
        for key, line, bases in READS
    }
    expected_edges = [(a, b) for a in kmers for b in kmers if kmers[a] & kmers[b]]
    assert connected_components(
        kmers, rows(link_reads_by_shared_kmers(reads, K))
    ) == connected_components(kmers, expected_edges)


@pytest.mark.parametrize(
    "source", [random_dna(3000, "table") + "C" * K, ""], ids=["full", "empty"]
)
def test_lookup_kmers_without_broadcast(spark, reads, source, without_broadcast):
    lookup_df = count_codes(make_dataframe(spark, "bases string", [(source,)]), K)
    result_df = lookup_kmers(reads, store(lookup_df.toDF("code", "value")), K)
    expected_counts = Counter(canonical_kmers(source, K))
    assert rows(result_df, "line_id", "offset", "value") == [
        (line_id, offset, expected_counts.get(kmer))
        for _, line_id, bases in READS
        for offset in range(len(bases))
        for kmer in canonical_kmers(bases[offset : offset + K], K)
    ]
