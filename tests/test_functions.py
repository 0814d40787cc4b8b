import pytest
from pyspark.sql.functions import arrays_zip, struct

from strandwork.functions import dna, paths, text
from strandwork.functions.kmer_codes import (
    INVALID_CODE,
    encode_kmers,
    decode_kmer,
    reverse_complement_code,
)
from tests.support import make_dataframe, mirror, random_dna


def evaluate(spark, expression, values, data_type="string"):
    input_df = make_dataframe(
        spark, f"value {data_type}", [(value,) for value in values]
    )
    return [row[0] for row in input_df.select(expression).collect()]


def code_of(kmer: str) -> int:
    return int(kmer.upper().translate(str.maketrans("ACGT", "0123")), 4)


def test_is_read_rejects_empty_and_marker_lines(spark):
    reads = ["ACGT", " @x", "A>C", " ", "IIII#", "\u00a0>"]
    non_reads = ["", "@x", "+", ";c", "!I", "~I", ">x", " \t\x01>x"]
    expected = [True] * len(reads) + [False] * len(non_reads)
    assert evaluate(spark, dna.is_read("value"), reads + non_reads) == expected


def test_reverse_complement_preserves_case_and_non_acgt_characters(spark):
    assert evaluate(spark, dna.reverse_complement("value"), ["AAcgNé", ""]) == [
        "éNcgTT",
        "",
    ]


def test_url_file_name_strips_query_string(spark):
    names = {
        "s3://bucket.example/a/b.bed?version=2": "b.bed",
        "/a/b/": "b",
        "plain.bed": "plain.bed",
        "/a/b?x=/c": "c",
    }
    assert evaluate(spark, paths.url_file_name("value"), names) == list(names.values())


def test_fasta_stem_strips_only_trailing_fa_extension(spark):
    stems = {"/a/x.fa": "x", "x.fa.fa": "x.fa", "/a.fa/x.fasta": "x.fasta", "/.fa": ""}
    assert evaluate(spark, paths.fasta_stem("value"), stems) == list(stems.values())


@pytest.mark.parametrize("overlap", [0, 2, 7])
def test_chunks_contain_each_substring_exactly_once(spark, overlap):
    def get_substrings(value):
        return [
            value[start : start + overlap + 1] for start in range(len(value) - overlap)
        ]

    sequences = [random_dna(length, length, "AC\u2028é😀") for length in range(25)]
    for seq, chunks in zip(
        sequences,
        evaluate(spark, text.split_into_chunks("value", 5, overlap), sequences),
    ):
        assert [
            substr for chunk in chunks for substr in get_substrings(chunk)
        ] == get_substrings(seq)


@pytest.mark.parametrize("k", [1, 4, 16, 21, 31])
def test_encode_kmers_matches_python_encoding(spark, k):
    def expected_codes(kmer):
        if kmer.strip("ACGTacgt"):
            return INVALID_CODE, INVALID_CODE, INVALID_CODE
        forward = code_of(kmer)
        revcomp = code_of(mirror(kmer))
        return (
            forward,
            min(forward, revcomp),
            2 * min(forward, revcomp) + (revcomp < forward),
        )

    sequences = [
        None,
        "",
        "T" * 31,
        "acg",
        f"{random_dna(40, 1)}é{random_dna(33, 2, 'acgt')}N😀A",
    ]
    code_cols = [
        encode_kmers("value", k, strand)
        for strand in ("forward", "canonical", "oriented")
    ]
    for bases, actual in zip(
        sequences, evaluate(spark, arrays_zip(*code_cols), sequences)
    ):
        assert actual == [
            expected_codes(bases[i : i + k]) for i in range(len(bases or "") - k + 1)
        ]


@pytest.mark.parametrize("k", [1, 5, 6, 31])
def test_decodes_kmers_and_reverse_complements(spark, k):
    kmers = ["A" * k, "T" * k, *(random_dna(k, seed) for seed in range(9))]
    decoded = struct(
        decode_kmer("value", k), decode_kmer(reverse_complement_code("value", k), k)
    )
    assert evaluate(spark, decoded, map(code_of, kmers), "long") == [
        (x, mirror(x)) for x in kmers
    ]


def test_encode_kmers_rejects_k_above_31(spark):
    with pytest.raises(ValueError, match="between 1 and 31"):
        encode_kmers("value", 32)
