"""Properties of the vectorised steps inside tasks, on generated input."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strandwork.functions.kmer_codes import (
    MAX_K,
    INVALID_CODE,
    encode_valid_kmers,
    encode_kmer_batch,
)
from tests.support import canonical_kmers, mirror

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
stretches = st.text("ACGTacgt", max_size=50) | st.sampled_from(
    ["N", " ", "é", "😀", "\x00"]
)
sequences = st.lists(
    st.lists(stretches, max_size=5).map("".join), min_size=1, max_size=6
)


@deterministic_settings
@given(sequences, st.integers(1, MAX_K))
def test_both_strands_give_the_same_canonical_codes(texts, k):
    as_digits = str.maketrans("ACGT", "0123")
    expected = [
        int(x.translate(as_digits), 4)
        for text in texts
        for x in canonical_kmers(text, k)
    ]
    listed = encode_kmer_batch(pa.array(texts), k, "canonical").values.to_pylist()
    assert [code for code in listed if code != INVALID_CODE] == expected
    other_strand = pa.array(map(mirror, reversed(texts)))
    assert encode_valid_kmers(other_strand, k, "canonical").tolist() == expected[::-1]
