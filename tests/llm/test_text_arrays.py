import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strandwork.llm.hashing import MISSING, HashTable, RollingHasher
from strandwork.llm.text_arrays import TextArray

TEXTS = st.lists(st.text("ab \t\n\x00é€😀", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_split_on_whitespace_and_hashes_match_iff_equal(texts):
    array = TextArray(pa.array(texts))
    spans = array.words()
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    actual = [
        array.data[start:end].tobytes().decode() for start, end in zip(*spans[:2])
    ]
    assert actual == sum(expected, []) and np.diff(spans.bounds).tolist() == list(
        map(len, expected)
    )
    hashes = array.hashes(spans).tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


@settings(deadline=None)
@given(TEXTS)
def test_classify_assigns_character_class_to_each_byte(texts):
    expected = [
        ord(character) for character in "".join(texts) for _ in character.encode()
    ]
    assert TextArray(pa.array(texts)).classify(ord, np.int32).tolist() == expected


def test_rolling_hash_is_order_sensitive_and_position_independent():
    starts = np.array([0, 3, 5])
    original, repeated, swapped = RollingHasher(
        np.array([7, 8, 1, 7, 8, 8, 7], np.uint64)
    )(starts, starts + 2)
    assert original == repeated != swapped


@settings(deadline=None)
@given(st.sets(st.integers(0, 50).map(lambda n: n << 58 | n % 3)))
def test_hash_table_lookup_handles_collisions(keys):
    index_by_key = {key: index for index, key in enumerate(keys)}
    table = HashTable(np.array(list(keys), np.uint64), np.arange(len(keys)))
    lookup_keys = [n << 58 | n % 3 for n in range(60)]
    actual = table.get(np.array(lookup_keys, np.uint64))
    assert actual.tolist() == [index_by_key.get(key, MISSING) for key in lookup_keys]
