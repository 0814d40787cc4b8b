import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strandwork.llm import token_counts
from strandwork.llm.queries import TOKENIZER
from strandwork.llm.text_arrays import TextArray
from strandwork.llm.token_counts import PreTokenEncoder, count_tokens, tokenizer_path
from tests.llm.corpus_rows import EDGE_CASE_TEXTS, documents, random_text
from tests.support import rows

TEXT_FRAGMENTS = [
    *"'''   \n\tstdmSe1.é語😀²\x1c\x85\xa0\u2003\u0301\u200b",
    "re",
    "ve",
    "ll",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return PreTokenEncoder(Path(tokenizer_path(TOKENIZER)).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_pre_tokens_match_reference_tokenizer(library, encoder, texts):
    spans = encoder.pre_tokens(TextArray(pa.array(texts)))
    expected = [
        token
        for text in texts
        for token, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert (spans.ends - spans.starts).tolist() == list(map(len, expected))


@pytest.mark.parametrize("entries", [3, token_counts.TABLE_ENTRIES])
def test_counts_are_exact_regardless_of_cache_size(
    spark, library, monkeypatch, entries, capsys
):
    monkeypatch.setattr(token_counts, "TABLE_ENTRIES", entries)
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", entries)
    fragments = [*TEXT_FRAGMENTS, "<|endoftext|>", "<|endoftext"]
    texts = ["".join(random.Random(n).choices(fragments, k=n)) for n in range(100)]
    texts += [*EDGE_CASE_TEXTS, random_text(5000, 1, "de"), *["<|endoftext|>"] * 2]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), tokenizer_path(TOKENIZER)
    )
    assert rows(counts_df) == [
        (
            doc_id,
            len(text.encode()),
            len(library.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in enumerate(text or "" for text in texts)
    ]
    counts_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_path("word_bpe_49k.json"))
