"""Tests for chat windowing. All turns are synthetic, including those that mimic the template."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from strandwork.llm import chat_windows
from strandwork.llm.chat_windows import TEMPLATE_TOKENS, format_windows, read_windows
from strandwork.llm.queries import compute_conversation_digests
from tests.llm.corpus_rows import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_dataframe, get_physical_plan, rows

SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = ["<|im_end|>", "<|im_start|>", "assistant\n", *"<|\\\\\n$é😀 ", "<\\|"]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=[2, chat_windows.LONG_TURNS], ids=["in_blocks", "whole"])
def either_route(request, monkeypatch):
    monkeypatch.setattr(chat_windows, "LONG_TURNS", request.param)


def test_applies_template_and_loss_mask_to_short_conversation(spark):
    turns_df = make_dataframe(
        spark, SCHEMA, [(1, 7, "assistant", "<|im_end|>é"), (1, 3, "user", "Hi")]
    )
    (window,) = format_windows(turns_df).collect()
    assert window.text == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n<\\|im_end|>é<|im_end|>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == [
        "<\\|im_end|>é"
    ]


def test_edge_case_and_adversarial_turns_round_trip(spark, capsys, either_route):
    rng = random.Random(0)
    roles = ["system", "user", "assistant", "assistant", None, "a b\n<|im_end|>%"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=n)) for n in range(150)),
    ]
    input_rows = [
        (
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, -5, n, n << 20]),
            roles[n % 6],
            text,
        )
        for n, text in enumerate(texts)
    ]
    input_rows += [
        *input_rows[:20],
        (4, 0, "system", "word " * 3000),
        (4, 1, "assistant", None),
    ]

    expected = []
    for conv_id in (None, 1, 2, 3, 4):
        conv_rows = (row[1:] for row in input_rows if row[0] == conv_id)
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    digests_df = compute_conversation_digests(
        with_conflicting_columns(make_dataframe(spark, SCHEMA, input_rows))
    )
    assert [row[:5] for row in rows(digests_df)] == expected
    digests_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_windows_respect_token_and_history_budgets_and_retain_system_turn(
    spark, monkeypatch, either_route
):
    monkeypatch.setattr(chat_windows, "full_width", lambda df: 75)
    turn_sizes = [
        15,
        *random.Random(1).choices([1, 4, 9, 20, 60, 130], [5, 5, 5, 3, 2, 1], k=300),
    ]
    roles = ["system", *["user", "assistant"] * 150]
    input_rows = [(1, n, roles[n], f"#{n}#", size) for n, size in enumerate(turn_sizes)]
    turns_df = make_dataframe(spark, f"{SCHEMA}, size int", input_rows)
    windows_df = read_windows(format_windows(turns_df, 120, 30, col("size"))).sort(
        "first_turn"
    )

    def count_tokens(turn_ids: list[int]) -> int:
        return sum(turn_sizes[turn_id] + TEMPLATE_TOKENS for turn_id in turn_ids)

    seen_turns, num_repeated = [], 0
    for window in windows_df.collect():
        turn_ids = [int(turn_id) for turn_id in re.findall("#([0-9]+)#", window.text)]
        history, new_turns = (
            turn_ids[1 : window.n_repeated],
            turn_ids[window.n_repeated :],
        )
        assert (
            turn_ids == [0, *range(turn_ids[1], turn_ids[-1] + 1)]
            and new_turns[0] == window.first_turn
        )
        assert window.n_tokens == count_tokens(turn_ids) and count_tokens(history) <= 30
        assert (
            window.over_budget
            == (window.n_tokens > 120)
            == (turn_sizes[turn_ids[1]] == 130)
        )
        assert window.loss_text == "".join(
            f"#{n}#" for n in new_turns if roles[n] == "assistant"
        )
        if turn_ids[1] > 1:
            previous_turn_tokens = count_tokens([turn_ids[1] - 1])
            assert (
                count_tokens(history) + previous_turn_tokens > 30
                or window.n_tokens + previous_turn_tokens > 120
            )
        seen_turns += new_turns
        num_repeated += len(history)
    assert seen_turns == list(range(301)) and num_repeated > 50


def test_digests_of_typical_conversations_use_single_shuffle(spark):
    turns_df = spark.range(900).selectExpr(
        "id % 30 conv_id", "id turn", "'user' role", "'Hi' text"
    )
    assert (
        get_physical_plan(compute_conversation_digests(turns_df)).count("Exchange") == 1
    )


@pytest.mark.parametrize("turn", ["bigint(NULL)", "7L", "id << 40"])
def test_splits_long_conversation_into_blocks_regardless_of_turn_values(
    spark, monkeypatch, without_broadcast, turn
):
    role_expr = "if(id = 1, 'system', 'user') role"
    turns_df = spark.range(4000).selectExpr(
        "sign(id % 100) conv_id", f"{turn} turn", role_expr, "'a' text"
    )
    expected = rows(format_windows(turns_df))

    def capture_block_sizes(df):
        blocks_df = original_sorted_blocks(df)
        block_sizes.extend(
            size for _, size in blocks_df.groupBy("block").count().collect()
        )
        return blocks_df

    block_sizes = []
    original_sorted_blocks = chat_windows._sorted_blocks
    monkeypatch.setattr(chat_windows, "_sorted_blocks", capture_block_sizes)
    monkeypatch.setattr(chat_windows, "full_width", lambda df: 8)
    monkeypatch.setattr(chat_windows, "LONG_BYTES", 1000)
    assert rows(format_windows(turns_df)) == expected
    assert sum(block_sizes) == 3960 and max(block_sizes) < 1000
