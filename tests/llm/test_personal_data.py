"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from strandwork.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from strandwork.llm.queries import personal_data_report
from strandwork.plans.joins import BROADCAST_SETTING
from tests.llm.corpus_rows import EDGE_CASE_TEXTS, documents, random_text
from tests.support import rows, settings

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [*" .-+@(é😀a1\n", "a@b.c", "10.0.0.", "255", "0000256"]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 (555) 01"]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_report(text: str) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS)
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_seed_spans_match_reference_regexes_including_very_long_inputs(
    spark, tmp_path, capsys
):
    texts = [
        "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 60)) for n in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "a@b.c " * 3000,
        "a@b.c_d@e.f",
    ]
    input_rows = [*enumerate(texts), (299, texts[299]), (299, texts[298])]
    documents(spark, input_rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = personal_data_report(spark, str(tmp_path))
    expected = sorted(
        (doc_id, *reference_pii_report(text or "")) for doc_id, text in input_rows
    )
    assert all(
        sum(row[column_index] for row in expected) > 10 for column_index in range(1, 5)
    )
    assert [row[:6] for row in rows(report_df)] == expected
    report_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_bootstrapping_discovers_unseen_identifiers_iteratively(spark):
    local_numbers = [f"555-01{n:02}" for n in range(20)]
    texts = [
        f"{random_text(9, n)} the +1 202 555 01{n:02} {random_text(9, -n)}"
        for n in range(60)
    ]
    texts += [
        f"{random_text(9, n)} Call me: +1 202 555 01{n:02} {random_text(9, -n)}"
        for n in range(60)
    ]
    # The first iteration learns "call me". The second learns "fax", which never precedes a seed.
    texts += [
        f"{prefix} {number}"
        for prefix in ("call me", "fax")
        for number in local_numbers
    ]
    texts += ["the end " * 2000]
    cases = {
        -1: ("é call me (030) 123 456!", [(10, 23, "identifier", "phone")]),
        -2: ("fax 99-88-77", [(4, 12, "identifier", "phone")]),
        -3: ("or just 555-0107", [(8, 16, "identifier", "phone")]),
        -4: ("the 2024-01-31 release", []),
        -5: ("call me 12 times", []),
    }
    docs_df = documents(
        spark,
        [*enumerate(texts), *((doc_id, text) for doc_id, (text, _) in cases.items())],
    )

    def find_case_spans(config: BootstrapConfig) -> dict:
        result_rows = find_personal_data(docs_df, config).where("doc_id < 0").collect()
        return {
            row.doc_id: [tuple(span)[:4] for span in row.spans] for row in result_rows
        }

    expected = {doc_id: spans for doc_id, (_, spans) in cases.items()}
    assert find_case_spans(BootstrapConfig()) == expected
    with settings(spark, {BROADCAST_SETTING: -1}):
        assert find_case_spans(BootstrapConfig(iterations=1)) == expected | {-2: []}


def test_redaction_merges_overlapping_spans(spark, without_broadcast):
    cases = [
        (None, "a@example.org", "[EMAIL]"),
        (1, None, None),
        (2, "clean, é", "clean, é"),
        *[(3, "é😀 10.0.0.1, é +4222222222222 ß", "é😀 [IP], é [PHONE] ß")] * 2,
    ]
    docs_df = documents(
        spark, [(doc_id, text, "en", "s", 99) for doc_id, text, _ in cases]
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert rows(redacted_df, "doc_id", "text", "n_chars", "kind") == [
        (
            doc_id,
            expected_text,
            99 if expected_text == text else len(expected_text),
            "kind",
        )
        for doc_id, text, expected_text in cases
    ]
