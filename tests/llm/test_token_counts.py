"""Tests that segment tree token counts match encoding the full text, before and after edits."""

import random

import pytest

from tests.llm.support import collect_by_id, documents, random_sentence
from tests.support import table
from tickertrail.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    attach_edits,
    count_tokens,
)

TEXT_FRAGMENTS = ["it", "'s", "ll", "42", "  ", "\n\n", *"'  \n\t.,漢。😀\x1c\xa0"]


def random_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


def assert_valid_token_tree(row, vocabulary) -> None:
    assert row.n_tokens == len(vocabulary.encode(row.text or ""))
    assert row.token_tree.chars[1] == len(row.text or "")
    for sums in row.token_tree:
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


@pytest.mark.parametrize("leaf_chars", [1, 7, 256])
def test_counts_match_full_reencoding_after_random_edits(spark, vocabulary, leaf_chars):
    rng = random.Random(leaf_chars)
    rows = []
    expected = {}
    for doc_id in range(400):
        original = text = random_text(rng, 120)
        edits = []
        for _ in range(doc_id % 9):
            start = rng.randint(0, len(text))
            end = start + rng.choice([0, 1, 5, 60])
            replacement = random_text(rng, rng.choice([0, 2, 40]))
            edits.append((start, end, replacement))
            text = text[:start] + replacement + text[end:]
        rows.append((doc_id, original, edits))
        expected[doc_id] = text
    docs = spark.createDataFrame(
        rows, f"doc_id BIGINT, text STRING, edits {EDITS_TYPE}"
    )
    counted_df = count_tokens(docs, vocabulary, leaf_chars)
    edited_rows = apply_edits(counted_df, vocabulary, leaf_chars).collect()
    assert {row.doc_id: row.text for row in edited_rows} == expected
    for row in counted_df.collect() + edited_rows:
        assert_valid_token_tree(row, vocabulary)


def test_edits_table_updates_stored_tree_incrementally(spark, vocabulary, tmp_path):
    long_text = random_sentence(0, 20_000)
    count_tokens(
        documents(spark, [long_text, "untouched", None, "abc"]), vocabulary
    ).write.parquet(f"{tmp_path}/t")
    edits = [
        (0, 10, 20, "first"),
        (0, 10, 20, "first"),
        (0, 90_000, 90_005, None),
        (2, 5, 9, "new"),
    ]
    edits += [(3, -4, 1, "X"), (3, None, 2, "ignored"), (9, 0, 1, "no such document")]
    edits_df = table(
        spark, "doc_id BIGINT, start INT, end INT, replacement STRING", edits
    )
    rows = collect_by_id(
        apply_edits(
            attach_edits(spark.read.parquet(f"{tmp_path}/t"), edits_df), vocabulary
        )
    )
    expected = [
        f"{long_text[:10]}first{long_text[20:90_000]}{long_text[90_005:]}",
        "untouched",
        "new",
        "Xbc",
    ]
    assert [rows[doc_id].text for doc_id in range(4)] == expected
    assert rows[0].n_encoded_chars < 1_200 and rows[1].n_encoded_chars == 0
    for row in rows.values():
        assert_valid_token_tree(row, vocabulary)


def test_long_whitespace_run_encodes_consistently_with_short_run(vocabulary):
    first, double_newline, *rest = vocabulary.encode("a\n\n\nb")
    assert vocabulary.encode("a" + "\n" * 1_500_001 + "b") == [
        first,
        *[double_newline] * 750_000,
        *rest,
    ]
    assert vocabulary.encode("\n" * 1_500_000) == [double_newline] * 750_000
