"""Test benchmark decontamination for exact alignment, recall and absence of false positives."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tests.llm.support import (
    collect_by_id,
    documents,
    edited,
    random_words,
    random_sentence,
    read_texts_by_id,
)
from tests.support import table
from tickertrail.llm import cgk, item_windows
from tickertrail.llm.decontamination import (
    MatchConfig,
    benchmark_matches,
    drop_contaminated,
    find_benchmark_passages,
)
from tickertrail.llm.queries import benchmark_contamination
from tickertrail.llm.sieve import build_bloom_filter, passes


def benchmark(spark, items):
    return table(spark, "item_id BIGINT, text STRING", list(items))


def min_edit_distance(pattern: list, text: list, anywhere: bool = True) -> int:
    row = [0 if anywhere else length for length in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=99),
)
def test_alignment_matches_dynamic_programming(pattern, text):
    distance, start, end = cgk.find_best_match(pattern, text)
    assert distance == min_edit_distance(pattern, text)
    assert distance == min_edit_distance(pattern, text[start:end], anywhere=False)


def test_higher_recall_requires_more_random_walks():
    low_recall, high_recall = (
        cgk.calibrate_hashes(30, 6, 15, recall, seed=0) for recall in (0.5, 0.99)
    )
    assert low_recall.coins.shape[1] < high_recall.coins.shape[1]


@pytest.mark.parametrize("max_bytes, let_through", [(1 << 20, 0.005), (4_096, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(
    spark, max_bytes, let_through
):
    hashes_df = spark.range(5_000).select(xxhash64("id"))
    bloom_filter = build_bloom_filter(hashes_df, max_bytes)
    absent_hashes = np.random.default_rng(0).integers(
        1 << 64, size=10_000, dtype=np.uint64
    )
    assert (
        len(passes(bloom_filter, hashes_df.toArrow()[0].to_numpy().view(np.uint64)))
        == 5_000
    )
    assert (
        bloom_filter.nbytes <= max_bytes
        and len(passes(bloom_filter, absent_hashes)) < let_through * 10_000
    )


def test_matching_tolerates_case_punctuation_and_edits(spark):
    # Synthetic data: a quiz question and three variants of it.
    item = "Which river flows through the old town of Élmsford today?"
    texts = [
        'Quiz: "WHICH river flows through the old town of élmsford - today"',
        "so which river runs through the old town of Élmsford",
        "which river runs through the new town of Élmsford",
        "yes",
        None,
    ]
    benchmark_df = benchmark(
        spark, [(4, item), (4, item), (5, "Yes"), (6, None), (None, item)]
    )
    docs = documents(spark, texts)
    rows = collect_by_id(find_benchmark_passages(docs, benchmark_df))
    actual = [rows[doc_id].matches for doc_id in range(5)]
    assert actual == [
        [(4, 10, 0, 1, 11)],
        [(4, 10, 2, 1, 10)],
        [],
        [(5, 1, 0, 0, 1)],
        [],
    ]
    assert sorted(collect_by_id(drop_contaminated(docs, benchmark_df))) == [2, 4]
    assert sorted(
        collect_by_id(drop_contaminated(docs, benchmark_df, min_item_words=3))
    ) == [2, 3, 4]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 5


def test_query_applies_same_matching_rule_to_short_items(spark, tmp_path):
    # Synthetic data: short quiz items, and texts that quote them exactly or approximately.
    items = [
        "Who wrote Hamlet?",
        "What is 17 + 25?",
        "Who first mapped the old Elmsford caves?",
    ]
    items += ["Yes"]
    texts = [
        "Quiz: WHO wrote Hamlet",
        "so what is 17 + 25? 42",
        "who first explored the old Elmsford caves",
        "yes it is so",
        "who wrote Macbeth, and what is 17 + 26?",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark, enumerate(items)).write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = collect_by_id(benchmark_contamination(spark, str(tmp_path)))
    actual = [(rows[doc_id]["items"], rows[doc_id].contaminated) for doc_id in range(5)]
    assert actual == [("0", True), ("1", True), ("2", True), ("3", False), ("", False)]


def test_matches_agree_with_brute_force(spark):
    # Synthetic data: items of 1 to 40 words. The small vocabulary also causes chance matches.
    rng = random.Random(0)
    words = [f"word{i}" for i in range(25)]
    items = [rng.choices(words, k=1 + i % 40) for i in range(60)]
    texts = []
    for i in range(90):
        sampled_items = rng.sample(items, 2)
        edited_items = [
            edited(item, rng.randint(0, len(item) // 3), i) for item in sampled_items
        ]
        texts.append(
            [*edited_items[0], *rng.choices(words, k=i % 20), *edited_items[1]]
        )
    expected = {
        (doc_id, item_id): distance
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := min_edit_distance(item, text)) <= len(item) // 5
    }

    docs = documents(spark, list(map(" ".join, texts)))
    rows = benchmark_matches(
        docs, benchmark(spark, enumerate(map(" ".join, items)))
    ).collect()
    actual = {
        (row.doc_id, match.item_id): match.distance
        for row in rows
        for match in row.matches
    }
    assert actual.items() <= expected.items()
    missed_distances = [expected[pair] for pair in expected.keys() - actual.keys()]
    n_edited = sum(map(bool, expected.values()))
    assert (
        0 not in missed_distances
        and n_edited > 60
        and len(missed_distances) <= 0.01 * n_edited
    )


def test_corpus_is_scanned_once_for_large_benchmark(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [random_sentence(f"item {i}", 40) for i in range(3_000)]
    docs = documents(spark, items[::100])
    instrumented_df = docs.mapInArrow(count_rows, docs.schema)
    config = MatchConfig(sieve_bytes=1 << 16)
    rows = collect_by_id(
        benchmark_matches(instrumented_df, benchmark(spark, enumerate(items)), config)
    )
    assert [rows[n].matches for n in range(30)] == [
        [(100 * n, 40, 0, 0, 40)] for n in range(30)
    ]
    assert rows_read.value == 30


def test_scripts_without_spaces_are_matched_by_character(spark):
    # Synthetic data: Chinese and Japanese quiz questions, with exact, edited and non-matching texts.
    items = [
        "哪一条河流今天流过榆树镇的老城区？",
        "エルムス町の旧市街を流れる川はどれですか",
    ]
    texts = [
        "请问哪一条河流今天流过榆树镇的老城区呢",
        "哪一条河流如今流过榆树镇的老城区",
        "問題、エルムス町の旧市街を流れる川はどれですか。答え",
        "榆树镇的老城区没有河流",
    ]
    matches_df = find_benchmark_passages(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    rows = collect_by_id(matches_df)
    expected = [[(0, 16, 0, 2, 18)], [(0, 16, 2, 0, 16)], [(1, 20, 0, 2, 22)], []]
    assert [rows[doc_id].matches for doc_id in range(4)] == expected


def test_matches_do_not_span_document_boundaries(spark):
    words = random_words(0, 30)
    docs = documents(spark, [" ".join(words[:15]), " ".join(words[15:])]).coalesce(1)
    assert (
        drop_contaminated(docs, benchmark(spark, [(0, " ".join(words))])).count() == 2
    )


@pytest.mark.parametrize("sieve_bytes", [10**6, 64])
def test_recall_at_max_edit_distance(spark, sieve_bytes):
    items = [
        random_words(f"item {length}", length)
        for length in [*range(8, 70, 2), 150, 400]
    ]
    contaminated = {}
    for i in range(10 * len(items)):
        item = items[i % len(items)]
        edited_item = edited(item, len(item) // 5, i)
        contaminated[i] = (
            random_words(i, i % 40) + edited_item + random_words(f"{i}", i % 7)
        )
    texts = {i: " ".join(words) for i, words in contaminated.items()}
    texts |= {-i: random_sentence(i, 300) for i in range(1, 30)}

    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    config = MatchConfig(sieve_bytes=sieve_bytes)
    rows = collect_by_id(
        find_benchmark_passages(documents(spark, texts), benchmark_df, config)
    )
    matches_by_id = {doc_id: row.matches for doc_id, row in rows.items() if row.matches}
    assert len(matches_by_id) >= 0.98 * len(contaminated)
    for doc_id, [match] in matches_by_id.items():
        assert match.item_id == doc_id % len(items)
        assert match.distance == min_edit_distance(
            items[match.item_id], contaminated[doc_id]
        )


@pytest.mark.parametrize("place", ["head", "middle", "tail", "both ends"])
def test_finds_items_with_clustered_edits(spark, place):
    # Synthetic data: items with 20% of their words deleted or replaced, alone and within other text.
    items = [
        random_words(f"item {length}", length) for length in [*range(8, 70), 150, 400]
    ]
    contaminated = []
    for item_id, item in enumerate(items):
        n_edits = len(item) // 5
        n_unchanged = len(item) - n_edits
        edit_starts = {
            "head": 0,
            "middle": n_unchanged // 2,
            "tail": n_unchanged,
            "both ends": -n_edits // 2,
        }
        edit_positions = {
            (edit_starts[place] + offset) % len(item) for offset in range(n_edits)
        }
        with_deletions = [
            word for pos, word in enumerate(item) if pos not in edit_positions
        ]
        with_substitutions = [
            f"other{pos}" if pos in edit_positions else word
            for pos, word in enumerate(item)
        ]
        for variant in (with_deletions, with_substitutions):
            contaminated += [
                (item_id, variant),
                (
                    item_id,
                    random_words(item_id, 20) + variant + random_words("after", 20),
                ),
            ]

    docs = documents(spark, [" ".join(words) for _, words in contaminated])
    rows = collect_by_id(
        find_benchmark_passages(docs, benchmark(spark, enumerate(map(" ".join, items))))
    )
    for doc_id, (item_id, _) in enumerate(contaminated):
        actual = [(match.item_id, match.distance) for match in rows[doc_id].matches]
        assert actual == [(item_id, len(items[item_id]) // 5)]


def test_items_are_indexed_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()
    original_symbols = item_windows.symbols

    def executor_only_symbols(*args, **kwargs):
        if os.getpid() == driver_pid:
            raise RuntimeError("items were read outside a task")
        return original_symbols(*args, **kwargs)

    monkeypatch.setattr(item_windows, "symbols", executor_only_symbols)
    items = [random_sentence(f"item {i}", 40) for i in range(150)]
    docs = documents(spark, items)
    benchmark_df = benchmark(spark, enumerate(items))
    rows = collect_by_id(find_benchmark_passages(docs, benchmark_df))
    assert [rows[n].matches for n in range(150)] == [
        [(n, 40, 0, 0, 40)] for n in range(150)
    ]


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    items = read_texts_by_id(medium_data, "benchmark").values()
    rows = collect_by_id(benchmark_contamination(spark, medium_data))
    for doc_id, text in read_texts_by_id(medium_data).items():
        if any(item in text for item in items):
            assert rows[doc_id].min_distance == 0
        elif not any(item[:40] in text or item[-40:] in text for item in items):
            assert not rows[doc_id].contaminated
