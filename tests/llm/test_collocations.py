"""Test phrase counts and collocations against a brute-force n-gram count in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import assert_matches_sql, random_sentence
from tests.support import to_sorted_rows, table
from tickertrail.llm import packets, phrase_counts, queries
from tickertrail.llm.collocations import (
    MiningConfig,
    mine_collocations,
    score_collocations,
    top_collocations,
)
from tickertrail.llm.phrase_counts import frequent_phrases

DOCUMENTS_SCHEMA = "doc_id BIGINT, lang STRING, text STRING"
COUNTS_SCHEMA = "lang STRING, phrase STRING, count BIGINT"


def make_edge_case_rows() -> list[tuple]:
    """Generate synthetic rows from a small vocabulary and every kind of separator.

    Includes nulls, duplicate rows and a very long text.
    """
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "ｚ",
        "x\xa0y",
        "\x00",
        "New York City hall",
        "a " * 6,
    ]
    separators = [" "] * 20 + ["  ", "\t", " .", "", *".,;:!?\n\x0b\x0c\r\x1c\x85"]

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )

    langs = ["en", "en", None, "und", "", "a\nb"]
    rows = [
        (doc_id, rng.choice(langs), random_text(rng.randrange(60)))
        for doc_id in range(200)
    ]
    rows += [(7, "en", "said over and over")] * 30 + [
        (None, "en", random_text(9)) for _ in range(9)
    ]
    return rows + [
        (300, "en", None),
        (301, "fr", ""),
        (302, "de", random_sentence(0, 60_000)),
    ]


def brute_force_phrase_counts(rows, config: MiningConfig) -> dict:
    counts = Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[lang, ""] += len(words)
            for size in range(1, config.max_words + 1):
                starts = range(len(words) - size + 1)
                counts.update(
                    (lang, " ".join(words[start : start + size])) for start in starts
                )
    return {key: n for key, n in counts.items() if n >= config.min_count or not key[1]}


def brute_force_collocations(rows, config: MiningConfig) -> list[tuple]:
    counts = brute_force_phrase_counts(rows, config)
    collocations = []
    candidates = [(*key, count) for key, count in counts.items() if " " in key[1]]
    for lang, phrase, count in candidates:
        if not any(
            other_lang == lang
            and other_phrase != phrase
            and f" {phrase} " in f" {other_phrase} "
            for other_lang, other_phrase, other_count in candidates
            if 100 * other_count >= config.fragment_percent * count
        ):
            words, total_words, splits = phrase.split(" "), counts[lang, ""], []
            for cut in range(1, len(words)):
                head_count, tail_count = (
                    counts[lang, " ".join(part)] for part in (words[:cut], words[cut:])
                )
                splits.append(
                    (
                        1000 * count * total_words // (head_count * tail_count),
                        cut,
                        head_count,
                        tail_count,
                    )
                )
            score, cut, head_count, tail_count = min(splits)
            collocations.append(
                (lang, phrase, count, head_count, tail_count, total_words, score, cut)
            )
    return collocations


@pytest.fixture(scope="module")
def docs(spark):
    conflicting_cols = [
        lit("mine").alias(name) for name in ("id", "lot", "count", "salt", "phrase")
    ]
    return table(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()).select(
        "*", *conflicting_cols
    )


@pytest.mark.parametrize(
    "mining", [MiningConfig(min_count=8), MiningConfig(3, 3, fragment_percent=60)]
)
def test_collocations_match_brute_force(docs, mining):
    expected = brute_force_collocations(make_edge_case_rows(), mining)
    assert len(expected) > 100
    assert to_sorted_rows(mine_collocations(docs, mining)) == to_sorted_rows(expected)


def test_counts_are_exact_despite_hash_collisions(docs, monkeypatch):
    original_fingerprints = phrase_counts._NgramBatch._fingerprints
    monkeypatch.setattr(
        phrase_counts._NgramBatch,
        "_fingerprints",
        lambda *args: original_fingerprints(*args) << np.uint64(61),
    )
    expected = [
        (*key, n)
        for key, n in brute_force_phrase_counts(
            make_edge_case_rows(), MiningConfig(8)
        ).items()
    ]
    assert to_sorted_rows(frequent_phrases(docs, 8, 5)) == to_sorted_rows(expected)


def test_counts_are_exact_when_packets_are_relayed(docs, monkeypatch):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 3)
    expected = [
        (*key, n)
        for key, n in brute_force_phrase_counts(
            make_edge_case_rows(), MiningConfig(8)
        ).items()
    ]
    assert to_sorted_rows(frequent_phrases(docs, 8, 5)) == to_sorted_rows(expected)


def test_fan_out_limit_prevents_hot_key_from_overloading_a_bucket(spark, monkeypatch):
    n_docs = 600
    n_batches = 60
    original_unpack = packets.CompressedPacketRouter.unpack

    def unpack_with_limit(router, packet_group):
        entries = original_unpack(router, packet_group)
        if len(entries) > n_batches // 4:
            raise MemoryError(f"{len(entries)} entries in one group")
        return entries

    monkeypatch.setattr(packets.CompressedPacketRouter, "unpack", unpack_with_limit)
    monkeypatch.setattr(phrase_counts, "LOT_BYTES", 70 * n_docs // n_batches)
    docs = spark.range(n_docs).selectExpr(
        "id AS doc_id", "'common' AS text", "'en' AS lang"
    )
    with pytest.raises(Exception, match="entries in one group"):
        frequent_phrases(docs, 2, 2)
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 4)
    assert to_sorted_rows(frequent_phrases(docs, 2, 2)) == [
        ("en", "", n_docs),
        ("en", "common", n_docs),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " . "], ["only once"]])
def test_returns_no_collocations_for_too_few_words(spark, texts):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "en", text) for text in texts])
    assert top_collocations(mine_collocations(docs), 10).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    total_words, count = 2 * 10**13 + 3, 10**11 + 7
    rows = [
        ("en", "", total_words),
        ("en", "x", 1000 * count),
        ("en", "y", total_words // 2 + 1),
        ("en", "x y", count),
    ]
    rows += [("de", phrase, 10**17) for phrase in ("", "x", "y")] + [
        ("de", "x y", 10**17 - 1)
    ]
    scored_df = score_collocations(table(spark, COUNTS_SCHEMA, rows))
    assert to_sorted_rows(scored_df.select("lang", "score")) == [("de", 999), ("en", 1)]


def test_breaks_ties_by_first_cut_then_count_and_byte_order(spark):
    counts = dict.fromkeys(
        ["ｚ", "😀", "ｚ ｚ", "😀 😀", "a", "b", "c", "a b", "b c", "a b c"], 10
    )
    counts |= {"": 100, "x": 20, "x x": 40}
    scored_df = score_collocations(
        table(spark, COUNTS_SCHEMA, [("en", *pair) for pair in counts.items()])
    )
    assert to_sorted_rows(
        top_collocations(scored_df, 3).select("rank", "phrase", "score", "cut")
    ) == [
        (1, "x x", 10_000, 1),
        (2, "a b c", 10_000, 1),
        (3, "ｚ ｚ", 10_000, 1),
    ]


def test_query_matches_reference_sql(spark, medium_data):
    result_df = queries.phrase_collocations(spark, medium_data)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, queries.PHRASE_COLLOCATIONS_SQL, medium_data)
