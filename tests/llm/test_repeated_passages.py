"""Tests for suffix arrays and repeated passage removal against brute-force references."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    documents,
    edited,
    random_words,
    random_sentence,
    read_texts_by_id,
)
from tickertrail.llm.queries import repeated_passage_removal
from tickertrail.llm.repeated_passages import ShardingConfig, remove_repeated_passages
from tickertrail.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def check_suffix_array(text: bytes) -> None:
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"ab", b"aab", b"\xff"]), max_size=80)
)
def test_suffix_array_on_short_texts(fragments):
    check_suffix_array(b"".join(fragments))


def test_suffix_array_with_deep_recursion():
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 1_500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for text in (
        fibonacci[-1],
        b"z" * 900,
        (random_sentence(1, 500) + random_sentence(1, 90)).encode(),
    ):
        check_suffix_array(text)


def test_suffix_array_with_ranks_exceeding_16_bits():
    text = random.Random(0).randbytes(300_000)
    text += text[:40]
    prefixes = [
        text[start : start + 60]
        for start in build_suffix_array(np.frombuffer(text, np.uint8))
    ]
    assert prefixes == sorted(text[start : start + 60] for start in range(len(text)))


def brute_force_remove_passages(texts: dict, window: int) -> dict:
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removal_mask = [False] * len(data)
        for start in (start for start, ngram in enumerate(windows) if ngram in seen):
            removal_mask[start : start + window] = [True] * window
        seen.update(windows)
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results[doc_id] = ([(run[0], run[-1] + 1) for run in runs], kept_bytes)
    return results


def outcome(spark, texts: dict, *options) -> dict:
    rows = collect_by_id(remove_repeated_passages(documents(spark, texts), *options))
    return {doc_id: (row.removed_spans, row.kept_bytes) for doc_id, row in rows.items()}


def test_removes_byte_windows_seen_in_earlier_documents(spark):
    texts = {
        -5: "abcdé",
        2: "fgh",
        3: "éfgh abcd bcdè",
        4: "wxyzwxyz",
        7: "h abc",
        9: None,
    }
    assert outcome(spark, texts, 4) == {
        -5: ([], "abcdé".encode()),
        2: ([], b"fgh"),
        3: ([(6, 10), (11, 15)], b"\xc3\xa9fgh  \xa8"),
        4: ([], b"wxyzwxyz"),
        7: ([(0, 5)], b""),
        9: ([], b""),
    }


@pytest.mark.parametrize(
    "window, sharding",
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(segment=200, home=64, group=600, shard=1_500, piece=1)),
        (11, ShardingConfig(segment=90, home=16, group=300, shard=4_000, piece=40)),
    ],
)
def test_removal_matches_brute_force_on_duplicates_and_shared_passages(
    spark, window, sharding
):
    article = random_words("article", 120)
    passage = random_sentence("passage", 15)
    texts = [" ".join(edited(article, i % 5, i // 2)) for i in range(40)]
    texts += [
        f"{random_sentence(i // 3, 9)} {passage} {random_sentence(i % 7, 9)}"
        for i in range(40)
    ]
    texts += ["a" * 700, "b" + "a" * 49, "a" * 50, "ab" * 300, "ba" * 40, "", None]
    random.Random(1).shuffle(texts)
    texts = dict(enumerate(texts, -20))
    assert outcome(spark, texts, window, sharding) == brute_force_remove_passages(
        texts, window
    )


def test_query_matches_brute_force(spark, small_data):
    texts = read_texts_by_id(small_data)
    rows = collect_by_id(repeated_passage_removal(spark, small_data))
    for doc_id, (spans, kept_bytes) in brute_force_remove_passages(texts, 50).items():
        n_bytes = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert rows[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            digest,
        )
