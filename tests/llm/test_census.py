"""Test that document frequencies are exact, including when packets are relayed to limit fan-out."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import documents, random_words
from tickertrail.llm import arrays, census, packets
from tickertrail.llm.words import split_words


@pytest.fixture
def fingerprints():
    """Return a function that computes the hash and document index of each word in a batch.

    The function is nested so that it is pickled by value and can be shipped to executors.
    """

    def hash_words(batch):
        words = split_words(batch["text"].combine_chunks())
        return words.hashes(), arrays.offsets_to_parent_indices(words.offsets)

    return hash_words


@pytest.mark.parametrize("max_fan_out", [2_048, 7, 3])
def test_recurring_words_have_exact_counts_and_one_owner(
    spark, monkeypatch, fingerprints, max_fan_out
):
    monkeypatch.setattr(census, "LOT_BYTES", 1_000)
    monkeypatch.setattr(packets, "MAX_FAN_OUT", max_fan_out)
    rng = random.Random(0)
    word_pool = random_words(0, 900)
    texts = [["common", *rng.choices(word_pool, k=i % 30)] for i in range(150)]

    def lookup_recurring_words(batch, frequencies):
        words = split_words(batch["text"].combine_chunks())
        indices, counts, owners = frequencies.recurring(words.hashes())
        return pa.table(
            [words.vocabulary.take(words.codes[indices]), counts, owners], list("wnh")
        )

    output_schema = "w STRING, n FLOAT, h BIGINT"
    docs = documents(spark, list(map(" ".join, texts)))
    rows = census.map_with_census(
        docs, fingerprints, lookup_recurring_words, output_schema
    ).collect()
    doc_freq = Counter(word for words in texts for word in set(words))
    expected = [
        (word, doc_freq[word])
        for words in texts
        for word in words
        if doc_freq[word] > 1
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert len(set(rows)) == len(set(expected))


def test_texts_are_shuffled_once(spark, small_data, fingerprints, capsys):
    docs = spark.read.parquet(f"{small_data}/documents.parquet").select(
        "doc_id", "text"
    )
    ids_df = census.map_with_census(
        docs, fingerprints, lambda batch, _: batch.select([0]), "doc_id BIGINT"
    )
    assert len(ids_df.collect()) == docs.count()
    ids_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (plan.count("- Exchange"), plan.count("- ReusedExchange")) == (3, 1)
