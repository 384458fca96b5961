"""Test the count-vector tree and the Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    edited,
    random_words,
    random_sentence,
    read_texts_by_id,
)
from tickertrail.llm import jaccard_join
from tickertrail.llm.count_tree import CountTree, count_vector, meets_jaccard_threshold
from tickertrail.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from tickertrail.llm.queries import near_duplicate_groups


def shingles(text: str | None, n_words: int = 5) -> set:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + n_words]
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_pairs(
    texts: dict, similarity: SimilarityConfig
) -> set[tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    return {
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    }


def brute_force_components(
    texts: dict, similarity: SimilarityConfig = SimilarityConfig()
) -> dict:
    labels = {doc_id: doc_id for doc_id in texts}
    for edge in brute_force_pairs(texts, similarity):
        low, high = sorted(labels[node] for node in edge)
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    sizes = {
        doc_id: len(shingles(text, similarity.shingle_words))
        for doc_id, text in texts.items()
    }
    return {doc_id: (doc_id, sizes[doc_id], labels[doc_id]) for doc_id in texts}


def make_near_duplicate_texts() -> dict:
    """Generate near-duplicate texts keyed by document ID.

    Includes variants on both sides of the similarity threshold, exact duplicates, a chain of
    overlapping texts, and texts that share a template.
    """
    base_words = random_words("base", 110)
    chain_words = random_words("road", 300)
    template = random_sentence("template", 70)
    texts = [" ".join(edited(base_words, 1 + i % 4, i)) for i in range(70)]
    texts += [random_sentence("copied", 40)] * 20
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 200, 10)]
    texts += [f"{template} {random_sentence(i, 6 + i)}" for i in range(20)]
    texts += ["One two", "ONE\ttwo ", "one two three", "É", "é", "", " ", None, None]
    random.Random(2).shuffle(texts)
    return dict(enumerate(texts, -30))


def test_tree_candidates_match_linear_scan():
    rng = np.random.default_rng(0)
    hash_pools = rng.integers(1 << 63, size=(4, 60), dtype=np.uint64)
    hash_sets = [
        rng.choice(hash_pools[i % 4], rng.integers(35, 60), replace=False)
        for i in range(150)
    ]
    points = np.stack([count_vector(hashes, 32) for hashes in hash_sets])
    sizes = np.array([*map(len, hash_sets)])
    tree = CountTree(points, sizes)
    for point, size in zip(points, sizes):
        expected = np.flatnonzero(
            meets_jaccard_threshold(
                np.minimum(points, point).sum(axis=1), size, sizes, 75
            )
        )
        assert sorted(tree.candidates(point, size, 75)) == expected.tolist()
        assert len(expected) < len(hash_sets) / 3


def test_threshold_is_inclusive(spark):
    words = random_words(0, 44)
    rows = collect_by_id(
        near_duplicate_components(
            documents(spark, [" ".join(words[:n]) for n in (44, 34, 26)])
        )
    )
    assert list(map(rows.get, range(3))) == [(0, 40, 0), (1, 30, 0), (2, 22, 2)]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_rows=4, grid_rows=4),
        SimilarityConfig(2, 90, 8, 3, 3),
    ],
)
def test_components_match_brute_force(spark, similarity):
    texts = make_near_duplicate_texts()
    result_df = near_duplicate_components(documents(spark, texts), similarity)
    assert collect_by_id(result_df) == brute_force_components(texts, similarity)


def make_templated_texts(n_docs: int, n_clauses=(16,)) -> dict:
    """Generate synthetic texts from clauses with four variants each, so that no shingle is rare."""
    rng = random.Random(0)
    clauses = [
        [random_sentence(f"{n} {variant}", 13) for variant in range(4)]
        for n in range(max(n_clauses))
    ]
    doc_clauses = (
        map(rng.choice, clauses[: rng.choice(n_clauses)]) for _ in range(n_docs)
    )
    return dict(enumerate(map(" ".join, doc_clauses)))


@pytest.fixture
def grid_rows(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame that ``_grid_cells`` returns during the test."""
    row_counts = []
    original_grid_cells = jaccard_join._grid_cells

    def grid_cells_spy(*args):
        cells_df = original_grid_cells(*args)
        row_counts.append(cells_df.count())
        return cells_df

    monkeypatch.setattr(jaccard_join, "_grid_cells", grid_cells_spy)
    return row_counts


def test_templated_texts_of_varying_length_match_brute_force(spark, grid_rows):
    texts = make_templated_texts(400, n_clauses=(4, 5, 6, 12))
    docs = documents(spark, texts)
    similarity = SimilarityConfig(tile_rows=8, grid_rows=32)
    assert collect_by_id(
        near_duplicate_components(docs, similarity)
    ) == brute_force_components(texts)
    assert grid_rows


def test_grid_size_scales_near_linearly_for_templated_texts(spark, grid_rows):
    for n_docs in (2_000, 4_000):
        near_duplicate_components(documents(spark, make_templated_texts(n_docs)))
    assert grid_rows[1] <= 2.5 * grid_rows[0]


def test_returns_all_similar_pairs_of_distinct_texts(spark):
    texts = make_near_duplicate_texts()
    first_id_by_text = {text or "": doc_id for doc_id, text in reversed(texts.items())}
    pairs_df, membership_df = similar_pairs(
        documents(spark, texts), SimilarityConfig(grid_rows=8)
    )
    expected = brute_force_pairs(
        {doc_id: text for text, doc_id in first_id_by_text.items()}, SimilarityConfig()
    )
    assert sorted(row[:2] for row in pairs_df.collect()) == sorted(expected)
    assert dict(membership_df.collect()) == {
        doc_id: first_id_by_text[text or ""] for doc_id, text in texts.items()
    }


def test_keeps_one_document_per_group(spark):
    text = random_sentence(0, 90)
    docs = documents(
        spark, {7: text, 3: f"{text} more", 5: random_sentence(1, 90), 8: "", 9: ""}
    )
    assert sorted(collect_by_id(drop_near_duplicates(docs))) == [3, 5, 8, 9]


def test_query_matches_brute_force(spark, small_data):
    assert collect_by_id(
        near_duplicate_groups(spark, small_data)
    ) == brute_force_components(read_texts_by_id(small_data))
