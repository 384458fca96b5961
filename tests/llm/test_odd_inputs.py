"""Edge cases for every operator: nulls, duplicates, long text, column collisions, empty input."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import random_sentence
from tests.support import to_sorted_rows, table
from tickertrail.llm import (
    decontamination,
    jaccard_join,
    licenses,
    line_templates,
    mixing,
    personal_data,
    quality,
    repeated_passages,
    token_counts,
)
from tickertrail.llm.vocabulary import Vocabulary

# Synthetic text that contains a match for every operator.
BENCHMARK_ITEM = random_sentence("item", 20)
TEXT = f"{random_sentence(0, 60)}\n{BENCHMARK_ITEM}\nWrite to a@example.org. Released under the MIT License."
LONG_TEXT = f"{random_sentence(1, 120_000)}\n{TEXT}"
ROWS = [
    (1, TEXT, "a"),
    (2, TEXT, None),
    (2, TEXT, None),
    (3, LONG_TEXT, "a"),
    (4, None, "b"),
    (5, "", "b"),
    (None, TEXT, "b"),
]
CONFLICTING_COLUMNS = """
    row text_key label size rate copy copies weight stratum spans matches failures n_words n_lines
    dropped n_bytes cut whole score labels tree n_tokens measured block home lot start _salt a.b
""".split()


def benchmark(docs):
    return table(
        docs.sparkSession, "item_id BIGINT, text STRING", [(0, BENCHMARK_ITEM)]
    )


def equal_weights():
    return mixing.round_robin_weights([1])


def apply_sample_edits(docs):
    edits = [
        (2, 0, 10**9, "new"),
        (2, 0, 10**9, "new"),
        (4, 0, 0, "new"),
        (None, 0, 0, "new"),
    ]
    edits_df = table(
        docs.sparkSession, "doc_id INT, start INT, end INT, replacement STRING", edits
    )
    counted_df = token_counts.count_tokens(docs, Vocabulary())
    return token_counts.apply_edits(
        token_counts.attach_edits(counted_df, edits_df), Vocabulary()
    )


# Each case is (operator, SQL expression on its output, expected values for `ROWS`).
CASES = {
    "quality": (quality.compute_quality_metrics, "failures", [0, 0, 0, 0, 1, 1, 0]),
    "lines": (
        lambda docs: line_templates.remove_template_lines(docs, min_documents=3),
        "size(dropped_lines)",
        [0, 3, 3, 3, 0, 0, 0],
    ),
    "benchmark": (
        lambda docs: decontamination.find_benchmark_passages(docs, benchmark(docs)),
        "size(matches)",
        [1, 1, 1, 1, 0, 0, 1],
    ),
    "passages": (
        repeated_passages.remove_repeated_passages,
        f"(n_bytes - length(kept_bytes)) / {len(TEXT.encode())}",
        [0, 1, 1, 1, 0, 0, 0],
    ),
    "licenses": (licenses.scan_licenses, "size(labels)", [1, 1, 1, 1, 0, 0, 1]),
    "personal": (
        personal_data.find_personal_data,
        "size(spans)",
        [1, 1, 1, 1, 0, 0, 1],
    ),
    "redaction": (
        personal_data.redact_personal_data,
        "contains(text, '[EMAIL]')",
        [True, True, True, True, None, False, True],
    ),
    "tokens": (
        lambda docs: token_counts.count_tokens(docs, Vocabulary()),
        "sign(n_tokens)",
        [1, 1, 1, 1, 0, 0, 1],
    ),
    "edits": (
        apply_sample_edits,
        "n_tokens = 1",
        [False, True, True, False, True, False, False],
    ),
    "components": (
        jaccard_join.near_duplicate_components,
        "component_id",
        [1, 1, 1, 3, 4, 5],
    ),
    # The long text alone slightly exceeds its source's target, so the short one is not sampled.
    "mix": (
        lambda docs: mixing.plan_mix(docs, equal_weights()),
        "copies",
        [0, 3, 3, 1, 1, 1, 3],
    ),
}
# Operators that filter or sample rows, with the expected output IDs.
FILTERS = {
    "quality": (quality.keep_good_documents, [1, 2, 2, 3, None]),
    "benchmark": (
        lambda docs: decontamination.drop_contaminated(docs, benchmark(docs)),
        [4, 5],
    ),
    "duplicates": (jaccard_join.drop_near_duplicates, [1, 3, 4, 5, None]),
    "mix": (
        lambda docs: mixing.mix_documents(docs, equal_weights()),
        [*[2] * 6, 3, 4, 5, *[None] * 3],
    ),
}
# Operators that summarize a corpus, with the expected output rows.
SUMMARIES = {
    "pairs": (lambda docs: jaccard_join.similar_pairs(docs)[0], []),
    "membership": (
        lambda docs: jaccard_join.similar_pairs(docs)[1],
        [(1, 1), (2, 1), (2, 1), (3, 3), (4, 4), (5, 4)],
    ),
    "templates": (
        lambda docs: line_templates.find_recurring_templates(
            docs, min_documents=3
        ).drop("template"),
        [(3, 1)] * 3,
    ),
    "ablation": (
        lambda docs: quality.rule_ablation(
            quality.compute_quality_metrics(docs)
        ).filter("n_failed > 0"),
        [("too_short", 2, 2, 0)],
    ),
    "yields": (
        lambda docs: quality.policy_yields(quality.compute_quality_metrics(docs)).drop(
            "words_kept"
        ),
        [(version, 5, 0) for version in quality.POLICIES],
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = table(spark, "doc_id INT, text STRING, source STRING", ROWS)
    return docs.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def collect_ordered_by_id(df, expression: str) -> list:
    rows = df.selectExpr("doc_id", expression).collect()
    return [
        value for _, value in sorted(rows, key=lambda row: (row[0] is None, row[0]))
    ]


@pytest.mark.parametrize("name", CASES)
def test_operators_handle_edge_case_rows(odd_docs, name):
    operator, expression, expected = CASES[name]
    result = operator(odd_docs)
    assert len(set(result.columns)) == len(result.columns)
    assert collect_ordered_by_id(result, expression) == expected


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_input_columns(odd_docs, name):
    operator, expected = FILTERS[name]
    result = operator(odd_docs)
    assert result.columns == odd_docs.columns
    actual = collect_ordered_by_id(result, "struct(doc_id, row, text_key, size, `a.b`)")
    assert actual == [(doc_id, *["mine"] * 4) for doc_id in expected]


@pytest.mark.parametrize("name", SUMMARIES)
def test_summaries_handle_edge_case_rows(odd_docs, name):
    operator, expected = SUMMARIES[name]
    assert to_sorted_rows(operator(odd_docs)) == to_sorted_rows(expected)


@pytest.mark.parametrize(
    "operator",
    [case[0] for cases in (CASES, FILTERS, SUMMARIES) for case in cases.values()],
)
def test_empty_input_produces_empty_output(spark, odd_docs, tmp_path, operator):
    odd_docs.limit(0).write.parquet(f"{tmp_path}/empty")
    assert operator(spark.read.parquet(f"{tmp_path}/empty")).collect() == []
