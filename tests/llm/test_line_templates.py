"""Tests for template-based line removal, using synthetic boilerplate and a brute-force reference."""

import random
import re
from collections import defaultdict
from itertools import combinations

from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    random_sentence,
    read_texts_by_id,
)
from tickertrail.llm.line_templates import (
    find_recurring_templates,
    remove_template_lines,
)
from tickertrail.llm.queries import template_line_removal


def make_page_lines(page_number: int) -> list[str]:
    """Build a synthetic page of unique prose and boilerplate with a varying number and name."""
    return [
        f"Page {page_number} of 900",
        random_sentence(page_number, 30),
        "",
        f"{page_number} {page_number + 1} {page_number + 2}",
        f"This story was written by {random_words(page_number, 1)[0]} for readers",
        "Share   this",
    ]


def test_removes_boilerplate_and_keeps_other_lines(spark):
    docs = documents(spark, ["\n".join(make_page_lines(doc_id)) for doc_id in range(5)])
    rows = collect_by_id(remove_template_lines(docs))
    assert rows[0].text == "\n".join(make_page_lines(0))
    for doc_id in range(1, 5):
        assert rows[doc_id][1:] == (
            "\n".join(make_page_lines(doc_id)[1:4]),
            6,
            [0, 4, 5],
        )
    assert collect_by_id(remove_template_lines(docs, keep_first=False))[
        0
    ].dropped_lines == [0, 4, 5]
    assert sorted(find_recurring_templates(docs).collect()) == [
        ("Page <*> of <*>", 5, 0),
        ("Share this", 5, 0),
        ("This story was written by <*> for readers", 5, 0),
    ]


def test_threshold_counts_documents_not_lines(spark):
    docs = documents(spark, ["Share this\n" * 10] * 4)
    assert [row.dropped_lines for row in remove_template_lines(docs).collect()] == [
        []
    ] * 4


def candidate_templates(line: str) -> set[tuple]:
    tokens = line.split()
    masked = ["*" if re.search("[0-9]", token) else token for token in tokens]
    tokens = masked if 2 * masked.count("*") <= len(tokens) else tokens
    templates = {((), *tokens)}
    for fields in [*combinations(range(6), 1), *combinations(range(6), 2)]:
        rest = tokens[2:]
        wildcarded = tokens[:2] + [
            "*" if 6 * n // len(rest) in fields else t for n, t in enumerate(rest)
        ]
        if len(tokens) - wildcarded.count("*") >= max(6, len(tokens) / 2):
            templates.add((fields, *wildcarded))
    return templates if tokens else set()


def brute_force_remove_templates(texts: dict[int, str]) -> dict[int, str]:
    doc_ids = defaultdict(set)
    for doc_id, text in texts.items():
        for template in set().union(*map(candidate_templates, text.split("\n"))):
            doc_ids[template].add(doc_id)

    def should_drop(doc_id: int, line: str) -> bool:
        return any(
            len(doc_ids[t]) >= 5 and min(doc_ids[t]) < doc_id
            for t in candidate_templates(line)
        )

    return {
        doc_id: "\n".join(
            line for line in text.split("\n") if not should_drop(doc_id, line)
        )
        for doc_id, text in texts.items()
    }


def test_removal_matches_brute_force_on_random_lines(spark):
    rng = random.Random(3)
    base_lines = [random_words(length, length) for length in [*range(1, 20), 45]]

    def random_line() -> str:
        noise = [
            rng.choice(["x", "y", str(rng.random()), *random_words(rng.random(), 2)])
            for _ in range(45)
        ]
        return " ".join(
            n if rng.random() < 0.2 else w
            for w, n in zip(rng.choice(base_lines), noise)
        )

    texts = {
        n: "\n".join(random_line() for _ in range(rng.randint(1, 6))) for n in range(70)
    }
    rows = collect_by_id(remove_template_lines(documents(spark, texts)))
    assert {
        doc_id: row.text for doc_id, row in rows.items()
    } == brute_force_remove_templates(texts)
    assert sum(len(row.dropped_lines) for row in rows.values()) > 20


def test_query_matches_brute_force(spark, small_data):
    rows = collect_by_id(template_line_removal(spark, small_data))
    assert {n: row.text for n, row in rows.items()} == brute_force_remove_templates(
        read_texts_by_id(small_data)
    )
