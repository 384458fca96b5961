"""Tests for license signatures, keyword prefiltering and suppression of overlapping detections."""

import re
from itertools import permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    documents,
    read_texts_by_id,
)
from tickertrail.llm import queries
from tickertrail.llm.license_signatures import SIGNATURES, Signature
from tickertrail.llm.licenses import scan_licenses

# Synthetic license statements as they might appear on a web page, with their expected labels.
LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2"],
    "under the GNU Lesser General Public License as published by the Free Software Foundation; "
    "either version 2.1": ["lgpl-2"],
    "Photo: CC BY-NC-SA 4.0. Code: Apache License, Version 2.0": [
        "apache-2",
        "cc-by-nc-sa",
    ],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Redistribution and use in source and binary forms"
    + " blah" * 60
    + " Neither the name": ["bsd-3-clause"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Ich komme mit, under the MITRE license, to admit license fees": [],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2", "mit"],
    "SPDX-License-Identifier: (GPL-2.0-or-later WITH Linux-syscall-note) OR MIT-0": [
        "gpl-2",
        "mit-0",
    ],
    "SPDX-License-Identifier: LicenseRef-Ours AND (ISC OR Zlib) AND ISC": [
        "isc",
        "zlib",
    ],
    "SPDX-License-Identifier: Zlib\nAsk Harvard or MIT.": ["zlib"],
    "This is NOT licensed under the GNU General Public License version 3.": [],
    "It isn't released under the MIT License but under the Apache License 2.0.": [
        "apache-2"
    ],
    "No longer distributed under the terms of the GNU GPL, and not in the public domain.": [],
    "These photos aren’t covered by the CC BY-NC-SA 4.0 terms.": [],
    "Licensed under the Apache License, Version 2.0; you may not use this file but": [
        "apache-2"
    ],
}


def test_labels_license_statements(spark):
    rows = collect_by_id(scan_licenses(documents(spark, list(LICENSE_STATEMENTS))))
    assert [rows[doc_id].labels for doc_id in range(len(rows))] == list(
        LICENSE_STATEMENTS.values()
    )
    assert [rows[doc_id].score for doc_id in (0, 1, 7)] == [0.9, 1.0, 0.0]


@settings(max_examples=400, deadline=None)
@given(st.sampled_from(SIGNATURES), st.data())
def test_keyword_prefilter_has_no_false_negatives(signature, data):
    pattern = re.sub(r"\\S\+", "word", signature.pattern)
    assert signature.keyword in data.draw(st.from_regex(pattern, fullmatch=True)).split(
        " "
    )


def test_suppression_applies_containment_before_priority(spark):
    patterns = ["b", "c d", "a b c", "a b c", "e", "d e f"]
    signatures = [
        Signature(f"rule {n}", pattern[0], pattern, 0.5)
        for n, pattern in enumerate(patterns)
    ]
    rows = collect_by_id(
        scan_licenses(documents(spark, ["A b, c", "a b c d e f", "b b"]), signatures)
    )
    unsuppressed = [
        [d[:3] for d in rows[n].detections if not d.suppressed] for n in range(3)
    ]
    assert unsuppressed == [[(0, 3, 2)], [(2, 4, 1)], [(0, 1, 0), (1, 2, 0)]]
    assert len(rows[1].detections) == 6


def brute_force_labels(text: str) -> list[str]:
    """Label the text by running every rule without the prefilter and comparing hits pairwise."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    normalized = " ".join(words)
    hits = []
    unsuppressed = []
    for rule_index, rule in enumerate(SIGNATURES):
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized):
            hits.append(
                (rule_index, set(range(*match.span("own" if match.groupdict() else 0))))
            )
    for rule_index, span in hits:
        is_contained = any(
            span < other or span == other and n < rule_index for n, other in hits
        )
        if not is_contained and not any(span & other for _, other in unsuppressed):
            unsuppressed.append((SIGNATURES[rule_index], span))
    return sorted({rule.label for rule, _ in unsuppressed if rule.score})


def test_labels_match_brute_force(spark, small_data):
    texts = [
        *read_texts_by_id(small_data).values(),
        *map(" ".join, permutations(LICENSE_STATEMENTS, 2)),
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [rows[n].labels for n in range(len(texts))] == list(
        map(brute_force_labels, texts)
    )


def test_query_matches_reference_sql(spark, small_data, tmp_path):
    texts = [
        *LICENSE_STATEMENTS,
        "cc by nc_CC-BY-NC cc by ncé É" * 50,
        "cc by nc",
        None,
        "",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (small_data, str(tmp_path)):
        assert_matches_sql(
            queries.license_labels(spark, data_dir),
            queries.LICENSE_LABELS_SQL,
            data_dir,
        )
    rows = collect_by_id(queries.license_labels(spark, str(tmp_path)))
    assert rows[3].labels == "apache-2,cc-by-nc,cc-by-nc-sa"
