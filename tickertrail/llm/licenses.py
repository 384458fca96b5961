"""Detect license statements with ordered signature rules, in one pass and without a shuffle.

A keyword prefilter selects the rules to run on each text; for most texts it selects none. Rules
overlap by design: "CC BY-NC-SA" also matches "CC BY-NC". A detection is therefore suppressed if a
longer one contains it, and any remaining overlaps are resolved in favor of the earlier rule.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, col, zeroifnull

from tickertrail.llm import arrays
from tickertrail.llm.frames import pack_rows, make_text_udf, sanitized_text, unpack_rows
from tickertrail.llm.license_signatures import SIGNATURES, Signature
from tickertrail.llm.words import split_normalized_words

_DETECTIONS_TYPE = """ARRAY<STRUCT<
    start_word: BIGINT, end_word: BIGINT, rule: BIGINT, label: STRING, score: DOUBLE,
    suppressed: BOOLEAN
>>"""
_DETECTIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(["start_word", "end_word", "rule"], pa.int64())
        | {"label": pa.string(), "score": pa.float64(), "suppressed": pa.bool_()}
    )
)


class _Hit(NamedTuple):
    start: int
    end: int
    rule: int


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``labels`` and ``score`` columns to ``docs``.

    A word is a run of digits, letters and non-ASCII characters. Each detection holds its word span
    (zero-based, end exclusive), its rule's index, label and score, and a ``suppressed`` flag.
    ``labels`` holds the sorted distinct labels of the unsuppressed detections, and ``score`` is
    their maximum score, or 0 if there are none. A rule with score 0, such as a negation, only
    suppresses other detections and contributes no label.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows get the
    same result. Existing columns with the output names are overwritten. Empty input returns an
    empty DataFrame.
    """
    scan_udf = make_text_udf(
        _Scanner(signatures).scan, f"n_words BIGINT, detections {_DETECTIONS_TYPE}"
    )
    accepted_hits = F.filter(
        "scanned.detections", lambda hit: ~hit["suppressed"] & (hit["score"] > 0)
    )
    return unpack_rows(
        pack_rows(docs, scan_udf(sanitized_text()).alias("scanned")),
        n_words=col("scanned.n_words"),
        detections=col("scanned.detections"),
        labels=array_sort(array_distinct(accepted_hits["label"])),
        score=zeroifnull(array_max(accepted_hits["score"])),
    )


class _Scanner:
    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = list(signatures)
        # Every word in a normalized text has a space on both sides, so spaces mark word boundaries.
        self._expressions = [
            re.compile(f" (?:{rule.pattern})(?= )") for rule in signatures
        ]
        self._rules_by_keyword = {}
        for rule_idx, rule in enumerate(signatures):
            self._rules_by_keyword.setdefault(rule.keyword, []).append(rule_idx)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and detections for each text."""
        words = split_normalized_words(texts)
        keywords = pa.array(self._rules_by_keyword, pa.string())
        keyword_positions = np.flatnonzero(
            words.each(pc.is_in(words.vocabulary, keywords))
        )
        keyword_offsets = np.searchsorted(keyword_positions, words.offsets)
        matched_keywords = words.vocabulary.take(
            words.codes[keyword_positions]
        ).to_pylist()

        detections = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(np.diff(keyword_offsets)):
            codes = words.codes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            text_words = words.vocabulary.take(codes).to_numpy(zero_copy_only=False)
            normalized_text = f" {' '.join(text_words)} "
            hits = sorted(
                hit
                for keyword in set(
                    matched_keywords[
                        keyword_offsets[text_idx] : keyword_offsets[text_idx + 1]
                    ]
                )
                for rule_idx in self._rules_by_keyword[keyword]
                for hit in self._hits(rule_idx, normalized_text)
            )
            accepted_hits = _resolve_overlapping_hits(hits)
            for hit in hits:
                rule = self._signatures[hit.rule]
                detections[text_idx].append(
                    (*hit, rule.label, rule.score, hit not in accepted_hits)
                )
        return arrays.to_struct_array(
            {
                "n_words": words.counts(),
                "detections": pa.array(detections, _DETECTIONS_ARROW_TYPE),
            }
        )

    def _hits(self, rule_idx: int, normalized_text: str):
        word_idx, char_offset = 0, 0
        for match in self._expressions[rule_idx].finditer(normalized_text):
            start = (
                match.start("own") - 1
                if "own" in match.re.groupindex
                else match.start()
            )
            word_idx = word_idx + normalized_text.count(" ", char_offset, start)
            char_offset = start
            yield _Hit(
                word_idx,
                word_idx + normalized_text.count(" ", start, match.end()),
                rule_idx,
            )


def _resolve_overlapping_hits(hits: list[_Hit]) -> set[_Hit]:
    """Drop hits contained in another hit, then resolve remaining overlaps greedily in rule order."""
    outermost_hits, max_end = [], 0
    for hit in sorted(hits, key=lambda hit: (hit.start, -hit.end, hit.rule)):
        if hit.end > max_end:
            outermost_hits.append(hit)
            max_end = hit.end
    accepted_hits, covered_positions = set(), set()
    for hit in sorted(outermost_hits, key=lambda hit: hit.rule):
        if covered_positions.isdisjoint(range(hit.start, hit.end)):
            accepted_hits.add(hit)
            covered_positions.update(range(hit.start, hit.end))
    return accepted_hits
