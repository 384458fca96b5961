"""Remove boilerplate lines by mining recurring line templates.

Lines are parsed like log messages (He et al., 2017). Tokens that look like values, such as numbers
and addresses, are masked as wildcards. A fixed-depth parse tree then routes each line to a leaf by
its token count and leading tokens. Only lines in the same leaf can share a template.

Within a leaf, the rest of each line is split into a few fields. A line matches every template that
replaces up to two of those fields with wildcards while keeping most of its tokens constant.
Counting these templates replaces greedy clustering, so the result is independent of line order and
even a very large leaf needs only aggregation.
"""

from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    collect_set,
    count_distinct,
    explode,
    floor,
    get,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickertrail.llm import arrays, frames
from tickertrail.llm.frames import ROW_KEY
from tickertrail.llm.words import WORD_PATTERN, split_lines, split_words
from tickertrail.operators.joins import salted_join
from tickertrail.sources.scratch import materialize, release_materialized

MIN_DOCUMENTS = 5
WILDCARD = "<*>"
# Matches tokens that contain a digit, an email address or a URL.
_VALUE_PATTERN = r"[0-9]|[^@]@[^@]|://"
_N_FIELDS = 6
_FIELD_COLUMNS = [f"field_{field_idx}" for field_idx in range(_N_FIELDS)]
# The sets of fields that a template may replace with wildcards.
_WILDCARD_FIELD_SETS = [
    set(fields) for size in range(3) for fields in combinations(range(_N_FIELDS), size)
]
_PARSED_LINE_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in ["line_no", "leaf", "choices", *_FIELD_COLUMNS]
)


class ParseTreeConfig(NamedTuple):
    """Settings for routing lines to leaves and limiting how general a template can be."""

    # Number of leading tokens that, together with the token count, determine the leaf.
    depth: int = 2
    # Minimum fraction of a line's tokens that a template must keep constant.
    min_similarity: float = 0.5
    # Minimum number of constant tokens in a template with wildcard fields.
    min_constants: int = 6


def remove_template_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = True,
    tree: ParseTreeConfig = ParseTreeConfig(),
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` distinct document ids.

    With ``keep_first``, the document with the smallest id keeps its lines, so one copy of a widely
    duplicated article is retained. Adds ``n_lines``, the number of newline-separated lines before
    removal, and ``dropped_lines``, the zero-based indices of the removed lines.

    Lines with no words are always kept. Null and empty texts are unchanged and have 0 lines. Rows
    that share an id count as one document, and rows with a null id pass through unchanged. Long
    lines are not truncated for comparison. Existing columns with the output names are overwritten.
    Empty input returns an empty DataFrame.
    """
    matches = _match_templates(docs, min_documents, tree)
    recurring = _aggregate_recurring(matches, min_documents).select(
        "template", "first_doc_id"
    )
    lines_to_drop = salted_join(matches, recurring, ["template"], spread_by=["doc_id"])
    if keep_first:
        lines_to_drop = lines_to_drop.filter(F.col("doc_id") > F.col("first_doc_id"))
    line_numbers = sort_array(collect_set(F.col("line_no").cast("int")))
    dropped_by_row = materialize(
        lines_to_drop.groupBy(*ROW_KEY).agg(line_numbers.alias("dropped"))
    )
    release_materialized(matches)

    text = F.col("row.text")
    dropped = F.col("dropped")
    return frames.unpack_rows(
        frames.join_findings(docs, dropped_by_row),
        text=when(dropped.isNull(), text).otherwise(_remove_lines(text, dropped)),
        n_lines=when(text != "", F.size(split(text, "\n"))).otherwise(0).cast("bigint"),
        dropped_lines=coalesce(dropped, array()),
    )


def find_recurring_templates(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    tree: ParseTreeConfig = ParseTreeConfig(),
) -> DataFrame:
    """Return the recurring templates that `remove_template_lines` would remove.

    The columns are ``template``, ``n_documents`` and ``first_doc_id``. Templates are rendered with
    `WILDCARD` in place of values and of fields that actually vary.
    """
    matches = _match_templates(docs, min_documents, tree, carry=_FIELD_COLUMNS)
    recurring = _aggregate_recurring(
        matches,
        min_documents,
        F.min(struct(*ROW_KEY, "line_no")).alias("example"),
        array(*[F.min(field) != F.max(field) for field in _FIELD_COLUMNS]).alias(
            "varies"
        ),
    )
    examples = recurring.select("*", "example.*").join(
        frames.select_texts_with_id(docs), ROW_KEY
    )
    line = get(split("text", "\n"), F.col("line_no").cast("int"))
    n_remaining = F.size("tokens") - tree.depth

    def render_token(token: Column, position: Column) -> Column:
        field_idx = floor(
            (position - tree.depth).cast("bigint") * _N_FIELDS / n_remaining
        ).cast("int")
        field_varies = when(position >= tree.depth, get("varies", field_idx))
        is_value = F.col("masks_values") & token.rlike(_VALUE_PATTERN)
        return when(field_varies | is_value, WILDCARD).otherwise(token)

    n_constants = F.size(F.filter("tokens", lambda token: ~token.rlike(_VALUE_PATTERN)))
    return (
        examples.withColumn("tokens", regexp_extract_all(line, lit(WORD_PATTERN), 0))
        .withColumn(
            "masks_values", n_constants >= tree.min_similarity * F.size("tokens")
        )
        .groupBy(array_join(transform("tokens", render_token), " ").alias("template"))
        .agg(
            F.max("n_documents").alias("n_documents"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
    )


def _match_templates(
    docs: DataFrame, min_documents: int, tree: ParseTreeConfig, carry=()
) -> DataFrame:
    """Return one row per line and matching template, for leaves with ``min_documents`` or more lines."""
    parse_udf = frames.make_text_udf(
        partial(_parse_lines, tree=tree), f"ARRAY<STRUCT<{_PARSED_LINE_SCHEMA}>>"
    )
    parsed = frames.select_texts_with_id(docs).select(
        *ROW_KEY, parse_udf("text").alias("lines")
    )
    lines = materialize(parsed.select(*ROW_KEY, inline("lines")))
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(F.col("count") >= min_documents)
    )

    template_hashes = [
        when(
            F.col("choices").bitwiseAND(1 << choice) != 0,
            xxhash64(
                "leaf",
                lit(choice),
                *[col for i, col in enumerate(_FIELD_COLUMNS) if i not in wildcards],
            ),
        )
        for choice, wildcards in enumerate(_WILDCARD_FIELD_SETS)
    ]
    matches = materialize(
        salted_join(
            lines, frequent_leaves.select("leaf"), ["leaf"], ["doc_id"], "left_semi"
        )
        .select(
            *ROW_KEY,
            "line_no",
            *carry,
            explode(array(*template_hashes)).alias("template"),
        )
        .filter(F.col("template").isNotNull())
    )
    release_materialized(lines)
    return matches


def _aggregate_recurring(
    matches: DataFrame, min_documents: int, *extra_aggs: Column
) -> DataFrame:
    template_counts = matches.groupBy("template").agg(
        count_distinct("doc_id").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
        *extra_aggs,
    )
    return template_counts.filter(F.col("n_documents") >= min_documents)


def _remove_lines(text: Column, dropped: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), F.size(lines) - 1), dropped)
        return array_join(
            transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    # Wrap the lines in a one-element array so the text is split once instead of once per line.
    return transform(array(split(text, "\n")), join_retained_lines)[0]


def _parse_lines(texts: pa.Array, tree: ParseTreeConfig) -> pa.ListArray:
    """Parse each text's non-blank lines into leaf and field hashes and a template choice bitmask."""
    lines, line_offsets = split_lines(texts)
    words = split_words(lines)
    nonblank_indices = np.flatnonzero(words.counts())
    n_tokens = words.counts()[nonblank_indices]
    offsets = arrays.lengths_to_offsets(n_tokens)

    # A line that is mostly values, such as a table row, is compared literally without masking.
    is_value = words.each(pc.match_substring_regex(words.vocabulary, _VALUE_PATTERN))
    can_mask = arrays.sums(~is_value, offsets) >= tree.min_similarity * n_tokens
    is_constant = ~(is_value & np.repeat(can_mask, n_tokens))
    positions = arrays.concat_ranges(np.ones_like(n_tokens), n_tokens).view(np.uint64)
    hashes = arrays.splitmix64(words.hashes() * is_constant + positions)

    # Each row of segment_offsets delimits one line's leading tokens, followed by its fields.
    n_leading = np.minimum(n_tokens, tree.depth)[:, None]
    n_remaining = n_tokens[:, None] - n_leading
    field_starts = (
        n_leading
        + (n_remaining * np.arange(_N_FIELDS + 1) + _N_FIELDS - 1) // _N_FIELDS
    )
    segment_offsets = offsets[:-1, None] + np.hstack(
        [np.zeros_like(n_leading), field_starts]
    )
    segment_hashes = arrays.sums(hashes, segment_offsets).view(np.int64)

    parsed = {
        "line_no": nonblank_indices
        - line_offsets[
            arrays.offsets_to_parent_indices(line_offsets)[nonblank_indices]
        ],
        "leaf": segment_hashes[:, 0] + n_tokens,
        "choices": _template_choice_masks(
            arrays.sums(is_constant, segment_offsets), n_tokens, tree
        ),
        **{
            field: segment_hashes[:, 1 + field_idx]
            for field_idx, field in enumerate(_FIELD_COLUMNS)
        },
    }
    return arrays.to_list_array(
        np.searchsorted(nonblank_indices, line_offsets), arrays.to_struct_array(parsed)
    )


def _template_choice_masks(
    n_constants: np.ndarray, n_tokens: np.ndarray, tree: ParseTreeConfig
) -> np.ndarray:
    """Return a bitmask per line of the maximal `_WILDCARD_FIELD_SETS` that leave enough constants."""
    is_literal = [
        [segment - 1 not in fields for fields in _WILDCARD_FIELD_SETS]
        for segment in range(_N_FIELDS + 1)
    ]
    required_constants = np.maximum(tree.min_constants, tree.min_similarity * n_tokens)
    is_eligible = (
        n_constants @ np.array(is_literal, np.int64) >= required_constants[:, None]
    )
    is_eligible[:, 0] = True
    eligible_masks = is_eligible @ (1 << np.arange(len(_WILDCARD_FIELD_SETS)))
    maximal_masks = eligible_masks.copy()
    for choice, fields in enumerate(_WILDCARD_FIELD_SETS):
        superset_mask = sum(
            1 << i
            for i, other_fields in enumerate(_WILDCARD_FIELD_SETS)
            if other_fields > fields
        )
        maximal_masks[eligible_masks & superset_mask != 0] &= ~(1 << choice)
    return maximal_masks
