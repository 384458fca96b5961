"""Rule-based quality filtering, with a ledger of per-document metrics and failure bitmasks.

Texts are scanned once. Each rule is evaluated on the metrics and sets one bit of ``failures``. A
policy is a bitmask of rules, so evaluating another policy or running a rule ablation only needs the
stored ledger, not the texts.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    create_map,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tickertrail.llm import arrays
from tickertrail.llm.frames import pack_rows, make_text_udf, sanitized_text, unpack_rows
from tickertrail.llm.words import Words, split_lines, split_words
from tickertrail.sources.scratch import materialize

MIN_WORDS = 50
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_letter_words",
    "n_capital_words",
    "n_top_word",
    "n_abusive_words",
    "n_broken_chars",
    "n_filler_words",
)

# SQL failure condition for each rule. A rule's position is its bit index, so append new rules.
RULES = {
    "too_short": f"n_words < {MIN_WORDS}",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "dominant_word": "n_top_word > 1 AND 100 * n_top_word > 30 * n_words",
    "bullet_list": "n_bullet_lines > 2 AND 100 * n_bullet_lines > 90 * n_lines",
    "teasers": "n_ellipsis_lines > 2 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "filler_text": "n_filler_words > 1",
    "abusive": "n_abusive_words > 1 AND 200 * n_abusive_words > n_words",
}

# English insults. Several have benign uses, so their rule is recorded but not enforced by default.
ABUSIVE_WORDS = """
    asshole bastard bitch clown cretin dimwit disgusting dumbass idiot idiots imbecile jackass jerk
    loser losers moron morons pathetic scum scumbag stupid trash vermin worthless
""".split()
# Words specific to lorem ipsum placeholder text.
PLACEHOLDER_WORDS = ["lorem", "adipiscing", "consectetur"]


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


# Published policy versions are immutable, so that corpus builds are reproducible.
POLICIES = {
    1: rule_mask("too_short", "repeated_phrases"),
    2: rule_mask("abusive") - 1,
    3: 2 * rule_mask("abusive") - 1,
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[2]


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `METRIC_COLUMNS` and ``failures``, a bitmask of the `RULES` that each text fails.

    A null or empty text has all-zero metrics and fails only ``too_short``. Each row is evaluated
    independently on its full text, so duplicates get the same result and ids may be null. Existing
    columns with the output names are overwritten, and empty input gives an empty ledger.
    """
    metrics = {name: col(name) for name in METRIC_COLUMNS}
    return unpack_rows(_with_metrics(docs), **metrics, failures=failure_bitmask())


def keep_good_documents(
    docs: DataFrame, policy: int = CURRENT_POLICY, ledger_path: str | None = None
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose texts pass every rule in ``policy``.

    If ``ledger_path`` is given, the same evaluation also writes the ledger for all rows to that
    directory, which must not exist yet. The ledger includes ``doc_id`` but not the texts.
    """
    evaluated = _with_metrics(docs).withColumn("failures", failure_bitmask())
    if ledger_path:
        evaluated = materialize(evaluated)
        evaluated.select("row.doc_id", *METRIC_COLUMNS, "failures").write.parquet(
            ledger_path
        )
    return unpack_rows(evaluated.filter(passes(policy)))


def failure_bitmask() -> Column:
    """Compute ``failures`` from the metric columns, e.g. to backfill a new rule in a stored ledger."""
    bits = [
        expr(f"IF({condition}, {1 << bit}L, 0L)")
        for bit, condition in enumerate(RULES.values())
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def passes(policy: int | Column) -> Column:
    """Check whether a ledger row passes every rule in the ``policy`` bitmask."""
    return col("failures").bitwiseAND(policy) == 0


def rule_ablation(ledger: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """Count each rule's failures, and the documents and words ``policy`` would regain without it."""
    rules = [
        struct(lit(name).alias("rule"), lit(rule_mask(name)).alias("bit"))
        for name in RULES
    ]
    mask_counts = _group_by_failure_mask(ledger).select("*", inline(array(*rules)))
    is_sole_failure = col("failures").bitwiseAND(policy) == col("bit")
    return mask_counts.groupBy("rule").agg(
        _sum_if("n_docs", ~passes(col("bit"))).alias("n_failed"),
        _sum_if("n_docs", is_sole_failure).alias("n_regained"),
        _sum_if("n_words", is_sole_failure).alias("words_regained"),
    )


def policy_yields(
    ledger: DataFrame, policies: Mapping[int, int] = POLICIES
) -> DataFrame:
    """Report the documents and words each policy version keeps, and the failure bits among them."""
    policy_map = create_map(
        *[lit(value) for pair in policies.items() for value in pair]
    )
    mask_counts = _group_by_failure_mask(ledger).select(
        "*", explode(policy_map).alias("version", "mask")
    )
    is_kept = passes(col("mask"))
    return mask_counts.groupBy("version").agg(
        _sum_if("n_docs", is_kept).alias("n_kept"),
        _sum_if("n_words", is_kept).alias("words_kept"),
        bit_or(when(is_kept, col("failures")).otherwise(0)).alias("tolerated_failures"),
    )


def _group_by_failure_mask(ledger: DataFrame) -> DataFrame:
    """Aggregate document and word counts by failure bitmask."""
    return ledger.groupBy("failures").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _sum_if(col_name: str, condition: Column) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))


def _with_metrics(docs: DataFrame) -> DataFrame:
    metrics_udf = make_text_udf(
        _compute_text_metrics, ", ".join(f"{name} BIGINT" for name in METRIC_COLUMNS)
    )
    return pack_rows(docs, metrics_udf(sanitized_text()).alias("measured")).select(
        "row", "measured.*"
    )


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    lines, line_offsets = split_lines(texts)
    line_words = split_words(lines)
    words = line_words._replace(offsets=line_words.offsets[line_offsets])
    vocabulary = words.vocabulary
    normalized = pc.ascii_trim(pc.ascii_lower(vocabulary), ".,;:!?\"'()")
    metrics = {
        "n_words": words.counts(),
        "word_chars": words.totals(pc.utf8_length(vocabulary)),
        "n_symbols": words.totals(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_letter_words": words.totals(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": words.totals(pc.utf8_is_upper(vocabulary)),
        "n_abusive_words": words.totals(pc.is_in(normalized, pa.array(ABUSIVE_WORDS))),
        "n_filler_words": words.totals(
            pc.is_in(normalized, pa.array(PLACEHOLDER_WORDS))
        ),
        "n_broken_chars": words.totals(pc.count_substring(vocabulary, "�")),
        **_compute_line_metrics(lines, line_words, line_offsets),
        **_compute_repetition_metrics(words),
    }
    return arrays.to_struct_array({name: metrics[name] for name in METRIC_COLUMNS})


def _compute_line_metrics(
    lines: pa.Array, line_words: Words, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines: total, duplicate, bulleted and ending in an ellipsis."""
    non_blank = np.flatnonzero(line_words.counts())
    doc_indices = arrays.offsets_to_parent_indices(offsets)[non_blank]
    line_codes = lines.dictionary_encode().indices.to_numpy()[non_blank]
    _, first_seen = np.unique(
        _factorize_pairs(doc_indices, line_codes), return_index=True
    )
    first_word = line_words.vocabulary.take(
        line_words.codes[line_words.offsets[non_blank]]
    )
    last_word = line_words.vocabulary.take(
        line_words.codes[line_words.offsets[non_blank + 1] - 1]
    )

    def count_per_doc(selector) -> np.ndarray:
        return np.bincount(
            doc_indices[np.asarray(selector)], minlength=len(offsets) - 1
        )

    n_lines = count_per_doc(np.arange(len(non_blank)))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - count_per_doc(first_seen),
        "n_bullet_lines": count_per_doc(
            pc.match_substring_regex(first_word, "^([-*]$|[•‣◦▪])")
        ),
        "n_ellipsis_lines": count_per_doc(
            pc.match_substring_regex(last_word, r"(\.\.\.|…)$")
        ),
    }


def _compute_repetition_metrics(words: Words) -> dict[str, np.ndarray]:
    """Count each text's occurrences of its most frequent word, and its words in repeated trigrams."""
    doc_indices = arrays.offsets_to_parent_indices(words.offsets)
    doc_word_ids = _factorize_pairs(doc_indices, words.codes)
    n_top_word = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(n_top_word, doc_indices, np.bincount(doc_word_ids)[doc_word_ids])

    starts = np.flatnonzero(doc_indices[2:] == doc_indices[:-2])
    ngram_ids = _factorize_pairs(doc_word_ids[starts], words.codes[starts + 1])
    ngram_ids = _factorize_pairs(ngram_ids, words.codes[starts + 2])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return {
        "n_top_word": n_top_word,
        "n_repeat_words": arrays.sums(is_repeated, words.offsets),
    }


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct ``(first, second)`` pair."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
