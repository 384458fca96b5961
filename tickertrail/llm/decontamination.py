"""Find exact and approximate occurrences of benchmark items in documents.

Texts are compared as word sequences, ignoring case and punctuation. In scripts written without
spaces, each character counts as a word. The search has three steps:

1. Embed and hash windows of the items (see `item_windows`) to build an index of keys.
2. Scan the corpus once against a Bloom filter of that index, producing short candidate excerpts
   with their window keys.
3. Join excerpts to items on those keys and verify each pair with an exact alignment.

There are therefore no false positives, and only recall is approximate. The search never shuffles
documents, and only the Bloom filter is broadcast, regardless of the benchmark size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tickertrail.llm import arrays, cgk, frames, item_windows
from tickertrail.llm.item_windows import (
    LONGEST_PART,
    MatchConfig,
    PartClass,
    decode_word_hashes,
)
from tickertrail.llm.sieve import build_bloom_filter
from tickertrail.sources.scratch import materialize, release_materialized

MIN_LINE_WORDS = 8

_ROW_HASH_COLUMNS = ["id_key", "text_key"]
_PROBES_TYPE = "ARRAY<STRUCT<key: BIGINT, at: BIGINT>>"
_EXCERPTS_TYPE = f"ARRAY<STRUCT<start: BIGINT, words: BINARY, probes: {_PROBES_TYPE}>>"
_ALIGNMENT_COLUMNS = ["distance", "start_word", "end_word"]
# Part classes keyed by tokenization mode: by word (False) or by character (True).
_PartClassesByMode = dict[bool, list[PartClass]]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, with the best match for each item found.

    ``benchmark`` has ``item_id`` and ``text``. A match has ``item_id``, ``item_words``, the edit
    ``distance``, and ``start_word`` and ``end_word`` (0-based, end exclusive). Ties are broken by the
    earliest position. For an item in a script without spaces, each character of such scripts counts
    as a word in both the item and the document. Every item with at least one word is searched for,
    using the same matching rule at every length.

    Null or empty texts and items with a null id or text never match; a document's id may be null.
    Texts and items are never truncated. Duplicate rows get identical results, duplicate items are
    listed once, other columns are ignored, and either table may be empty.
    """
    scanned, doc_matches = _search_documents(docs, benchmark, config)
    return scanned.join(doc_matches, _ROW_HASH_COLUMNS, "left").select(
        "doc_id", _matches_or_empty().alias("matches")
    )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``docs`` with the ``matches`` column from `benchmark_matches` added or replaced."""
    scanned, doc_matches = _search_documents(docs, benchmark, config)
    release_materialized(scanned)
    joined = frames.pack_rows(docs, *_row_hashes()).join(
        doc_matches, _ROW_HASH_COLUMNS, "left"
    )
    return frames.unpack_rows(joined, matches=_matches_or_empty())


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    min_item_words: int = 1,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by `is_contaminated`, leaving the rest unchanged."""
    scanned, doc_matches = _search_documents(docs, benchmark, config)
    contaminated_keys = materialize(
        doc_matches.filter(is_contaminated(min_item_words)).select(*_ROW_HASH_COLUMNS)
    )
    release_materialized(scanned, doc_matches)
    packed = frames.pack_rows(docs, *_row_hashes())
    return frames.unpack_rows(
        packed.join(contaminated_keys, _ROW_HASH_COLUMNS, "left_anti")
    )


def is_contaminated(min_item_words: int = 1) -> Column:
    """Return whether ``matches`` contains an item with at least ``min_item_words`` words.

    Short items such as "Yes" can match by chance, so the caller decides whether they count.
    """
    return exists("matches", lambda match: match["item_words"] >= min_item_words)


def with_long_lines(benchmark: DataFrame, min_words: int = MIN_LINE_WORDS) -> DataFrame:
    """Return ``item_id`` and ``text`` for each item and for each long line of a multi-line item.

    Line deduplication can leave too little of a quoted item to match it in full. The extra rows
    match what remains: any line with at least ``min_words`` words, or the first and last lines
    together (adjacent once the inner lines are removed) if they reach that length combined.
    """
    long_lines_udf = frames.make_text_udf(
        partial(_extract_long_lines, min_words=min_words), "ARRAY<STRING>"
    )
    text = frames.sanitized_text()
    items = benchmark.select(
        "item_id", array_prepend(long_lines_udf(text), text).alias("texts")
    )
    return items.select("item_id", explode(array_distinct("texts")).alias("text"))


def _extract_long_lines(texts: pa.Array, min_words: int) -> pa.ListArray:
    lines_per_text = []
    for text in texts.to_pylist():
        lines = [line for line in text.split("\n") if line.strip()]
        lines_per_text.append(
            [*lines, f"{lines[0]}\n{lines[-1]}"] if len(lines) > 1 else []
        )
    line_lists = pa.array(lines_per_text, pa.list_(pa.string()))
    lines = line_lists.flatten()
    is_long = (
        np.diff(decode_word_hashes(item_windows.item_words(lines).field("words"))[1])
        >= min_words
    )
    offsets = arrays.lengths_to_offsets(is_long)[line_lists.offsets.to_numpy()]
    return arrays.to_list_array(offsets, lines.filter(is_long))


def _row_hashes() -> list[Column]:
    """Return the join key columns: hashes of the nullable id and of the text.

    Matches depend only on the text. The id just spreads duplicate texts across partitions.
    """
    return [xxhash64("doc_id").alias("id_key"), xxhash64("text").alias("text_key")]


def _matches_or_empty() -> Column:
    return coalesce("matches", array())


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, ...]:
    """Run the search and return two materialized DataFrames keyed by `_ROW_HASH_COLUMNS`.

    The first has every row's ``doc_id``. The second has ``matches`` for rows with at least one match.
    """
    if not (0 <= config.max_edit_percent < 100 and 0 < config.target_recall < 1):
        raise ValueError(
            "edits must be under 100 percent, and the recall lie between 0 and 1"
        )
    items = materialize(_deduplicate_items(benchmark))
    classes = _build_part_classes(items, config)
    build_entries = partial(_iter_index_entries, classes=classes)
    index = materialize(
        items.mapInArrow(build_entries, "key BIGINT, item BIGINT, start BIGINT")
    )
    scanned = _scan(
        docs, classes, build_bloom_filter(index.select("key"), config.sieve_bytes)
    )

    excerpt_hash = xxhash64("by_character", "words", "probes")
    occurrences = (
        scanned.select(
            *_ROW_HASH_COLUMNS, explode("excerpts").alias("by_character", "excerpts")
        )
        .select(*_ROW_HASH_COLUMNS, "by_character", inline("excerpts"))
        .withColumn("excerpt", excerpt_hash)
    )
    excerpts = materialize(occurrences.drop(*_ROW_HASH_COLUMNS, "start").distinct())
    verified = _verify_candidates(
        _find_candidates(excerpts, index), excerpts, items, config
    )
    doc_positions = [
        (col("start") + col(name)).alias(name) for name in ("start_word", "end_word")
    ]
    best_matches = (
        occurrences.select(*_ROW_HASH_COLUMNS, "start", "excerpt")
        .join(verified, "excerpt")
        .groupBy(*_ROW_HASH_COLUMNS, "item", "item_id")
        .agg(
            F.min(struct("item_id", "item_words", "distance", *doc_positions)).alias(
                "match"
            )
        )
    )
    matches = sort_array(collect_set("match")).alias("matches")
    doc_matches = materialize(best_matches.groupBy(*_ROW_HASH_COLUMNS).agg(matches))
    release_materialized(items, index, excerpts)
    return scanned, doc_matches


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items by word sequence, returning one row per ``item`` with all its ``item_ids``."""
    tokenize = frames.make_text_udf(
        item_windows.item_words, "by_character BOOLEAN, words BINARY"
    )
    tokenized = benchmark.select(
        col("item_id").cast("bigint"), tokenize(frames.sanitized_text()).alias("split")
    )
    return (
        tokenized.select("item_id", "split.*")
        .filter(col("item_id").isNotNull() & (length("words") > 0))
        .groupBy("by_character", "words")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("item", xxhash64("by_character", "words"))
        .withColumn("item_words", expr("length(words) DIV 8"))
    )


def _build_part_classes(items: DataFrame, config: MatchConfig) -> _PartClassesByMode:
    length_groups = items.groupBy(
        "by_character", least("item_words", lit(LONGEST_PART + 1))
    )
    lengths = length_groups.agg(F.max("item_words")).collect()
    return {
        mode: item_windows.build_part_classes(
            [n for item_mode, _, n in lengths if item_mode == mode], config
        )
        for mode in {row.by_character for row in lengths} or [False]
    }


def _iter_index_entries(
    batches: Iterable[pa.RecordBatch], classes: _PartClassesByMode
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mode, mode_classes in classes.items():
            items = batch.filter(pc.equal(batch["by_character"], mode))
            yield from item_windows.build_index_entries(items, mode_classes)


def _scan(
    docs: DataFrame, classes: _PartClassesByMode, bloom_filter: np.ndarray
) -> DataFrame:
    """Scan the corpus once and return each row's candidate ``excerpts``, keyed by tokenization mode."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def search(texts: pa.Array, mode: bool) -> pa.Array:
        return item_windows.find_candidate_excerpts(
            texts, mode, classes[mode], broadcast_filter.value
        )

    search_udfs = [
        frames.make_text_udf(partial(search, mode=mode), _EXCERPTS_TYPE)
        for mode in classes
    ]
    excerpts_per_mode = array(
        *[search_udf(frames.sanitized_text()) for search_udf in search_udfs]
    )
    excerpts = map_from_arrays(lit(list(classes)), excerpts_per_mode).alias("excerpts")
    scanned = materialize(docs.select("doc_id", *_row_hashes(), excerpts))
    broadcast_filter.unpersist()
    return scanned


def _find_candidates(excerpts: DataFrame, index: DataFrame) -> DataFrame:
    """Return excerpt-item pairs that share a key, with the range of implied item start positions."""
    probes = excerpts.select("excerpt", inline("probes"))
    item_start = col("at") - col("start")
    collisions = probes.join(index.filter(col("start") >= 0), "key")
    regions = collisions.groupBy(
        "excerpt", "item", floor(item_start / (4 * LONGEST_PART))
    )
    return regions.agg(
        F.min(item_start).alias("earliest"), F.max(item_start).alias("latest")
    )


def _verify_candidates(
    candidates: DataFrame, excerpts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the candidates within the allowed edit distance, with their position in the excerpt."""

    @arrow_udf(", ".join(f"{name} BIGINT" for name in _ALIGNMENT_COLUMNS))
    def align(patterns: pa.Array, regions: pa.Array) -> pa.Array:
        return _align_patterns(
            *decode_word_hashes(patterns), *decode_word_hashes(regions), config
        )

    max_edits = expr(f"item_words * {config.max_edit_percent} DIV 100")
    tolerance = item_windows.position_tolerance(max_edits)
    region_start = greatest(col("earliest") - tolerance, lit(0))
    n_words = col("latest") + col("item_words") + tolerance - region_start
    region = substring(
        "words", (8 * region_start + 1).cast("int"), (8 * n_words).cast("int")
    )
    pairs = candidates.join(items.withColumnRenamed("words", "pattern"), "item").join(
        excerpts, ["excerpt", "by_character"]
    )
    aligned = pairs.select(
        *["excerpt", "item", "item_ids", "item_words"],
        region_start.alias("low"),
        align.asNondeterministic()("pattern", region).alias("best"),
    )
    return aligned.filter(col("best.distance") <= max_edits).select(
        *["excerpt", "item", "item_words", "best.distance"],
        explode("item_ids").alias("item_id"),
        *[
            (col("low") + col("best")[name]).alias(name)
            for name in ("start_word", "end_word")
        ],
    )


def _align_patterns(
    patterns: np.ndarray,
    pattern_offsets: np.ndarray,
    regions: np.ndarray,
    region_offsets: np.ndarray,
    config: MatchConfig,
) -> pa.StructArray:
    """Find each pattern's best alignment in its region. Pruned patterns get only a distance lower bound."""
    lengths = np.diff(pattern_offsets)
    salts = arrays.splitmix64(np.arange(len(region_offsets) - 1))
    region_words = pa.array(regions ^ salts.repeat(np.diff(region_offsets)))
    is_present = pc.is_in(patterns ^ salts.repeat(lengths), region_words).to_numpy(
        zero_copy_only=False
    )
    # Each missing word costs an edit. This lower bound prunes nearly all chance collisions up front.
    alignments = np.zeros((len(lengths), len(_ALIGNMENT_COLUMNS)), np.int64)
    alignments[:, 0] = lengths - arrays.sums(is_present, pattern_offsets)
    for row in np.flatnonzero(alignments[:, 0] <= config.max_edits(lengths)):
        pattern = patterns[pattern_offsets[row] : pattern_offsets[row + 1]]
        region = regions[region_offsets[row] : region_offsets[row + 1]]
        alignments[row] = cgk.find_best_match(pattern.tolist(), region.tolist())
    return arrays.to_struct_array(dict(zip(_ALIGNMENT_COLUMNS, alignments.T)))
