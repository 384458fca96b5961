"""Compute exact counts of the frequent phrases in a corpus using Rabin-Karp fingerprints.

Nearly all n-grams are rare, and emitting each one would shuffle many times the corpus size.
Instead, texts are partitioned into batches of a few megabytes (the ``lot`` column), and phrase
strings are only materialized at the end:

1. Each batch fingerprints every n-gram using a polynomial prefix hash of its words. Occurrences
   with equal fingerprints are compared word by word, and identical ones are aggregated into one
   entry: a truncated fingerprint, a count and a pointer to one occurrence.
2. Entries are shuffled via `packets` to buckets, which sum the counts by fingerprint and return the
   pointers of the frequent ones. Collisions can only inflate a count, so no phrase is missed.
3. Batches resolve those pointers to text, and the buckets aggregate again, this time by text. This
   separates colliding phrases and drops the false positives.

However common a phrase is, its bucket receives it at most once per batch. When there are enough
batches for packets to be relayed, the relays pre-aggregate its counts and salt its pointers across
buckets, so bucket size does not grow with the corpus. Only the list of duplicate ids may be
broadcast, if Spark finds it small enough.
"""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    lit,
    octet_length,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from tickertrail.llm import arrays
from tickertrail.llm.frames import sanitized_text
from tickertrail.llm.packets import CompressedPacketRouter, group_round_robin
from tickertrail.llm.words import split_words
from tickertrail.sources.scratch import materialize, release_materialized

UNKNOWN_LANG = "und"
LOT_BYTES = 4 << 20
# Per-row overhead counted towards the batch size, in addition to the text.
_ROW_BYTES = 64
# Phrase delimiters: no phrase spans one of these.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
# Translation table that lowercases A-Z, maps delimiters to line feeds and maps tabs to spaces.
_FOLDED_BYTES = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(_BREAKS + b"\t", b"\n" * len(_BREAKS) + b" "))
)
# Base of the polynomial hash. It is odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
# A fingerprint is truncated to a bucket and a slot of this many bits. A bucket receives a few
# million occurrences, so random collisions add only a few to any slot.
_SLOT_BITS = 20

_POINTERS = {"bucket": "INT", "lot": "INT", "count": "BIGINT", "pointer": "INT"}
# A negative ``slot`` marks a salted entry: known to be frequent, with original bucket ``~slot``.
_FINGERPRINTS = _POINTERS | {"slot": "INT"}
# ``name`` is the language and the phrase, separated by a line feed.
_PHRASES = {"bucket": "INT", "count": "BIGINT", "name": "STRING"}


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases occurring at least ``min_count`` times.

    A-Z is lowercased. A phrase is 1 to ``max_words`` words separated only by spaces and tabs in the
    text, and is returned joined by single spaces. Overlapping occurrences all count. The empty
    phrase holds each language's total word count, regardless of ``min_count``. The result is
    materialized, so it can be reused without recomputation.

    A null ``lang`` becomes `UNKNOWN_LANG` and a null text has no words. Long texts are not
    truncated, and every row is counted, including duplicates and rows with a null id. Other columns
    are ignored, and empty input gives empty output.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    lang = (
        when(col("lang").isNull(), UNKNOWN_LANG)
        .otherwise(sanitized_text("lang"))
        .alias("lang")
    )
    texts = docs.select(
        xxhash64("doc_id").alias("id"), lang, sanitized_text().alias("text")
    )
    duplicate_ids = materialize(
        texts.groupBy("id").count().filter("count > 1").select("id")
    )
    deduped = _deduplicate_with_counts(texts, duplicate_ids)

    n_bytes = (
        deduped.agg(F.sum(octet_length("text").cast("bigint") + _ROW_BYTES)).first()[0]
        or 0
    )
    n_batches = max(
        docs.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // LOT_BYTES)
    )
    batch_id = pmod(xxhash64("id", "lang", "text"), lit(n_batches)).cast("int")
    batches = group_round_robin(
        deduped.withColumns({"lot": batch_id, "salt": xxhash64("lang")}),
        "lot",
        n_batches,
    )
    fingerprint_router = CompressedPacketRouter(_FINGERPRINTS, "bucket", n_batches)
    pointer_router = CompressedPacketRouter(_POINTERS, "lot", n_batches)
    phrase_router = CompressedPacketRouter(_PHRASES, "bucket", n_batches)

    def fingerprint_ngrams(texts: pa.Table) -> pa.Table:
        batch = _NgramBatch(texts, max_words)
        return fingerprint_router.pack(batch.entries(n_batches), batch.number)

    def select_candidates(packets: pa.Table) -> pa.Table:
        candidates = _filter_frequent_entries(
            fingerprint_router.unpack(packets), min_count
        )
        return pointer_router.pack(candidates, packets["stop"][0].as_py())

    def resolve_phrases(texts: pa.Table, packets: pa.Table) -> pa.Table:
        batch = _NgramBatch(texts, max_words)
        return phrase_router.pack(
            batch.spelled_out(pointer_router.unpack(packets)), batch.number
        )

    def count_phrases(packets: pa.Table) -> pa.Table:
        totals = _sum_phrase_counts(phrase_router.unpack(packets)).select(
            ["name", "count"]
        )
        is_frequent = pc.greater_equal(totals["count"], min_count)
        return totals.filter(pc.or_(is_frequent, pc.ends_with(totals["name"], "\n")))

    fingerprint_buckets = fingerprint_router.deliver(
        batches.applyInArrow(fingerprint_ngrams, fingerprint_router.schema),
        on_relay=partial(_salt_hot_slots, min_count=min_count),
    )
    candidates = pointer_router.deliver(
        fingerprint_buckets.applyInArrow(select_candidates, pointer_router.schema)
    )
    phrase_buckets = phrase_router.deliver(
        batches.cogroup(candidates).applyInArrow(resolve_phrases, phrase_router.schema),
        on_relay=lambda entries, _: _sum_phrase_counts(entries),
    )
    phrase = substring_index("name", "\n", -1)
    phrase_counts = phrase_buckets.applyInArrow(
        count_phrases, "name STRING, count BIGINT"
    ).select(
        left("name", F.length("name") - F.length(phrase) - 1).alias("lang"),
        phrase.alias("phrase"),
        "count",
    )
    materialized = materialize(phrase_counts)
    release_materialized(duplicate_ids)
    return materialized


def _deduplicate_with_counts(texts: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Collapse duplicate rows and add a ``count``, so a heavily repeated row cannot skew a batch."""
    unique_rows = texts.join(duplicate_ids, "id", "left_anti").withColumn(
        "count", lit(1)
    )
    return unique_rows.union(
        texts.join(duplicate_ids, "id", "left_semi").groupBy(*texts.columns).count()
    )


def _salt_hot_slots(entries: pa.Table, buckets: range, min_count: int) -> pa.Table:
    """Once a slot has reached ``min_count``, spread its remaining entries across ``buckets``."""
    ordered = entries.sort_by([("bucket", "ascending"), ("slot", "ascending")])
    bucket_ids, slots, counts, batch_ids = (
        ordered[n].to_numpy() for n in ("bucket", "slot", "count", "lot")
    )
    run_offsets = arrays.run_offsets(bucket_ids, slots)
    prefix_sums = arrays.lengths_to_offsets(counts)
    preceding_counts = prefix_sums[:-1] - prefix_sums[run_offsets[:-1]].repeat(
        np.diff(run_offsets)
    )
    should_salt = (preceding_counts >= min_count) & (slots >= 0)
    target_buckets = np.where(
        should_salt, buckets.start + batch_ids % len(buckets), bucket_ids
    )
    return _with_columns(
        ordered, bucket=target_buckets, slot=np.where(should_salt, ~bucket_ids, slots)
    )


def _filter_frequent_entries(entries: pa.Table, min_count: int) -> pa.Table:
    """Keep entries in frequent slots, plus salted entries with their original bucket restored."""
    is_salted = entries["slot"].to_numpy() < 0
    unsalted = entries.filter(~is_salted)
    salted = entries.filter(is_salted)
    slots = unsalted["slot"].to_numpy()
    is_frequent = np.bincount(slots, unsalted["count"].to_numpy()) >= min_count
    restored = _with_columns(salted, bucket=~salted["slot"].to_numpy())
    return pa.concat_tables(
        [unsalted.filter(is_frequent[slots]), restored]
    ).combine_chunks()


def _sum_phrase_counts(phrases: pa.Table) -> pa.Table:
    totals = phrases.group_by(["bucket", "name"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return totals.rename_columns({"count_sum": "count"}).combine_chunks()


def _with_columns(entries: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(dict(zip(entries.column_names, entries.columns)) | columns)


class _NgramBatch:
    """A batch of tokenized texts. An n-gram pointer is ``max_words * start + length - 1``."""

    def __init__(self, texts: pa.Table, max_words: int):
        # Input order is nondeterministic, so sort to keep pointers consistent across both passes.
        self._rows = texts.sort_by(
            [(name, "ascending") for name in ("id", "lang", "text")]
        )
        self.number = texts["lot"][0].as_py()
        self._max_words = max_words
        data, self._byte_offsets = arrays.to_flat_bytes(self._rows["text"])
        self._folded = data.tobytes().translate(_FOLDED_BYTES)
        self._words = split_words(
            arrays.from_flat_bytes(self._folded, self._byte_offsets, pa.string())
        )
        self._owners = arrays.offsets_to_parent_indices(self._words.offsets)

    def entries(self, n_buckets: int) -> pa.Table:
        """Return `_FINGERPRINTS` entries for all n-grams, counting each occurrence exactly once."""
        is_continuation = self._continuations()
        starts = np.arange(len(self._owners))
        tables = []
        weights = self._rows["count"].to_numpy()[self._owners]
        for length in range(1, self._max_words + 1):
            fingerprints = self._fingerprints(starts, length)
            order = np.argsort(fingerprints)
            sorted_starts = starts[order]
            run_offsets = arrays.run_offsets(
                *[self._symbols[sorted_starts + i] for i in range(length)]
            )
            columns = {
                "lot": np.full(len(run_offsets) - 1, self.number, np.int32),
                "count": arrays.sums(weights[sorted_starts], run_offsets),
                "pointer": (
                    self._max_words * sorted_starts[run_offsets[:-1]] + length - 1
                ).astype(np.int32),
            }
            columns |= _to_bucket_and_slot(
                fingerprints[order[run_offsets[:-1]]], n_buckets
            )
            tables.append(pa.table(columns))
            starts = starts[is_continuation[starts + length]]
        return pa.concat_tables(tables).combine_chunks()

    def spelled_out(self, candidates: pa.Table) -> pa.Table:
        """Resolve candidate pointers to `_PHRASES` entries, adding each language's empty phrase."""
        starts, n_extra_words = np.divmod(
            candidates["pointer"].to_numpy().view(np.uint32), self._max_words
        )
        lengths = n_extra_words.astype(np.int64) + 1
        words = self._words.vocabulary.take(
            self._words.codes[arrays.concat_ranges(starts, lengths)]
        )
        phrases = pc.binary_join(
            arrays.to_list_array(arrays.lengths_to_offsets(lengths), words), " "
        )
        langs = self._rows["lang"].take(self._owners[starts])
        names = pc.binary_join_element_wise(langs, phrases, "\n")

        n_words = pc.multiply(self._rows["count"], self._words.counts())
        word_counts = pa.table({"lang": self._rows["lang"], "n": n_words})
        totals = word_counts.group_by("lang", use_threads=False).aggregate(
            [("n", "sum")]
        )
        empty_phrases = {
            "bucket": np.zeros(len(totals), np.int32),
            "count": totals["n_sum"],
            "name": pc.binary_join_element_wise(totals["lang"], "", "\n"),
        }
        resolved = candidates.select(["bucket", "count"]).append_column("name", names)
        return pa.concat_tables([pa.table(empty_phrases), resolved]).combine_chunks()

    def _continuations(self) -> np.ndarray:
        """Return a mask of the words that can continue a phrase, plus a trailing False sentinel."""
        data = np.frombuffer(self._folded, np.uint8)
        is_break = data == ord("\n")
        is_whitespace = is_break | (data == ord(" "))
        follows_whitespace = np.concatenate([[True], is_whitespace])
        follows_whitespace[self._byte_offsets] = True
        # One flag per token (a delimiter or the first byte of a word), in text order.
        token_is_break = is_break[is_break | ~is_whitespace & follows_whitespace[:-1]]
        is_continuation = np.append(~np.roll(token_is_break, 1)[~token_is_break], False)
        is_continuation[self._words.offsets] = False
        return is_continuation

    @cached_property
    def _symbols(self) -> np.ndarray:
        """An integer id per word that uniquely identifies its (language, word) pair."""
        lang_codes = (
            self._rows["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        return lang_codes.astype(np.int64)[self._owners] << 32 | self._words.codes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """The prefix sums of ``hash(word[i]) * base ** i``, and the inverse powers ``base ** -i``."""
        hashes = (
            self._words.hashes()
            ^ self._rows["salt"].to_numpy().view(np.uint64)[self._owners]
        )
        powers, inverse_powers = (
            _powers(pow(_BASE, sign, 2**64), len(hashes)) for sign in (1, -1)
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)]),
            inverse_powers,
        )

    def _fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        prefix_sums, inverse_powers = self._polynomial
        return (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[
            starts
        ]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _to_bucket_and_slot(
    fingerprints: np.ndarray, n_buckets: int
) -> dict[str, np.ndarray]:
    scaled = (fingerprints >> np.uint64(32)) * np.uint64(n_buckets)
    return {
        "bucket": (scaled >> np.uint64(32)).astype(np.int32),
        "slot": (scaled.astype(np.uint32) >> 32 - _SLOT_BITS).view(np.int32),
    }
