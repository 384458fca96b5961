"""Convert conversations into ChatML token sequences with loss masks.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. The role and text are tokenized
separately and the two markers are inserted as reserved ids, so no token crosses a mask boundary and
input text cannot inject a marker. Texts are also escaped, so the same holds for the formatted string.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertrail.llm import arrays
from tickertrail.llm.frames import sanitized_text
from tickertrail.llm.vocabulary import Vocabulary
from tickertrail.operators.joins import salted_join
from tickertrail.operators.running import with_running_aggregates, running_sum
from tickertrail.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Part size that keeps tasks small while splitting only the longest conversations.
PART_CHARS = 1 << 18
_TURN_ORDER = ["turn", "role", "text"]
_SEGMENTS_PER_TURN = 6
_SEQUENCES_SCHEMA = """
    conv_id BIGINT, is_whole BOOLEAN, part BIGINT, formatted STRING,
    input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>
"""
_COUNT_COLUMNS = [
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_tokens",
    "n_loss_tokens",
]
_DIGESTS_SCHEMA = """
    conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT, n_tokens BIGINT, n_loss_tokens BIGINT
"""
# Maps each digest column to the column that holds its source text until the parts are merged.
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "trained"}
_DECODED_SCHEMA = f"{_DIGESTS_SCHEMA}, part BIGINT, transcript STRING, trained STRING"


def escape(text: str) -> str:
    """Insert a backslash into every ``<|``, adding one more if it is already escaped."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    trained_roles: Sequence[str] = ("assistant",),
    part_chars: int | None = None,
) -> DataFrame:
    """Aggregate turns into rows of ``conv_id``, ``formatted``, ``input_ids`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The markers use the first two ids
    after the vocabulary. The mask covers the text and end marker of each turn in ``trained_roles``.

    Each conversation becomes one row, which must fit in a task's memory. If ``part_chars`` is set,
    longer conversations are split across tasks: they have ``is_whole`` false and one row per
    ``part``, holding the turns that start in the same block of ``part_chars`` characters. A turn is
    never split.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    normalized = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn"),
        sanitized_text("role").alias("role"),
        sanitized_text().alias("text"),
    )
    ordered = (
        (
            _assign_single_part(normalized)
            if part_chars is None
            else _assign_parts(normalized, part_chars)
        )
        .select("conversation.conv_id", "is_whole", "part", *_TURN_ORDER)
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", *_TURN_ORDER)
    )

    def encode_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        key_columns = ["conv_id", "is_whole", "part"]
        for key, group in groupby(_iter_dicts(batches), itemgetter(*key_columns)):
            part_turns = [(turn["role"], turn["text"]) for turn in group]
            yield dict(zip(key_columns, key)) | _encode_turns(
                part_turns, vocabulary, trained_roles
            )

    return _map_to_rows(ordered, encode_parts, _SEQUENCES_SCHEMA)


def decode_turns(
    input_ids: Sequence[int], vocabulary: Vocabulary
) -> list[tuple[str, str]]:
    """Decode one row of `format_conversations` back into its (role, text) pairs."""
    ids = np.asarray(input_ids)
    starts, ends = (
        np.flatnonzero(ids == vocabulary.size + marker) for marker in (0, 1)
    )
    bodies = (
        vocabulary.decode(ids[start + 1 : end].tolist())
        for start, end in zip(starts, ends)
    )
    escaped_turns = (body.split("\n", 1) for body in bodies)
    return [(_unescape_role(role), unescape(text)) for role, text in escaped_turns]


def decode_trained_texts(
    input_ids: Sequence[int], loss_mask: Sequence[bool], vocabulary: Vocabulary
) -> list[str]:
    """Return the unescaped text of each span covered by the loss mask."""
    ids = np.asarray(input_ids)
    is_text = np.asarray(loss_mask) & (ids < vocabulary.size)
    spans = np.flatnonzero(np.diff(is_text, prepend=False, append=False)).reshape(-1, 2)
    return [
        unescape(vocabulary.decode(ids[start:end].tolist())) for start, end in spans
    ]


def audit_sequences(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the output of `format_conversations` into counts and digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the concatenated trained texts. Compare these with the source to verify that a trainer
    will see exactly the intended content. Text is shuffled only for split conversations, whose
    parts are hashed incrementally.
    """
    decoded = _map_to_rows(
        sequences, partial(_decode_sequences, vocabulary=vocabulary), _DECODED_SCHEMA
    )
    ordered = decoded.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return _map_to_rows(ordered, _merge_parts, _DIGESTS_SCHEMA)


def _escape_role(role: str) -> str:
    """Escape a role and percent-encode its newlines, since the first newline terminates the role."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _format_turn(role: str, text: str) -> str:
    return f"{TURN_START}{role}\n{text}{TURN_END}\n"


def _iter_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _map_to_rows(df: DataFrame, func: Callable, output_schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields rows, buffering them into size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_chars = [], 0
        for row in func(batches):
            buffer.append(row)
            n_chars += sum(
                len(value) for value in row.values() if isinstance(value, str)
            )
            if n_chars >= arrays.SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, output_schema)


def _assign_single_part(turns: DataFrame) -> DataFrame:
    return turns.withColumns({"is_whole": lit(True), "part": lit(0).cast("bigint")})


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Assign part numbers to long conversations using a distributed running sum of turn lengths."""
    turn_chars = (
        length("role").cast("bigint") + length("text") + len(_format_turn("", ""))
    )
    sizes = turns.groupBy("conversation").agg(F.sum(turn_chars).alias("n_chars"))
    long_conversations = materialize(
        sizes.where(col("n_chars") > part_chars).drop("n_chars")
    )
    long_turns, short_turns = (
        salted_join(turns, long_conversations, ["conversation"], _TURN_ORDER, how)
        for how in ("left_semi", "left_anti")
    )
    ordered = long_turns.orderBy("conversation", *_TURN_ORDER)
    range_partitioned = materialize(ordered.withColumn("range", spark_partition_id()))
    with_offsets = with_running_aggregates(
        range_partitioned,
        ["conversation"],
        col("range"),
        _TURN_ORDER,
        before=running_sum(turn_chars),
    )
    part_columns = {"is_whole": lit(False), "part": expr(f"before DIV {part_chars}")}
    return (
        with_offsets.withColumns(part_columns)
        .drop("range", "before")
        .unionByName(_assign_single_part(short_turns))
    )


def _encode_turns(
    turns: list[tuple[str, str]], vocabulary: Vocabulary, trained_roles: Sequence[str]
) -> dict:
    escaped = [(_escape_role(role), escape(text)) for role, text in turns]
    encode = vocabulary.encode
    start_ids = [vocabulary.size]
    end_ids = [vocabulary.size + 1]
    newline_ids = encode("\n")
    segments = [
        segment
        for role, text in escaped
        for segment in (
            start_ids,
            encode(role),
            newline_ids,
            encode(text),
            end_ids,
            newline_ids,
        )
    ]

    # Build the mask as a cumulative sum: +1 where a trained text starts, -1 after its end marker.
    offsets = arrays.lengths_to_offsets([len(segment) for segment in segments])
    trained_starts = _SEGMENTS_PER_TURN * np.flatnonzero(
        [role in trained_roles for role, _ in turns]
    )
    mask_deltas = np.zeros(offsets[-1], np.int8)
    (
        mask_deltas[offsets[trained_starts + 3]],
        mask_deltas[offsets[trained_starts + 5]],
    ) = (1, -1)
    return {
        "formatted": "".join(_format_turn(role, text) for role, text in escaped),
        "input_ids": np.fromiter(chain.from_iterable(segments), np.int32),
        "loss_mask": np.cumsum(mask_deltas, dtype=np.int8) > 0,
    }


def _decode_sequences(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[dict]:
    for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
        ids, mask = (
            np.asarray(row[name].values) for name in ("input_ids", "loss_mask")
        )
        turns = decode_turns(ids, vocabulary)
        trained_text = "".join(decode_trained_texts(ids, mask, vocabulary))
        decoded = {name: row[name].as_py() for name in ("conv_id", "part")} | {
            "transcript": "".join(f"{role}\n{text}\n" for role, text in turns),
            "trained": trained_text,
            "n_turns": len(turns),
            "loss_chars": len(trained_text),
            "formatted_chars": len(row["formatted"].as_py()),
            "n_tokens": len(ids),
            "n_loss_tokens": int(mask.sum()),
        }
        yield _compute_digests([decoded]) if row["is_whole"].as_py() else decoded


def _merge_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for (_, digest), rows in groupby(
        _iter_dicts(batches), itemgetter("conv_id", "turns_sha256")
    ):
        yield next(rows) if digest else _compute_digests(rows)


def _compute_digests(parts: Iterable[dict]) -> dict:
    hashers, totals = {
        name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
    }, dict.fromkeys(_COUNT_COLUMNS, 0)
    for part in parts:
        for name, source_column in _DIGEST_SOURCE_COLUMNS.items():
            hashers[name].update(part[source_column].encode())
        totals = {name: totals[name] + part[name] for name in _COUNT_COLUMNS}
        totals["conv_id"] = part["conv_id"]
    return totals | {name: hasher.hexdigest() for name, hasher in hashers.items()}
