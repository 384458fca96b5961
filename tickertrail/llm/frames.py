"""Helpers for running vectorised Arrow code on document DataFrames."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tickertrail.llm import arrays
from tickertrail.sources.scratch import materialize

# Join key for per-row results. The text hash distinguishes rows with the same id but different text.
ROW_KEY = ["doc_id", "text_key"]


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def row_key_columns() -> list[Column]:
    """Return the expressions for the `ROW_KEY` columns of a document DataFrame."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `ROW_KEY` and ``text`` for documents with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        *row_key_columns(), sanitized_text().alias("text")
    )


class DistinctRows:
    """Deduplicates the output of `select_texts_with_id` and exposes it as ``texts``.

    Duplicate rows hash to the same partition, so they would skew one task and fan out in every join
    on `ROW_KEY`. Only rows with a duplicate id are compared, and no other text is shuffled.
    """

    def __init__(self, docs: DataFrame):
        rows = select_texts_with_id(docs)
        self._shared_ids = materialize(
            rows.groupBy("doc_id").count().filter("count > 1")
        )
        self._sharing = rows.join(self._shared_ids, "doc_id", "left_semi")
        self.texts = self._unshared(rows).unionByName(
            materialize(self._sharing.distinct())
        )

    def for_every_row(self, results: DataFrame) -> DataFrame:
        """Expand ``results`` computed on ``texts`` to one copy per original row, matching on `ROW_KEY`."""
        expanded = self._sharing.select(*ROW_KEY).join(results, ROW_KEY)
        return self._unshared(results).unionByName(expanded)

    def _unshared(self, df: DataFrame) -> DataFrame:
        return df.join(self._shared_ids, "doc_id", "left_anti")


def make_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Callable:
    """Create an Arrow UDF that applies ``func`` to a text column one slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in arrays.iter_slices(texts)])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and nest the input row in the struct ``row`` to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_rows(packed: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns nested by `pack_rows` and add ``outputs``, replacing any with the same name."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in outputs.items()}
    return packed.select(*columns.values())


def join_findings(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack ``docs`` with `pack_rows` and left join ``results`` on `ROW_KEY`.

    Results grow with the corpus, so the merge hint prevents a broadcast and keeps the plan the same
    at any size.
    """
    return pack_rows(docs, *row_key_columns()).join(
        results.hint("merge"), ROW_KEY, "left"
    )


def map_groups(
    df: DataFrame,
    group_column: str,
    func: Callable[[Iterator[pa.Table]], Iterable],
    output_schema: str,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator of per-group tables; it yields record batches.

    Unlike ``applyInArrow``, this has almost no per-group overhead and lets small groups be processed
    together. ``group_column`` must be an integer column, and the caller must bound the group size.
    """
    ordered = df.repartition(group_column).sortWithinPartitions(group_column)
    return ordered.mapInArrow(
        lambda batches: func(_iter_complete_groups(batches, group_column)),
        output_schema,
    )


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], group_column: str
) -> Iterator[pa.Table]:
    chunks, current_key = [], None
    for batch in batches:
        keys = batch[group_column].to_numpy()
        offsets = arrays.run_offsets(keys).tolist()
        for start, end in zip(offsets, offsets[1:]):
            if chunks and keys[start] != current_key:
                yield pa.Table.from_batches(chunks)
                chunks = []
            current_key = keys[start]
            chunks.append(batch.slice(start, end - start))
    if chunks:
        yield pa.Table.from_batches(chunks)
