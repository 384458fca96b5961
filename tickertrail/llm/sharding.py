"""Shuffle documents uniformly into shards of exact sizes (Gustedt, 2003).

Sorting by a random key needs a sampling pass and still does not give the shard boundaries, so this
module fixes the boundaries up front. Under a uniform shuffle, the row counts sent from each input
partition to each shard follow a hypergeometric distribution, so this communication matrix is
sampled directly. Each partition then permutes its rows and distributes them according to its row
of the matrix, the data is exchanged once, and each receiver permutes the rows it received.

Shards are divided into ranges of consecutive slots so that no task has to process a whole shard.
Partitions and slot ranges each hold about sqrt(n) of the n rows. The matrix is never materialized:
it is sampled by recursively bisecting the partitions, and a task replays only the seeded draws on
the path to its own partitions. Rows are identified only by their position in the files, so
duplicate rows are distributed like any others and task retries are deterministic.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, row_number, xxhash64

from tickertrail.llm import arrays
from tickertrail.llm.frames import pack_rows, unpack_rows
from tickertrail.sources.scratch import materialize


def shard_documents(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Materialize any DataFrame to shared storage, then apply `shard_stored_documents`."""
    return shard_stored_documents(materialize(docs), n_shards, seed)


def shard_stored_documents(
    stored_df: DataFrame, n_shards: int, seed: int = 0
) -> DataFrame:
    """Assign each row of an unfiltered Parquet read a ``shard`` and a ``slot`` within that shard.

    Both are zero-based and contiguous. Shard sizes differ by at most one row, with the larger
    shards first, and every permutation of the rows is equally likely. The same files and ``seed``
    give the same result on any cluster.

    Column values are never inspected, so nulls, empty or very long texts and duplicate rows each
    take one slot. Existing columns with the output names are overwritten, and empty input returns
    an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    metadata = stored_df.metadataColumn("_metadata")
    packed_df = pack_rows(
        stored_df,
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    )
    file_keys, row_offsets = _file_offsets(packed_df)
    matrix = CommunicationMatrix(int(row_offsets[-1]), n_shards, seed)
    key_order = np.argsort(file_keys)
    n_tasks = int(stored_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @arrow_udf("position BIGINT, shard INT, first_slot BIGINT, task INT")
    def route_rows(file_key: pa.Array, row_index: pa.Array) -> pa.Array:
        file_ids = key_order[
            file_keys.searchsorted(file_key.to_numpy(), sorter=key_order)
        ]
        positions = row_offsets[file_ids] + row_index.to_numpy()
        range_ids = matrix.stretches_of(positions)
        return arrays.to_struct_array(
            {
                "position": positions,
                "shard": matrix.shards[range_ids],
                "first_slot": matrix.first_slots[range_ids],
                "task": (range_ids * n_tasks // len(matrix.sizes)).astype(np.int32),
            }
        )

    routed_df = packed_df.select(
        "row", route_rows(xxhash64("file"), "index").alias("to")
    ).select("row", "to.*")
    sort_keys = xxhash64(lit(seed), "position"), "position"
    range_window = Window.partitionBy("shard", "first_slot", "task").orderBy(*sort_keys)
    slot = col("first_slot") + row_number().over(range_window) - 1
    shuffled_df = routed_df.repartitionById(n_tasks, "task").withColumn("slot", slot)
    return unpack_rows(shuffled_df, shard=col("shard"), slot=col("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write unmodified sharding output to the new directory ``path`` without another shuffle.

    Reading the files of a ``shard=N`` partition in name order yields its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class CommunicationMatrix:
    """The number of rows that each input partition sends to each slot range of a shard."""

    def __init__(self, n_rows: int, n_shards: int, seed: int):
        self.partition_rows = max(1, math.isqrt(n_rows))
        self.n_partitions = -(-n_rows // self.partition_rows)
        self._seed = seed % 2**64

        ranges_per_shard = -(-self.partition_rows // n_shards)
        shard_sizes = (n_rows + np.arange(n_shards)[::-1]) // n_shards
        boundaries = (
            shard_sizes[:, None] * np.arange(ranges_per_shard + 1) // ranges_per_shard
        )
        # The shard, first slot and size of each slot range.
        self.shards = np.repeat(np.arange(n_shards, dtype=np.int32), ranges_per_shard)
        self.first_slots = boundaries[:, :-1].ravel()
        self.sizes = np.diff(boundaries).ravel()

    def lines(self, partitions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row counts per slot range for each of the sorted, distinct ``partitions``."""
        return self._split(partitions, 0, self.n_partitions, self.sizes)

    def stretches_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the destination slot range of each position after its partition is permuted."""
        partitions, local_indices = np.divmod(positions, self.partition_rows)
        unique_partitions = np.unique(partitions)
        range_ids = np.empty_like(positions)
        for partition, counts in zip(
            unique_partitions.tolist(), self.lines(unique_partitions)
        ):
            assignments = np.repeat(np.arange(len(counts)), counts)
            self._random(partition, partition + 1).shuffle(assignments)
            in_partition = partitions == partition
            range_ids[in_partition] = assignments[local_indices[in_partition]]
        return range_ids

    def _split(
        self, partitions: np.ndarray, low: int, high: int, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the matrix rows of ``partitions``, given the total counts for ``[low, high)``."""
        if not len(partitions):
            return
        if high - low == 1:
            yield counts
            return
        middle = (low + high) // 2
        left_counts = sample_hypergeometric(
            counts, (middle - low) * self.partition_rows, self._random(low, high)
        )
        yield from self._split(
            partitions[partitions < middle], low, middle, left_counts
        )
        yield from self._split(
            partitions[partitions >= middle], middle, high, counts - left_counts
        )

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([low, high, self._seed])


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample and return the number of items per category.

    NumPy's samplers are limited to a billion items. Instead, Bernoulli sampling picks a uniform
    subset of about ``sample_size`` items. The small surplus or shortfall is then removed or added
    uniformly at random, which keeps the subset uniform.
    """
    sample = rng.binomial(counts, sample_size / counts.sum())
    shortfall = sample_size - sample.sum()
    cumulative_counts = np.cumsum(counts - sample if shortfall > 0 else sample)
    categories = cumulative_counts.searchsorted(
        rng.choice(cumulative_counts[-1], abs(shortfall), replace=False), side="right"
    )
    return sample + np.sign(shortfall) * np.bincount(categories, minlength=len(counts))


def _file_offsets(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each file's path hash and the global offset of its first row, ordered by path.

    Collecting two numbers per file takes far less memory than Spark's own listing of those files.
    """
    counts_df = df.groupBy("file").agg(
        count("*").alias("n"), F.max("index").alias("last")
    )
    file_stats = (
        counts_df.orderBy("file").select(xxhash64("file"), "n", "last").toArrow()
    )
    file_keys, n_rows, last_index = (column.to_numpy() for column in file_stats.columns)
    if (n_rows != last_index + 1).any():
        raise ValueError("the rows are not those of whole files; use shard_documents")
    return file_keys, arrays.lengths_to_offsets(n_rows)
