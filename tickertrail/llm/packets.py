"""Shuffle many tiny entries as packed arrays, since Spark's per-row overhead far exceeds an entry.

Each of ``n`` senders has entries for each of ``n`` addresses. With one row (packet) per sender and
address, each row would hold a single entry once ``n`` is large. So beyond a few thousand addresses,
a packet covers a range of addresses, and a further shuffle repartitions packets into finer ranges.
"""

from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from tickertrail.llm import arrays

# Maximum number of packets that one sender's entries are split into.
MAX_FAN_OUT = 2_048
_HEADER = ["stop", "sender", "size"]
# Maps each SQL type to the Arrow type and Parquet encoding used for compressed fields.
_CODINGS = {
    "INT": (pa.int32(), "DELTA_BINARY_PACKED"),
    "BIGINT": (pa.int64(), "DELTA_BINARY_PACKED"),
    "STRING": (pa.string(), "DELTA_LENGTH_BYTE_ARRAY"),
}

EntryArrays = dict[str, np.ndarray]


class PacketRouter(NamedTuple):
    """Route entries with schema ``fields`` by their ``address`` field, which is in ``[0, n)``."""

    fields: Mapping[str, str]
    address: str
    n: int

    @property
    def schema(self) -> str:
        """The packet schema as a DDL string."""
        array_columns = [
            f"{name} ARRAY<{sql_type}>" for name, sql_type in self.fields.items()
        ]
        return ", ".join([*[f"{name} INT" for name in _HEADER], *array_columns])

    def pack(self, entries: EntryArrays, sender: int, hop: int = 0) -> pa.Table:
        """Pack the entries into one packet per destination address range."""
        range_ids = entries[self.address] // self._range_widths()[hop]
        if (range_ids[1:] < range_ids[:-1]).any():
            order = np.argsort(range_ids, kind="stable")
            range_ids, entries = range_ids[order], {
                name: entries[name][order] for name in self.fields
            }
        offsets = arrays.run_offsets(range_ids)
        header = (
            range_ids[offsets[:-1]],
            np.full(len(offsets) - 1, sender),
            np.diff(offsets),
        )
        return pa.table(
            {name: values.astype(np.int32) for name, values in zip(_HEADER, header)}
            | {name: _compact_lists(offsets, entries[name]) for name in self.fields}
        )

    def unpack(self, packets: pa.Table) -> EntryArrays:
        """Unpack packets into one flat array per field."""
        sizes, entries = packets["size"].to_numpy(), {}
        for name in self.fields:
            values = pc.list_flatten(packets[name]).to_numpy()
            lengths = pc.list_value_length(packets[name]).to_numpy()
            is_full = np.array_equal(lengths, sizes)
            entries[name] = (
                values if is_full else values.repeat((sizes // lengths).repeat(lengths))
            )
        return entries

    def deliver(
        self, packets: DataFrame, on_relay: Callable | None = None
    ) -> GroupedData:
        """Shuffle the packets to their destinations and group them by address.

        ``on_relay`` is called with each relay's entries and address range, and returns the entries
        to forward. It may pre-aggregate them or reassign them to other addresses in that range.
        """
        for hop in range(1, len(self._range_widths())):
            packets = self._relay(packets, hop, on_relay)
        return group_round_robin(packets, "stop", self.n)

    def _relay(
        self, packets: DataFrame, hop: int, on_relay: Callable | None
    ) -> DataFrame:
        """Run one intermediate shuffle that splits packets into finer address ranges.

        A relay's fan-in equals its fan-out, so it holds about as much data as a single sender.
        """

        def repack(group: pa.Table) -> pa.Table:
            entries = self.unpack(group)
            if on_relay:
                range_id = group["stop"][0].as_py()
                width = self._range_widths()[hop - 1]
                entries = on_relay(
                    entries, range(self.n)[range_id * width : (range_id + 1) * width]
                )
            return self.pack(entries, group["sender"][0].as_py(), hop)

        relay_id = (col("sender") / self._range_widths()[-2]).cast("int")
        relay_groups = packets.withColumn("sender", relay_id).groupBy("stop", "sender")
        return relay_groups.applyInArrow(repack, self.schema)

    def _range_widths(self) -> list[int]:
        """Return the number of addresses per packet at each hop: descending powers of the fan-out."""
        n_hops = 1
        while MAX_FAN_OUT**n_hops < self.n:
            n_hops += 1
        fan_out = int(np.ceil(self.n ** (1 / n_hops)))
        return [fan_out**power for power in reversed(range(n_hops))]


class CompressedPacketRouter(PacketRouter):
    """A `PacketRouter` that serializes packets as small Parquet files, for mostly sorted entries.

    Delta encoding reduces a sorted or constant field to a few bits, and Spark shuffles the payload
    as opaque bytes. Fields are ``INT``, ``BIGINT`` or ``STRING``, and entries are Arrow tables.
    """

    @property
    def schema(self) -> str:
        """The packet schema as a DDL string."""
        return "stop INT, sender INT, data BINARY"

    def pack(self, entries: pa.Table, sender: int, hop: int = 0) -> pa.Table:
        """Pack the entries into one packet per destination address range."""
        range_ids = entries[self.address].to_numpy() // self._range_widths()[hop]
        order = np.argsort(range_ids, kind="stable")
        offsets = arrays.run_offsets(range_ids[order])
        payloads = [
            self._encoded(entries.take(order[start:end]))
            for start, end in pairwise(offsets)
        ]
        return pa.table(
            {
                "stop": range_ids[order[offsets[:-1]]],
                "sender": np.full(len(payloads), sender, np.int32),
                "data": pa.array(payloads, pa.binary()),
            }
        )

    def unpack(self, packets: pa.Table) -> pa.Table:
        """Deserialize packets into a single table of entries."""
        entry_schema = pa.schema(
            {name: _CODINGS[sql_type][0] for name, sql_type in self.fields.items()}
        )
        files = (
            pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            for payload in packets["data"]
        )
        tables = [file.read(use_threads=False) for file in files]
        return pa.concat_tables([entry_schema.empty_table(), *tables]).combine_chunks()

    def _encoded(self, entries: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(
            entries.select(list(self.fields)),
            sink,
            column_encoding={
                name: _CODINGS[sql_type][1] for name, sql_type in self.fields.items()
            },
            compression="zstd",
            use_dictionary=False,
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()


def group_round_robin(df: DataFrame, key_col: str, n: int) -> GroupedData:
    """Group by an integer key in ``[0, n)``. Unlike hash partitioning, this spreads keys evenly."""
    n_partitions = min(n, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionById(n_partitions, key_col).groupBy(key_col)


def _compact_lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split the values into lists, storing just one value per list if every list is constant."""
    first_values = values[offsets[:-1]]
    if np.array_equal(first_values.repeat(np.diff(offsets)), values):
        return arrays.to_list_array(np.arange(len(offsets)), first_values)
    return arrays.to_list_array(offsets, values)
