"""Shuffle many small records by bundling them into one compressed row per sender and destination.

With one row per record, row overhead would be several times the payload. With very many
destinations, however, each sender has too few records per destination to bundle efficiently. In that
case the shuffle has two stages: each relay handles a subset of the destinations and merges the
records that many senders have for them.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidloom.llm.arrays import group_indices_by_key, take_records, iter_records

MESSAGE_SCHEMA = pa.schema(
    {
        "to": pa.int64(),
        "sender": pa.int64(),
        "item_bytes": pa.int32(),
        "body": pa.binary(),
    }
)
MAX_DIRECT_ADDRESSES = 8192

_ROUTING_HEADER_BYTES = 8
_RELAYED_BYTES_PER_STEP = 8 << 20


class RoutedRecords(NamedTuple):
    """Parallel arrays of records, their destination addresses and their senders."""

    items: np.ndarray
    addresses: np.ndarray
    senders: np.ndarray


@dataclass(frozen=True)
class Post:
    """A shuffle plan with `tasks` partitions and `relays` relays (0 for a direct shuffle)."""

    tasks: int
    relays: int

    @classmethod
    def serving(cls, n_destinations: int, n_tasks: int) -> "Post":
        """Create a shuffle plan for approximately `n_destinations` destinations."""
        return cls(
            n_tasks,
            math.isqrt(n_destinations) if n_destinations > MAX_DIRECT_ADDRESSES else 0,
        )

    def send(
        self, sender: int, destinations: np.ndarray, records: np.ndarray
    ) -> pa.Table:
        """Serialize records into messages routed to their destinations. Runs inside a task."""
        destinations = destinations.astype(np.int64)
        # Mix in the high bits to spread destinations that differ only in their partition id.
        next_hops = (
            (destinations + (destinations >> 33)) % self.relays
            if self.relays
            else destinations
        )
        return _serialize_bundles(
            sender,
            next_hops,
            RoutedRecords(records, destinations, np.full_like(destinations, sender)),
        )

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Shuffle the messages and group them by the destination column, `to`."""
        if self.relays:
            salt = F.pmod(F.hash("sender"), F.lit(math.ceil(self.tasks / self.relays)))
            partitioned = messages.repartition(self.tasks, "to", salt)
            sorted_messages = partitioned.sortWithinPartitions("to", "item_bytes")
            messages = sorted_messages.mapInArrow(
                _relay_messages, from_arrow_schema(MESSAGE_SCHEMA)
            )
        # Compressed rows are small but expensive to process, so their partitions must not be coalesced.
        return messages.repartition(self.tasks, "to").groupBy("to")


def deserialize_messages(messages: pa.Table, record_dtype: np.dtype) -> RoutedRecords:
    """Decompress and deserialize all records in the shuffled messages. Runs inside a task."""
    payloads = map(
        zstandard.ZstdDecompressor().decompress, messages["body"].to_pylist()
    )
    return _deserialize_bundles(payloads, record_dtype)


def _serialize_bundles(
    sender: int, next_hops: np.ndarray, records: RoutedRecords
) -> pa.Table:
    compress = zstandard.ZstdCompressor().compress
    payloads = {
        next_hop: compress(
            b"".join(take_records(column, indices).tobytes() for column in records)
        )
        for next_hop, indices in group_indices_by_key(next_hops)
    }
    constant_cols = (
        [value] * len(payloads) for value in (sender, records.items.itemsize)
    )
    return pa.table(
        [list(payloads), *constant_cols, list(payloads.values())], schema=MESSAGE_SCHEMA
    )


def _deserialize_bundles(
    payloads: Iterable[bytes], record_dtype: np.dtype
) -> RoutedRecords:
    records = bytearray()
    destinations = bytearray()
    senders = bytearray()
    for payload in payloads:
        routing_col_bytes = (
            len(payload)
            // (record_dtype.itemsize + 2 * _ROUTING_HEADER_BYTES)
            * _ROUTING_HEADER_BYTES
        )
        records += payload[: -2 * routing_col_bytes]
        destinations += payload[-2 * routing_col_bytes : -routing_col_bytes]
        senders += payload[-routing_col_bytes:]
    return RoutedRecords(
        *map(
            np.frombuffer,
            (records, destinations, senders),
            (record_dtype, np.int64, np.int64),
        )
    )


def _relay_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (relay, record_bytes), messages in groupby(
        iter_records(batches), itemgetter("to", "item_bytes")
    ):
        record_dtype = np.dtype((np.void, record_bytes))
        while len(
            (
                records := _deserialize_bundles(
                    _decompress_next_chunk(messages), record_dtype
                )
            ).items
        ):
            yield from _serialize_bundles(
                relay, records.addresses, records
            ).to_batches()


def _decompress_next_chunk(messages: Iterator[dict]) -> Iterator[bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed_bytes = 0
    while decompressed_bytes < _RELAYED_BYTES_PER_STEP and (
        message := next(messages, None)
    ):
        payload = decompress(message["body"])
        decompressed_bytes += len(payload)
        yield payload
