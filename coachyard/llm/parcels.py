"""Shuffle small records by batching them into one compressed message per destination.

Storing a record of a few bytes as its own Spark row costs several times its size. With very many
destinations, a sender has barely one record for each, so batching alone no longer helps. Senders
and destinations are then split into relay groups, and one relay per pair of groups rebatches the
records sent between them. For ``n`` partitions this takes ``2 * n ** 1.5`` messages instead of
``n ** 2``, and each relay handles about as much data as a single destination.
"""

from __future__ import annotations

from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from coachyard.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
)

MESSAGE_SCHEMA = "`to` int, sender int, records int, payload binary"
_ARROW_SCHEMA = pa.schema(
    {
        "to": pa.int32(),
        "sender": pa.int32(),
        "records": pa.int32(),
        "payload": pa.binary(),
    }
)
EMPTY_MESSAGES = _ARROW_SCHEMA.empty_table()


def compute_relay_group_size(num_partitions: int, max_direct_partitions: int) -> int:
    """Return the number of partitions per relay group, or 1 if no relay is needed."""
    return (
        1 if num_partitions <= max_direct_partitions else isqrt(num_partitions - 1) + 1
    )


class MessageCodec:
    """Codec for records of fixed-width NumPy ``fields`` and an optional short binary ``content``.

    Payloads are byte-transposed for better compression: the first byte of every record, then the
    second, and so on, followed by the contents. If ``relay_group_size`` is above 1, a message
    identifies one endpoint only by its relay group, and each record stores that endpoint's index
    within the group as ``peer``.
    """

    def __init__(
        self, relay_group_size: int, with_content: bool = False, **fields: str
    ):
        self._district = relay_group_size
        self._with_content = with_content
        if relay_group_size > 1:
            fields["peer"] = np.min_scalar_type(relay_group_size - 1).str
        if with_content:
            fields["content_size"] = "<u2"
        self._record = np.dtype(list(fields.items()))

    def pack(
        self, sender: int, to: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Table:
        """Encode records from ``sender`` into messages routed by each record's destination ``to``."""
        if self._district > 1:
            to, fields["peer"] = np.divmod(to, self._district)
        return self._pack(sender, to, **fields)

    def deliver(self, messages_df: DataFrame) -> GroupedData:
        """Group messages from all senders by destination ``to``, relaying them first if needed."""
        if self._district > 1:
            messages_df = (
                messages_df.withColumn("origin", expr(f"sender DIV {self._district}"))
                .groupBy("origin", "to")
                .applyInArrow(lambda messages: self._relay(messages), MESSAGE_SCHEMA)
            )
        return messages_df.groupBy("to")

    def unpack(self, messages: pa.Table) -> dict[str, np.ndarray | pa.Array]:
        """Decode messages into arrays by field name, including ``sender`` and any ``content``."""
        fields = self._unpack(messages)
        if self._district > 1:
            fields["sender"] = fields["sender"] * self._district + fields.pop("peer")
        return fields

    def _relay(self, messages: pa.Table) -> pa.Table:
        fields = self._unpack(messages)
        to = messages["to"][0].as_py() * self._district + fields["peer"].astype(
            np.int32
        )
        fields["peer"] = fields.pop("sender") % self._district
        return self._pack(messages["origin"][0].as_py(), to, **fields)

    def _pack(
        self,
        sender: int,
        to: np.ndarray,
        content: pa.Array | None = None,
        **fields: np.ndarray,
    ) -> pa.Table:
        order = np.argsort(
            to.astype(np.min_scalar_type(to.max(initial=0))), kind="stable"
        )
        records = np.zeros(len(order), self._record)
        for name, values in fields.items():
            records[name] = values[order]
        data, data_offsets = np.zeros(0, np.uint8), np.zeros(len(order) + 1, np.int64)
        if self._with_content:
            data, data_offsets = flatten_bytes(content.take(order))
            records["content_size"] = np.diff(data_offsets)
        byte_planes = records.view(np.uint8).reshape(-1, self._record.itemsize).T
        offsets = run_offsets(to[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(
                byte_planes[:, start:end].tobytes()
                + data[data_offsets[start] : data_offsets[end]].tobytes()
            )
            for start, end in pairwise(offsets.tolist())
        ]
        columns = [
            to[order[offsets[:-1]]],
            [sender] * len(payloads),
            np.diff(offsets),
            payloads,
        ]
        return pa.table(columns, schema=_ARROW_SCHEMA)

    def _unpack(self, messages: pa.Table) -> dict[str, np.ndarray | pa.Array]:
        counts = messages["records"].to_numpy()
        record_size = self._record.itemsize
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = [np.zeros((record_size, 0), np.uint8)]
        contents = [np.zeros(0, np.uint8)]
        for count, payload in zip(
            counts.tolist(), messages["payload"].to_pylist(), strict=True
        ):
            data = np.frombuffer(decompress(payload), np.uint8)
            byte_planes.append(data[: record_size * count].reshape(record_size, count))
            contents.append(data[record_size * count :])
        records = np.hstack(byte_planes).T.ravel().view(self._record)
        fields = {name: records[name].copy() for name in self._record.names}
        if self._with_content:
            offsets = lengths_to_offsets(fields.pop("content_size"))
            fields["content"] = binary_array(np.concatenate(contents), offsets)
        return fields | {"sender": np.repeat(messages["sender"].to_numpy(), counts)}
