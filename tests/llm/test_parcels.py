from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coachyard.llm.parcels import MessageCodec, compute_relay_group_size
from coachyard.llm.workers import ship_package
from tests.support import to_tuples


@pytest.mark.parametrize(("parts", "max_direct"), [(10, 10), (10, 1), (25_000_000, 1)])
def test_delivers_each_record_exactly_once_with_its_sender(spark, parts, max_direct):
    ship_package(spark)
    codec = MessageCodec(
        compute_relay_group_size(parts, max_direct), with_content=True, value="<i8"
    )
    rng = np.random.default_rng(0)
    peers = np.append(rng.integers(parts, size=6), [0, parts - 2, parts - 1]).astype(
        np.int32
    )
    sent, packed = Counter(), []
    for sender in peers.tolist():
        destinations, values = rng.choice(peers, 40), rng.integers(-5, 5, 40)
        contents = [b"x" * value for value in values.tolist()]
        sent.update(
            zip(
                [sender] * 40,
                destinations.tolist(),
                values.tolist(),
                contents,
                strict=True,
            )
        )
        packed.append(
            codec.pack(sender, destinations, value=values, content=pa.array(contents))
        )

    def unpack_messages(messages):
        fields = codec.unpack(messages)
        return pa.table(
            {
                "sender": fields["sender"],
                "destination": pa.repeat(messages["to"][0], len(fields["value"])),
                "value": fields["value"],
                "content": fields["content"].cast(pa.binary()),
            }
        )

    received = codec.deliver(
        spark.createDataFrame(pa.concat_tables(packed))
    ).applyInArrow(
        unpack_messages, "sender int, destination int, value long, content binary"
    )
    assert Counter((*row[:3], bytes(row[3])) for row in to_tuples(received)) == sent


def test_records_stay_batched_when_destinations_outnumber_records():
    num_partitions = 25_000_000
    rng = np.random.default_rng(0)
    destinations = rng.integers(num_partitions, size=300_000, dtype=np.int32)
    tags = rng.integers(2**31, size=len(destinations))
    packed = MessageCodec(
        compute_relay_group_size(num_partitions, 1 << 15), tag="<i4"
    ).pack(7, destinations, tag=tags)
    assert packed.num_rows == 5000
    assert packed.nbytes < 7 * len(destinations)
