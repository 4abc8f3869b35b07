"""Pack many small fixed-width records into a few Spark rows for shuffling.

Each task emits one packet per bucket for which it has records. Packets are byte-transposed: the
first byte of every record, then the second and so on, so unused high bytes compress well in the
shuffle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.llm.arrays import mix, run_starts

PACKET_SCHEMA = "bucket int, packet binary"


def pack(records: np.ndarray, keys: np.ndarray, buckets: int) -> pa.Table:
    """Hash-partition records by their 64-bit ``keys`` into one packet per non-empty bucket."""
    bucket_ids = (mix(keys) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    starts = run_starts(bucket_ids).tolist()
    byte_planes = records.take(order).view(np.uint8).reshape(-1, records.itemsize).T
    # Copying a strided view first is several times faster than serialising it directly.
    packets = [
        byte_planes[:, a:b].copy().tobytes()
        for a, b in zip(starts, [*starts[1:], None])
    ]
    return pa.table(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def apply_per_bucket(
    packets: DataFrame,
    record_dtype: np.dtype,
    func: Callable[[int, np.ndarray], pa.Table],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Group packets by bucket and call ``func`` with each bucket's id and unpacked records."""

    def unpack_and_apply(group: pa.Table) -> pa.Table:
        byte_planes = [
            np.frombuffer(packet.as_buffer(), np.uint8).reshape(
                record_dtype.itemsize, -1
            )
            for packet in group["packet"]
        ]
        records = np.concatenate(byte_planes, axis=1).T.ravel().view(record_dtype)
        return func(group["bucket"][0].as_py(), records)

    return packets.groupBy("bucket").applyInArrow(unpack_and_apply, schema)
