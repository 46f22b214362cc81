"""Shuffle a few bytes per word of a corpus without the overhead of one Spark row per record.

Each task packs records with the same destination into one binary value (a parcel), and Spark shuffles the parcels.
``doc_id`` is delta-encoded and the records are transposed into byte planes before compression, which leaves little
more than the incompressible hash bits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData

from tallyhouse.llm.arrays import counts_to_offsets, runs
from tallyhouse.operators.sizing import get_shuffle_partitions

PARCELS_SCHEMA = "address bigint, count bigint, records binary"

# Multiplier and modulus of the Lehmer random number generator.
_MULTIPLIER, _MODULUS = 48271, 2**31 - 1


def bucket_of_id[Ids: (np.ndarray, Column)](ids: Ids, buckets: int) -> Ids:
    """Hash integer ids into buckets, with identical results in NumPy and Spark."""
    return (ids % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % buckets


@dataclass(frozen=True)
class ShuffleCapacity:
    """Per-task shuffle sizing: the target number of records in memory and the maximum number of destinations."""

    records: int = 1_000_000
    fan_out: int = 2048

    def buckets(self, df: DataFrame, num_records: int) -> int:
        """Return a bucket count that fits ``num_records`` and uses all shuffle partitions unless buckets would be tiny.

        Buckets exchange data all-to-all, so more buckets also means more and smaller parcels.
        """
        return max(
            min(2 * get_shuffle_partitions(df), 16 * num_records // self.records),
            num_records // self.records + 1,
        )


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records of one type to the bucket given by their ``bucket`` field.

    With more buckets than ``fan_out``, parcels would shrink to single records, so the shuffle runs in several stages,
    each narrowing the bucket range. ``combine`` optionally pre-aggregates the records before each stage.
    """

    fields: dict[str, str]
    buckets: int
    fan_out: int
    combine: Callable[[np.ndarray], np.ndarray] | None = None

    @property
    def dtype(self) -> np.dtype:
        """The structured NumPy dtype of a record."""
        return np.dtype([("bucket", "u4"), *self.fields.items()])

    def send(self, **columns: np.ndarray | int) -> pa.RecordBatch:
        """Build records from the given columns and pack them into parcels for the first shuffle stage."""
        records = np.empty(len(columns["bucket"]), self.dtype)
        for name in self.dtype.names:
            records[name] = columns[name]
        return self._pack(records, self._spans()[0], TaskContext.get().partitionId())

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Run any intermediate shuffle stages and group the parcels by destination bucket."""
        for span in self._spans()[1:]:
            parcels = self._relay(parcels, span)
        return parcels.groupBy("address")

    def unpack(self, parcels: pa.Table) -> np.ndarray:
        """Decompress and decode parcels into a structured array of records."""
        offsets = counts_to_offsets(parcels["count"].to_numpy())
        codec = pa.Codec("zstd")
        record_size = self.dtype.itemsize
        records = np.empty(offsets[-1], self.dtype)
        record_bytes = records.view(np.uint8).reshape(-1, record_size)
        doc_ids = records["doc_id"]
        for parcel, (start, end) in zip(
            parcels["records"], pairwise(offsets.tolist()), strict=True
        ):
            byte_planes = codec.decompress(
                parcel.as_buffer(), (end - start) * record_size
            )
            record_bytes[start:end] = (
                np.frombuffer(byte_planes, np.uint8).reshape(record_size, -1).T
            )
            np.cumsum(doc_ids[start:end], out=doc_ids[start:end])
        return records

    def _spans(self) -> list[int]:
        """Return the number of buckets an address covers after each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _relay(self, parcels: DataFrame, span: int) -> DataFrame:
        def repack(group: pa.Table) -> pa.Table:
            return pa.table(
                self._pack(self.unpack(group), span, group["address"][0].as_py())
            )

        return parcels.groupBy("address").applyInArrow(repack, PARCELS_SCHEMA)

    def _pack(self, records: np.ndarray, span: int, source_id: int) -> pa.RecordBatch:
        if self.combine:
            records = self.combine(records)
        range_ids = (records["bucket"] // span).astype(
            np.min_scalar_type(self.buckets // span)
        )
        order = np.argsort(range_ids, kind="stable")
        starts, counts = runs(range_ids[order])
        records = records.take(order)
        previous_ids = np.roll(records["doc_id"], 1)
        previous_ids[starts] = 0
        records["doc_id"] -= previous_ids
        record_bytes = records.view(np.uint8).reshape(-1, self.dtype.itemsize)
        codec = pa.Codec("zstd", compression_level=1)
        packed = [
            codec.compress(record_bytes[start:end].T.tobytes(), True)
            for start, end in pairwise(counts_to_offsets(counts))
        ]
        addresses = range_ids[order[starts]].astype(np.int64) * span + source_id % span
        return pa.record_batch(
            {
                "address": addresses,
                "count": counts,
                "records": pa.array(packed, pa.binary()),
            }
        )
