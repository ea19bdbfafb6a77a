"""Shuffle NumPy columns as compressed packets when one Spark row per token is too expensive."""

from __future__ import annotations

import json
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from stormgrid.llm.batches import distinct, is_sorted, iter_runs

Columns = dict[str, np.ndarray]

PACKET_DDL = "to long, packet binary"
_PACKET_SCHEMA = pa.schema({"to": pa.int64(), "packet": pa.binary()})

# Maximum number of packets a sender splits its rows into, which keeps packets large at any scale.
FAN_OUT = 1024


def serialize_columns(columns: Columns) -> bytes:
    """Compress columns per byte plane, delta-encoding sorted ones and dictionary-encoding hashes."""
    encoded = {}
    for name, values in columns.items():
        if values.dtype == np.uint64 and not (values[1:] > values[:-1]).all():
            encoded[f"{name}:dictionary"], encoded[name] = distinct(values)
        else:
            encoded[name] = values
    compressor = zstandard.ZstdCompressor(level=1)
    header = []
    frames = []
    for name, values in encoded.items():
        use_delta = values.dtype.kind in "iu" and is_sorted(values)
        delta_base = int(values[0]) if use_delta and len(values) else None
        if delta_base is not None:
            values = np.diff(values, prepend=values[0])
        unsigned = values.view(f"u{values.itemsize}")
        used_bits = int(unsigned.max(initial=0)).bit_length()
        planes = (
            (unsigned >> shift).astype(np.uint8) for shift in range(0, used_bits, 8)
        )
        column_frames = [compressor.compress(plane) for plane in planes]
        header.append(
            [
                name,
                values.dtype.str,
                len(values),
                delta_base,
                [*map(len, column_frames)],
            ]
        )
        frames += column_frames
    return b"".join([json.dumps(header).encode(), b"\n", *frames])


def deserialize_columns(packet: bytes) -> Columns:
    offset = packet.index(b"\n") + 1
    decompressor = zstandard.ZstdDecompressor()
    columns = {}
    for name, dtype, length, delta_base, frame_sizes in json.loads(packet[:offset]):
        values = np.zeros(length, dtype=dtype)
        for plane, size in zip(
            values.view(np.uint8).reshape(-1, values.itemsize).T, frame_sizes
        ):
            frame = packet[offset : offset + size]
            offset = offset + size
            plane[:] = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if delta_base is not None:
            values[0] = delta_base
            np.cumsum(values, dtype=dtype, out=values)
        dictionary = columns.pop(f"{name}:dictionary", None)
        columns[name] = values if dictionary is None else dictionary[values]
    return columns


def concat_columns(parts: list[Columns]) -> Columns:
    """Concatenate columns by name, emptying the input dicts to save memory."""
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }


def deserialize_packets(packets: pa.ChunkedArray) -> Columns:
    """Deserialize and concatenate all non-null packets, independently of their arrival order."""
    return concat_columns(
        [
            deserialize_columns(packet)
            for packet in sorted(packets.drop_null().to_pylist())
        ]
    )


def take(columns: Columns, selector: np.ndarray | slice) -> Columns:
    return {name: values[selector] for name, values in columns.items()}


class Routes(NamedTuple):
    """Route rows to ``addresses`` destinations: ``send`` in a task, then ``deliver`` its packets.

    With more destinations than ``fan_out``, the shuffle has multiple stages: packets are routed to
    an address range, then merged and repartitioned there. This keeps the packet count linear in
    the data size rather than quadratic.
    """

    addresses: int
    fan_out: int = FAN_OUT

    def address_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition hashes evenly across destinations, preserving their sort order."""
        return ((hashes >> 32) * np.uint64(self.addresses) >> 32).astype(np.int32)

    def is_direct(self) -> bool:
        return self.addresses <= self.fan_out

    def send(self, destinations: np.ndarray, columns: Columns) -> pa.Table:
        return self._cut(destinations, columns, self._widths()[0])

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Run any intermediate shuffle stages so each packet has its final address in ``to``."""
        packets = packets.select("to", "packet")
        for width in self._widths()[1:]:
            packets = packets.groupBy("to").applyInArrow(self._relay(width), PACKET_DDL)
        return packets

    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.addresses:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _relay(self, width: int):
        def repartition_packets(received: pa.Table) -> pa.Table:
            columns = deserialize_packets(received["packet"])
            return self._cut(columns.pop("to"), columns, width)

        return repartition_packets

    def _cut(self, destinations: np.ndarray, columns: Columns, width: int) -> pa.Table:
        columns = columns if width == 1 else {**columns, "to": destinations}
        buckets = (destinations // width % self.fan_out).astype(np.uint16)
        order = np.argsort(buckets, kind="stable")
        receivers = []
        packets = []
        already_sorted = is_sorted(buckets)
        for run in iter_runs(buckets[order]):
            packets.append(
                serialize_columns(take(columns, run if already_sorted else order[run]))
            )
            range_start = int(destinations[order[run.start]]) // width * width
            receivers.append(
                range_start
                + zlib.crc32(packets[-1]) % min(width, self.addresses - range_start)
            )
        return pa.table([receivers, packets], schema=_PACKET_SCHEMA)
