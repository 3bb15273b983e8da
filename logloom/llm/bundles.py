"""Pack small records with the same destination into a single Spark row of arrays.

Each shuffled row costs dozens of bytes while a key takes only four, so bundling amortizes the per-row overhead.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from logloom.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    lists,
    find_run_offsets,
)


def bundle_schema(with_text: bool = False, **fields: str) -> str:
    array_fields = [
        f"{name} array<{element_type}>" for name, element_type in fields.items()
    ]
    return ", ".join(
        [
            "receiver int",
            "sender int",
            *array_fields,
            *["lengths array<int>", "text binary"] * with_text,
        ]
    )


def build_bundles(
    sender: int, receivers: np.ndarray, records: pa.Table
) -> pa.RecordBatch:
    """Pack records into one row per receiver. The `text` column, if present, must come last and is compressed."""
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order]
    records = records.take(order)
    offsets = find_run_offsets(receivers)
    columns = {
        "receiver": receivers[offsets[:-1]].astype(np.int32),
        "sender": np.full(len(offsets) - 1, sender, np.int32),
    }
    for name in records.column_names:
        if name == "text":
            data, byte_offsets = to_byte_buffer(records[name])
            compress = zstandard.ZstdCompressor(level=3).compress
            columns["lengths"] = lists(np.diff(byte_offsets).astype(np.int32), offsets)
            columns[name] = pa.array(
                [
                    compress(data[start:end])
                    for start, end in pairwise(byte_offsets[offsets])
                ],
                pa.binary(),
            )
        else:
            columns[name] = lists(records[name].combine_chunks(), offsets)
    return pa.record_batch(columns)


def unbundle(rows: pa.RecordBatch | pa.Table) -> pa.Table:
    """Unpack bundles into one row per record, each tagged with its `sender`."""
    rows = pa.table(rows)
    arrays = {
        field.name: rows[field.name].combine_chunks()
        for field in rows.schema
        if pa.types.is_list(field.type)
    }
    records = {name: values.flatten() for name, values in arrays.items()}
    if "text" in rows.column_names:
        data = b"".join(
            map(zstandard.ZstdDecompressor().decompress, rows["text"].to_pylist())
        )
        records["text"] = from_byte_buffer(
            data, lengths_to_offsets(records.pop("lengths").to_numpy())
        )
    bundle_sizes = next(iter(arrays.values())).value_lengths().to_numpy()
    return pa.table(
        {**records, "sender": np.repeat(rows["sender"].to_numpy(), bundle_sizes)}
    )
