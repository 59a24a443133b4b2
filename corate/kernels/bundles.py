"""Serialize many small rows into a bundle: a single binary value in compressed Parquet format.

Spark shuffles and stores a bundle as opaque bytes, which is far cheaper than processing its rows individually.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from corate.kernels.arrays import coalesce_batches

# Large bundles compress better, so buffer this many rows before grouping them by key.
ROWS_PER_BUNDLE_BATCH = 1 << 21


def serialize_bundle(
    rows: pa.Table | pa.RecordBatch, order: str | None = None
) -> bytes:
    """Serialize rows to Parquet bytes. ``order`` names an integer column to sort by and delta-encode."""
    rows, sink = pa.table(rows), pa.BufferOutputStream()
    int64_columns = [field.name for field in rows.schema if field.type == pa.int64()]
    pq.write_table(
        rows.sort_by(order) if order else rows,
        sink,
        compression="zstd",
        use_dictionary=[
            name for name in rows.column_names if name not in int64_columns
        ],
        column_encoding={
            name: "DELTA_BINARY_PACKED" if name == order else "BYTE_STREAM_SPLIT"
            for name in int64_columns
        },
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def from_bundle(bundle: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(bundle.as_buffer())).read(use_threads=False)


def deserialize_bundles(bundles: pa.Array | pa.ChunkedArray) -> pa.Table:
    """Deserialize bundles into a single table, preserving their order."""
    return pa.concat_tables(map(from_bundle, bundles))


def bundle_by(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], order: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Group each coalesced batch by ``keys``, emitting each group's keys, row count (``n_bundled``) and ``bundle``."""
    for batch in coalesce_batches(batches, ROWS_PER_BUNDLE_BATCH):
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "count"), ("row", "list")]
        )
        payload = batch.drop_columns(keys)
        bundles = pa.array(
            [
                serialize_bundle(payload.take(indices.values), order)
                for indices in groups["row_list"]
            ]
        )
        group_counts = groups.select(keys).append_column(
            "n_bundled", groups["row_count"]
        )
        yield from group_counts.append_column("bundle", bundles).to_batches()
