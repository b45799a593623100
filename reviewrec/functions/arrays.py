"""Executor-side conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunk intermediate arrays to about this many elements so they fit in the CPU cache.
CHUNK_ELEMENTS = 1 << 17


def _to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if not isinstance(column, pa.ChunkedArray):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def from_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    lengths = pc.min_max(pc.list_value_length(column)).as_py()
    if lengths["min"] != lengths["max"]:
        raise ValueError(
            f"vectors differ in length: {lengths['min']} and {lengths['max']}"
        )
    values = _to_contiguous_array(column).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), lengths["max"])


def to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into (parent row indices, elements)."""
    column = _to_contiguous_array(column)
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), lengths), column.flatten()


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, so shuffles and Python transfers only copy bytes."""
    matrix = np.ascontiguousarray(matrix, dtype=np.float64)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (8 * matrix.shape[1])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_packed(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack a non-empty column produced by `to_packed` into a matrix."""
    column = _to_contiguous_array(column)
    row_bytes = len(column[0].as_py())
    fixed = column.cast(pa.binary(row_bytes))
    packed = fixed.buffers()[1].slice(fixed.offset * row_bytes, len(fixed) * row_bytes)
    return np.frombuffer(packed, np.float64).reshape(len(fixed), row_bytes // 8)


def to_blob(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one binary value, preserving their shapes and dtypes."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def from_blob(blob: bytes | pa.Buffer) -> list[np.ndarray]:
    buffer, arrays = io.BytesIO(blob), []
    while buffer.tell() < len(blob):
        arrays.append(np.load(buffer, allow_pickle=False))
    return arrays


def table_to_blob(table: pa.Table) -> pa.Array:
    """Serialize a table into a single-element binary array in Arrow IPC format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    blob = sink.getvalue()
    offsets = pa.array([0, blob.size], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, blob])


def table_from_blob(blob: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(blob).read_all()


def batch_groups_by_length(
    group_ids: np.ndarray, width: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length groups as (group ids, matrix of entry indices per group).

    Batch sizes assume ``width`` elements per entry, defaulting to the group length.
    """
    # Sorting packed (group id, index) integers is several times faster than a stable argsort.
    order = (
        np.sort(group_ids.astype(np.int64) << 32 | np.arange(len(group_ids)))
        & 0xFFFFFFFF
    )
    lengths = np.bincount(group_ids)
    starts = np.cumsum(lengths) - lengths
    by_length = np.argsort(lengths, kind="stable")
    unique_lengths, first_indices = np.unique(lengths[by_length], return_index=True)
    for length, groups in zip(unique_lengths, np.split(by_length, first_indices[1:])):
        if length:
            batch_size = max(1, CHUNK_ELEMENTS // (length * (width or length)))
            for offset in range(0, len(groups), batch_size):
                batch = groups[offset : offset + batch_size]
                yield batch, order[starts[batch, None] + np.arange(length)]


def sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix in coordinate (COO) format by ``dense``.

    If ``values`` is 2-D, each channel is multiplied separately and the result has shape
    (n_rows, n_channels, dense.shape[1]).
    """
    channels = (values if values.ndim == 2 else values[:, None]).astype(dense.dtype)
    product = np.zeros((n_rows, channels.shape[1], dense.shape[1]), dense.dtype)
    for batch, entries in batch_groups_by_length(rows, dense.shape[1]):
        weights = channels.take(entries, 0).transpose(0, 2, 1)
        product[batch] = weights @ dense.take(columns[entries], 0)
    return product if values.ndim == 2 else product[:, 0]
