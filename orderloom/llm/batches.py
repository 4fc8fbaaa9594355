"""Helpers for vectorised text processing in size-bounded slices, and for ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 16 * 2**20


def sanitise_text(text: Column | str) -> Column:
    """Prepare text for UDFs by converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``most_bytes``, not counting each one's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    if len(end_offsets):
        target_bytes = end_offsets[-1] // (end_offsets[-1] // most_bytes + 1) + 1
        start_rows = np.flatnonzero(
            np.diff(end_offsets // target_bytes, prepend=-1)
        ).tolist()
        yield from map(slice, start_rows, [*start_rows[1:], len(end_offsets)])


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    most_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF to size-bounded slices of complete, non-null texts."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, most_bytes):
                yield function(texts[row_slice].cast(pa.string()))

    return F.arrow_udf(apply_to_slices, result_type)(sanitise_text(text))


def to_utf8_list(texts: pa.Array) -> list[bytes]:
    """Convert ``texts`` to a list of UTF-8 byte strings."""
    return texts.cast(pa.binary()).to_pylist()


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in ``texts`` and the offsets delimiting each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists`` and the offsets delimiting each list."""
    offsets = lists.offsets.to_numpy()
    return lists.values[offsets[0] : offsets[-1]].to_numpy(), offsets - offsets[0]


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from byte ``offsets`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_lists(index_lists: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each index ``n`` in ``index_lists`` with the elements of ``lookup[n]``."""
    indices, index_offsets = flatten_lists(index_lists)
    values, value_offsets = flatten_lists(lookup.take(indices))
    return unflatten_lists(values, value_offsets[index_offsets])
