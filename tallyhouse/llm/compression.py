"""Compressing binary columns ahead of a shuffle.

The shuffle's own LZ4 only finds repeats. Zstandard also gives frequent bytes short codes, which is most of what can
be saved on short texts and on small numbers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard


def compress_columns[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, **record_bytes: int
) -> Rows:
    """``rows`` with each value of the named columns compressed. Null and empty values stay as they are.

    A value holds records of the given size, which is 1 for text. The first bytes of all its records are stored
    together, then the second, and so on, so that the high bytes of numbers form long runs.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    return _apply_codec(
        rows,
        record_bytes,
        lambda value, size: compress(_transpose_bytes(value, (-1, size))),
    )


def decompress_columns[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, **record_bytes: int
) -> Rows:
    """Undo ``compressed``."""
    decompress = zstandard.ZstdDecompressor().decompress
    return _apply_codec(
        rows,
        record_bytes,
        lambda value, size: _transpose_bytes(decompress(value), (size, -1)),
    )


def _apply_codec[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, record_bytes: dict[str, int], codec: Callable[[bytes, int], bytes]
) -> Rows:
    for name, size in record_bytes.items():
        values = [value and codec(value, size) for value in rows[name].to_pylist()]
        rows = rows.set_column(
            rows.column_names.index(name), name, pa.array(values, pa.binary())
        )
    return rows


def _transpose_bytes(value: bytes, shape: tuple[int, int]) -> bytes:
    return np.frombuffer(value, np.uint8).reshape(shape).T.tobytes()
