"""Cutting Arrow columns of texts into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_bytes(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Slices of about ``limit`` bytes in order; a longer text stands alone with its neighbours before it."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(int(np.searchsorted(sizes, done + limit, "right")), start + 1)
        yield texts.slice(start, end - start)
        start = end


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()
