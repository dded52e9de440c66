"""Helpers that land a table as several files, one micro-batch each."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def land_in_chunks(source: str, folder: str, order_by: str, chunks: int, start: int = 0,
                   stop: int | None = None) -> list[str]:
    """Write ``source`` sorted by ``order_by`` as ``chunks`` files into ``folder``
    (only chunk numbers in [start, stop)), with rising modification times."""
    table = pq.read_table(source).sort_by(order_by)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    paths = []
    for i in range(start, stop if stop is not None else chunks):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths
