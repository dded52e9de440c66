"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by fast pseudo-random rotations (sign flips and Hadamard
transforms). The closest of the 2d signed axes after a few turns
together name a bucket; the next closest axes name further buckets, so few
tables suffice. More vectors take more turns, so that buckets stay ahead of the number of vectors and
unrelated ones seldom meet. Members of a bucket are compared exactly, in blocks, and a pair is
counted only in the smallest bucket that it shares.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import map_batches, mix, stored
from stratus.llm.components import components

TABLES, PROBES = 12, 4
#: Most unrelated vectors that one may meet by chance, on average.
CHANCE = 0.1
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of rows whose length is a power of two, scaled to keep norms."""
    step, width = 1, x.shape[1]
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def _width(size: int) -> int:
    return max(4, 1 << (size - 1).bit_length())


def rotations_for(count: int, size: int) -> int:
    """Turns that name enough buckets for ``count`` vectors of ``size`` entries."""
    wanted = count * TABLES * PROBES ** 2 / CHANCE
    return min(8, max(2, math.ceil(math.log(max(2.0, wanted)) / math.log(2 * _width(size)))))


def bucket_ids(vectors: np.ndarray, rotations: int) -> np.ndarray:
    """Buckets of unit vectors: ``PROBES`` in each table; many rotations take more tables to find as much."""
    count, size = vectors.shape
    width = _width(size)
    padded = np.zeros((count, width))
    padded[:, :size] = vectors
    # A probe leaves the closest axis in at most three of the turns.
    choices = np.array([c for c in itertools.product(range(3), repeat=rotations) if np.count_nonzero(c) <= 3])
    signs = np.random.default_rng(width)
    out = []
    for table in range(max(TABLES, 3 * rotations)):
        loss = np.zeros((count, len(choices)))
        key = np.full((count, len(choices)), mix(np.array([table * 4096 + size], dtype=np.uint64))[0])
        for turn in range(rotations):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * signs.choice([-1.0, 1.0], width))
            axis = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :3]
            value = np.take_along_axis(turned, axis, axis=1)
            loss += ((np.abs(value[:, :1]) - np.abs(value)) ** 2)[:, choices[:, turn]]
            key = mix(key * _GOLDEN + (axis * 2 + (value > 0)).astype(np.uint64)[:, choices[:, turn]])
        best = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        out.append(np.take_along_axis(key, best, axis=1))
    return np.sort(np.concatenate(out, axis=1).view(np.int64), axis=1)


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors scaled to length one, in double precision."""
    def scale(batch: pa.RecordBatch):
        ids, units = [], []
        for vec_id, values in zip(batch.column("vec_id"), batch.column("embedding").to_pylist(), strict=True):
            if vec_id.is_valid and values and None not in values:
                vector = np.array(values, dtype=np.float64)
                largest = np.abs(vector).max()
                if np.isfinite(largest) and largest > 0:
                    vector /= largest
                    ids.append(vec_id)
                    units.append((vector / np.sqrt(vector @ vector)).tobytes())
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([i.as_py() for i in ids], batch.schema.field("vec_id").type),
                                              pa.array(units, pa.binary())], ["vec_id", "unit"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return map_batches(vectors.select("vec_id", "embedding"), scale, f"vec_id {kind}, unit binary")


def _met_before(buckets: np.ndarray, bucket: int) -> np.ndarray:
    """Whether two rows share a bucket smaller than this one."""
    earlier = np.where(buckets < bucket, buckets, bucket)
    names, column = np.unique(earlier, return_inverse=True)
    column = column.reshape(buckets.shape)
    sizes = np.bincount(column.ravel(), minlength=len(names))
    sizes[np.searchsorted(names, bucket)] = 0
    met = np.zeros((len(buckets), len(buckets)), dtype=bool)
    useful = np.flatnonzero(sizes > 1)
    for start in range(0, len(useful), 1024):
        part = np.full(len(names), -1)
        part[useful[start:start + 1024]] = np.arange(len(useful[start:start + 1024]))
        rows, at = np.nonzero(part[column] >= 0)
        member = np.zeros((len(buckets), 1024), dtype=np.float32)
        member[rows, part[column[rows, at]]] = 1
        met |= member @ member.T > 0
    return met


def _block_links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Per member of a block: vectors newly linked with it, and the smallest id it is connected to here."""
    units = np.frombuffer(b"".join(rows["unit"]), dtype=np.float64).reshape(len(rows), -1)
    near = units @ units.T >= threshold
    np.fill_diagonal(near, False)
    if rows["i"].iloc[0] != rows["j"].iloc[0]:
        own = rows["own"].to_numpy()
        near &= own[:, None] != own
    linked = np.flatnonzero(near.any(axis=1))
    if not len(linked):
        return pd.DataFrame({"vec_id": [], "links": [], "low": []}, dtype="int64")
    near, rows = near[np.ix_(linked, linked)], rows.iloc[linked]
    buckets = np.stack(rows["buckets"].to_numpy())
    fresh = near & ~_met_before(buckets, int(rows["bucket"].iloc[0]))
    ids = rows["vec_id"].to_numpy()
    low = ids.copy()
    while True:
        lower = np.minimum(low, np.where(near, low, np.iinfo(np.int64).max).min(axis=1))
        if (lower == low).all():
            break
        low = lower
    return pd.DataFrame({"vec_id": ids, "links": fresh @ rows["copies"].to_numpy(), "low": low})


def _pair_links(first: pd.DataFrame, second: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The same for many buckets of two members each."""
    units = [np.frombuffer(b"".join(rows["unit"]), dtype=np.float64).reshape(len(rows), -1) for rows in (first, second)]
    near = np.einsum("ij,ij->i", *units) >= threshold
    first, second = first[near], second[near]
    fresh = np.ones(len(first), dtype=bool)
    for k, (bucket, a, b) in enumerate(zip(first["bucket"], first["buckets"], second["buckets"], strict=True)):
        fresh[k] = not np.isin(a[a < bucket], b).any()
    low = np.minimum(first["vec_id"].to_numpy(), second["vec_id"].to_numpy())
    return pd.DataFrame({"vec_id": np.concatenate([first["vec_id"], second["vec_id"]]),
                         "links": np.concatenate([fresh * second["copies"], fresh * first["copies"]]),
                         "low": np.concatenate([low, low])})


def _linked_blocks(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links within the blocks of a task, whose rows come block by block."""
    key = ["bucket", "i", "j"]

    def linked(rows: pd.DataFrame) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero((rows[key] != rows[key].shift()).any(axis=1))
        sizes = np.diff([*starts, len(rows)])
        twos = starts[sizes == 2]
        width = rows["unit"].iloc[twos].map(len).to_numpy() if len(twos) else twos
        found = [_pair_links(rows.iloc[twos[width == w]], rows.iloc[twos[width == w] + 1], threshold) for w in np.unique(width)]
        found += [_block_links(rows.iloc[a:a + n], threshold) for a, n in zip(starts, sizes, strict=True) if n > 2]
        found = [f for f in found if len(f)]
        if found:
            yield pa.RecordBatch.from_pandas(pd.concat(found).astype("int64"), preserve_index=False)

    held: list[pd.DataFrame] = []
    for batch in batches:
        rows = batch.to_pandas()
        last = rows[key].iloc[-1]
        open_rows = (rows[key] == last).all(axis=1).to_numpy()
        if held and open_rows.all() and (held[-1][key].iloc[-1] == last).all():
            held.append(rows)
            continue
        # All blocks but the last are complete.
        yield from linked(pd.concat([*held, rows[~open_rows]], ignore_index=True))
        held = [rows[open_rows]]
    if held:
        yield from linked(pd.concat(held, ignore_index=True))


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, chunk: int = 1000) -> DataFrame:
    """Number of vectors linked with each vector, its component, and whether it is the component's first.

    Vectors of one length with a cosine of at least ``threshold`` are linked; ``component_id`` is the
    smallest vec_id reachable. Equal vectors are compared once and counted with
    their copies. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing and are kept, as are rows with a null id. Ids are integers and unique.
    """
    units = stored(_unit_vectors(vectors), "units")
    count = units.count()
    named = units.withColumns({"h1": F.xxhash64("unit"), "h2": F.xxhash64("unit", F.lit(1))})
    first = named.groupBy("h1", "h2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    leaders = units.join(first.select(F.col("first").alias("vec_id"), "copies"), "vec_id")

    def place(batch: pa.RecordBatch):
        raw = batch.column("unit").to_pylist()
        sizes = np.array([len(r) for r in raw])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for part in np.array_split(rows, -(-len(rows) // 1000)):
                unit = np.frombuffer(b"".join(raw[i] for i in part), dtype=np.float64).reshape(len(part), -1)
                found = bucket_ids(unit, rotations_for(count, unit.shape[1]))
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(part)).columns, pa.array(list(found))],
                                                 ["vec_id", "unit", "copies", "buckets"])

    placed = stored(map_batches(leaders.select("vec_id", "unit", "copies"), place,
                                "vec_id long, unit binary, copies long, buckets array<long>"), "buckets")
    members = placed.select("vec_id", F.explode("buckets").alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.count("*").alias("n"),
                                            F.sum(F.xxhash64("vec_id").cast("decimal(20,0)")).alias("who"))
              .filter("n > 1"))
    # Of buckets with the same members only the smallest can be the first that a pair shares.
    shared = shared.groupBy("who", "n").agg(F.min("bucket").alias("bucket"))
    chunks = F.ceil(F.col("n") / chunk).cast("int")
    blocks = (members.join(shared.select("bucket", "n"), "bucket")
              .withColumn("own", F.pmod(F.xxhash64("vec_id", F.lit(5)), chunks).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), chunks - 1)))
              .select("vec_id", "bucket", "own", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j")))
    found = stored(blocks.join(placed, "vec_id").repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
                   .mapInArrow(lambda batches: _linked_blocks(batches, threshold), "vec_id long, links long, low long"), "links")
    lows = components(found.select("vec_id", "low").distinct())
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    group = (first.join(links.withColumnRenamed("vec_id", "first"), "first", "left")
             .join(lows.withColumnRenamed("node", "first"), "first", "left")
             .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "first").alias("component")))
    known = named.join(group, ["h1", "h2"]).select("vec_id", "links", "component")
    return (vectors.select("vec_id").join(known, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
