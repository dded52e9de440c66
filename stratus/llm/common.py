"""Helpers shared by the corpus operators: stored intermediates and word arrays."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import new_job_dir

#: Entries of a per-worker word memo; a full memo is emptied and refilled.
MEMO_SIZE = 400_000
#: Bytes that a worker's memo of looked-up keys may take, counting what Python adds to each entry.
MEMO_BYTES, ENTRY_BYTES = 64 << 20, 200


class ByteBoundedMemo:
    """What was computed for byte keys before, emptied once it outgrows ``MEMO_BYTES``."""

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def lookup(self, keys: set[bytes], compute: Callable[[list[bytes]], dict[bytes, bytes]]) -> dict[bytes, bytes]:
        """A mapping that holds the values of all ``keys``; new ones are computed together."""
        if self._size > MEMO_BYTES:
            self._known, self._size = {}, 0
        fresh = list(keys.difference(self._known))
        if fresh:
            found = compute(fresh)
            self._known.update(found)
            self._size += sum(len(k) + len(v) + ENTRY_BYTES for k, v in found.items())
        return self._known


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts lineage: later stages survive lost executors without
    recomputing, and what was numbered or sampled stays as it was.
    """
    spark = df.sparkSession
    path = f"{new_job_dir(spark, name)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bytes of text that a training sample brings to the driver on average at most, and those of its longest text.
SAMPLE_BYTES, LONGEST_SAMPLED = 24 << 20, 200_000


def sampled_share(texts: float, count: int, size: int, parts: int = 1) -> float:
    """Share of ``count`` texts of ``size`` bytes in all that gives about ``texts`` of them within one of ``parts``
    equal parts of ``SAMPLE_BYTES``."""
    return min(1.0, texts / max(1, count), SAMPLE_BYTES / parts / max(1, size))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_remainder(column, divisor: int):
    """crc32 of an id's text modulo ``divisor``: the split into training and held-out rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


#: Least and most bits of the map that tells ids apart before a join; it reaches every task as a 64th as many rows.
ID_BITS = 1 << 16, 1 << 28


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose doc_id may be among ``ids`` (one column), and rows whose doc_id surely is not.

    A bit map with some bits for each of the ids parts the rows where they lie. Only the first part
    then needs a join, so texts that no id concerns are not shuffled.
    """
    name = ids.columns[0]
    size = min(max(1 << (16 * ids.count()).bit_length(), ID_BITS[0]), ID_BITS[1])
    slot = F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(size))
    bits = stored(ids.select(slot.alias("__slot")).groupBy(F.expr("__slot div 64").alias("__part"))
                  .agg(F.expr("bit_or(shiftleft(1L, cast(__slot % 64 as int)))").alias("__bits")), "id-bits")
    marked = (docs.withColumn("__slot", F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(size)))
              .join(F.broadcast(bits), F.expr("__slot div 64 = __part"), "left"))
    found = F.expr("coalesce(getbit(__bits, cast(__slot % 64 as int)), 0) = 1")
    return marked.filter(found).select(docs.columns), marked.filter(~found).select(docs.columns)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is not among ``ids``; null ids stay."""
    maybe, rest = split_by_ids(docs, ids)
    gone = ids.select(F.col(ids.columns[0]).alias("doc_id")).distinct()
    return maybe.join(gone, "doc_id", "left_anti").select(docs.columns).unionByName(rest)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Hand this package to the Python workers, which may run where it is not installed."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{root.name}", "zip", root.parent, root.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply a function to each Arrow batch of a table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)
        # Workers live on between tasks; what Arrow keeps in reserve would add up there.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, max_bytes: int = 8_000_000, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``max_bytes`` of text, or one row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // max_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(part)], strict=True):
        yield batch.slice(int(start), int(end - start))


#: ASCII characters other than letters and digits part words.
_PARTING = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters and digits, without punctuation; none for null."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_PARTING).split() if text else []


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLAIN_SPACE = np.frombuffer(_PARTING, dtype=np.uint8) == 32
_BASE = 0x9E3779B97F4A7C15


#: Bytes of text that are hashed at once.
_BLOCK = 1 << 19


class WordHashes:
    """64-bit hashes of all words of many texts at once.

    A word's hash is a polynomial of its bytes, read off running sums over a
    block of the joined texts, so no word becomes an object of its own. Words stand between
    ASCII white space with A-Z lower-cased or, if ``plain``, are lower-cased runs
    of letters and digits.
    """

    def __init__(self, plain: bool) -> None:
        self.plain = plain
        self._up = self._down = np.zeros(0, dtype=np.uint64)

    def __getstate__(self) -> dict:
        return {"plain": self.plain}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all texts in a row, and each text's number of words."""
        if self.plain:
            raw = [t.lower().encode("utf-8", "surrogatepass") if t else b"" for t in texts]
        else:
            raw = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
        edges = np.cumsum([len(r) + 1 for r in raw])
        joined = b"\n".join([*raw, b""])
        del raw
        data = np.frombuffer(joined if self.plain else joined.lower(), dtype=np.uint8)
        turns = np.flatnonzero(np.diff((_PLAIN_SPACE if self.plain else _SPACE)[data], prepend=True))
        starts, ends = turns[::2], turns[1::2]
        hashes = np.empty(len(starts), dtype=np.uint64)
        done = 0
        while done < len(starts):
            first = starts[done]
            stop = int(np.searchsorted(ends, first + _BLOCK, side="right"))
            if stop > done:
                hashes[done:stop] = self._block(data[first:ends[stop - 1]], starts[done:stop] - first, ends[done:stop] - first)
            else:
                stop = done + 1
                hashes[done] = self._long_word(data[first:ends[done]])
            done = stop
        return mix(hashes), np.diff(np.searchsorted(starts, edges), prepend=0)

    def _block(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(self._up):
            self._up, self._down = (np.cumprod(np.append(np.uint64(1), np.full(_BLOCK - 1, b, dtype=np.uint64)))
                                    for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        # One is added to each byte, so that words which differ in NUL characters at an end stay apart.
        sums = np.append(np.uint64(0), np.cumsum(self._up[:len(data)] * (data + np.uint64(1))))
        return (sums[ends] - sums[starts]) * self._down[starts]

    def _long_word(self, data: np.ndarray) -> np.uint64:
        total = 0
        for at in range(0, len(data), _BLOCK):
            part = data[at:at + _BLOCK]
            total += int(self._block(part, np.array([0]), np.array([len(part)]))[0]) * pow(_BASE, at, 1 << 64)
        return np.uint64(total % (1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over all their bits (a multiply-xorshift finalizer)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` word hashes; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = words[:count].copy()
    for k in range(1, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[k:k + count]
    return mix(out)


def subword_buckets(words: list[bytes], sizes: tuple[int, ...], buckets: int,
                    at_start: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words as two arrays: word index and bucket.

    Features are the whole word, its byte n-grams of the given ``sizes`` with
    a space for each word end, and its first ``at_start`` bytes.
    """
    joined = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    space = joined == 32
    owner = np.cumsum(space) - 1
    index = [np.arange(len(words))]
    found = [np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))]
    starts = np.flatnonzero(space)[:-1] + 1
    lengths = np.diff(np.flatnonzero(space)) - 1
    wide = joined.astype(np.uint64)
    hashes = np.zeros(len(joined), dtype=np.uint64)
    inner = np.zeros(len(joined), dtype=bool)
    for n in range(1, max((*sizes, *at_start), default=0) + 1):
        count = len(joined) - n + 1
        if count <= 0:
            break
        hashes = hashes[:count] * np.uint64(0x100000001B3) + wide[n - 1:] + np.uint64(n)
        if n > 2:
            inner = inner[:count] | space[n - 2:n - 2 + count]
        else:
            inner = inner[:count]
        if n in sizes and n > 1:
            good = np.flatnonzero(~inner & ~(space[:count] & space[n - 1:]))
            index.append(owner[good])
            found.append(mix(hashes[good]))
        if n in at_start:
            long_enough = np.flatnonzero(lengths >= n)
            index.append(long_enough)
            found.append(mix(hashes[starts[long_enough]] ^ np.uint64(0xA5A5A5A5)))
    return np.concatenate(index), (np.concatenate(found) % np.uint64(buckets)).astype(np.int64)
