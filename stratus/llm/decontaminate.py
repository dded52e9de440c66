"""Benchmark passages inside documents.

Every benchmark item is compared with the document windows that have its own
number of words, and with the whole document where that is shorter. Windows and items get 64-bit SimHash fingerprints. The items'
fingerprints are indexed by eight blocks of eight bits: two fingerprints within
the radius differ in at most two bits in some block, so looking up every block
finds all of them. What is found is then compared exactly by its weighted
shingles.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import WordHashes, map_batches, shingle_hashes, stored, text_slices, without_ids

BITS, BLOCKS = 64, 8
#: Largest distance at which one of the blocks surely differs in two bits at most.
RADIUS = 3 * BLOCKS - 1
_POWERS = np.uint64(1) << np.arange(BITS, dtype=np.uint64)


def bit_votes(shingles: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' bits as +1 and -1, one row more than there are shingles."""
    votes = np.zeros((len(shingles) + 1, BITS), dtype=np.int32)
    np.cumsum(((shingles[:, None] & _POWERS) > 0) * 2 - 1, axis=0, out=votes[1:])
    return votes


def fingerprints(votes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SimHash of the windows of ``count`` shingles that begin at ``starts``."""
    return ((votes[starts + count] - votes[starts] > 0) * _POWERS).sum(axis=1, dtype=np.uint64)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared weight of two bags of shingles over their joint weight."""
    shared = (a & b).total()
    return shared / max(1, a.total() + b.total() - shared)


class BenchmarkIndex:
    """Fingerprints of benchmark items by word count and block value."""

    def __init__(self, items: list[tuple[int, str]], size: int, threshold: float) -> None:
        self.size, self.threshold = size, threshold
        hashes = WordHashes(plain=True)
        self.ids: list[int] = []
        self.bags: list[Counter] = []
        by_length: dict[int, list[int]] = {}
        prints: list[np.uint64] = []
        seen = []
        for item_id, text in items:
            words, _ = hashes([text])
            if not len(words):
                continue
            shingles = shingle_hashes(words, size)
            by_length.setdefault(len(words), []).append(len(self.ids))
            self.ids.append(item_id)
            self.bags.append(Counter(shingles.tolist()))
            prints.append(fingerprints(bit_votes(shingles), np.array([0]), len(shingles))[0])
            seen.append(shingles)
        self.prints = np.array(prints, dtype=np.uint64)
        self.shorter = sorted({n for n in by_length if n < size})
        self.known = {n: np.unique(np.concatenate([seen[k] for k in members]))
                      for n, members in by_length.items() if n < size}
        full = [seen[k] for n, members in by_length.items() if n >= size for k in members]
        self.shingles = np.unique(np.concatenate(full)) if full else np.zeros(0, dtype=np.uint64)
        self.filter = np.zeros(1 << 22, dtype=bool)
        self.filter[(self.shingles >> np.uint64(42)).astype(np.int64)] = True
        near = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= RADIUS // BLOCKS
        #: By word count: the items, and for each block and value which of them are near.
        self.lookup = {}
        for length, members in by_length.items():
            chosen = np.array(members)
            self.lookup[length] = chosen, near[:, self._blocks(self.prints[chosen]).T].swapaxes(0, 1)

    @staticmethod
    def _blocks(prints: np.ndarray) -> np.ndarray:
        return (prints[:, None] >> (np.arange(BLOCKS, dtype=np.uint64) * np.uint64(8)) & np.uint64(255)).astype(np.int64)

    def touched(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in some item."""
        maybe = np.flatnonzero(self.filter[(shingles >> np.uint64(42)).astype(np.int64)])
        hits = np.zeros(len(shingles), dtype=bool)
        if len(maybe):
            at = np.searchsorted(self.shingles, shingles[maybe])
            hits[maybe] = self.shingles[np.minimum(at, len(self.shingles) - 1)] == shingles[maybe]
        return hits

    def leaks(self, words: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Item, first word, number of words and similarity of the best window of each item found."""
        best: dict[int, tuple[float, int, int]] = {}
        touched = np.flatnonzero(self.touched(shingle_hashes(words, self.size)))
        reach = max(self.lookup, default=0)
        if self.shorter:
            self._search(words, 0, best)
        elif len(touched):
            # Only the surroundings of shingles that some item has can hold an item.
            for near in np.split(touched, np.flatnonzero(np.diff(touched) > 2 * reach) + 1):
                begin = max(0, int(near[0]) - reach)
                self._search(words[begin:near[-1] + self.size + reach], begin, best)
        return [(self.ids[k], start, length, similarity) for k, (similarity, start, length) in sorted(best.items())]

    def _search(self, words: np.ndarray, begin: int, best: dict[int, tuple[float, int, int]]) -> None:
        shingles = shingle_hashes(words, self.size)
        sums = np.append(0, np.cumsum(self.touched(shingles)))
        found: list[tuple[int, int, int, int]] = []
        for length, (members, near) in self.lookup.items():
            # A text shorter than the item is one window.
            window = min(length, len(words))
            count = max(1, window - self.size + 1)
            if window < length and (window < self.size or count < self.threshold * (length - self.size + 1)):
                continue
            own, own_sums = shingles, sums
            if length < self.size:
                own = shingle_hashes(words, length)
                own_sums = np.append(0, np.cumsum(np.isin(own, self.known[length])))
            # A window with fewer shingles of the benchmark than this cannot reach the threshold.
            starts = np.flatnonzero(own_sums[count:] - own_sums[:-count] >= self.threshold * count)
            if not len(starts):
                continue
            base = starts[0]
            prints = fingerprints(bit_votes(own[base:starts[-1] + count]), starts - base, count)
            blocks = self._blocks(prints)
            hit = near[0][blocks[:, 0]]
            for b in range(1, BLOCKS):
                hit |= near[b][blocks[:, b]]
            rows, columns = np.nonzero(hit)
            distance = np.bitwise_count(prints[rows] ^ self.prints[members[columns]])
            found += [(int(d), int(members[c]), int(starts[r]), window)
                      for d, r, c in zip(distance, rows, columns, strict=True) if d <= RADIUS]
        # The nearest fingerprints come first; an item found whole needs no further look.
        for _, k, start, length in sorted(found):
            if best.get(k, (0,))[0] < 1:
                own = shingle_hashes(words[start:start + length], self.size)
                similarity = weighted_similarity(Counter(own.tolist()), self.bags[k])
                if similarity >= self.threshold and similarity > best.get(k, (0,))[0]:
                    best[k] = (similarity, begin + start, length)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                    block_bytes: int = 16_000_000) -> DataFrame:
    """Documents that hold a benchmark item, with its best window: one row per document and item.

    Words are lower-cased runs of letters and digits. An item counts as leaked
    where a window of its own word count, or the whole of a shorter text, shares at
    least ``threshold`` of the weighted shingles. The benchmark is the stated query set: it goes to the
    tasks in blocks of about ``block_bytes`` of text. Items and documents that are
    null or have no words never match; items with equal texts are each reported;
    other columns are not read.
    """
    items = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _leaks_of(docs, BenchmarkIndex([(r["item_id"], r["text"]) for r in rows], shingle_words, threshold),
                         benchmark.schema["item_id"].dataType.simpleString())
        found = part if found is None else found.unionByName(part)
    return found


def _leaks_of(docs: DataFrame, index: BenchmarkIndex, item_kind: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    hashes = WordHashes(plain=True)

    def search(batch: pa.RecordBatch):
        index = shared.value
        for part in text_slices(batch, 2_000_000):
            ids, out = part.column("doc_id").to_pylist(), []
            flat, sizes = hashes(part.column("text").to_pylist())
            ends = np.cumsum(sizes)
            # Shingles over two texts may add a text here; its own windows decide.
            touched = np.flatnonzero(index.touched(shingle_hashes(flat, index.size))) if len(flat) >= index.size else []
            chosen = set(np.searchsorted(ends, touched, side="right").tolist())
            if index.shorter:
                chosen = set(range(len(sizes)))
            for i in sorted(chosen):
                out += [(ids[i], *leak) for leak in index.leaks(flat[ends[i] - sizes[i]:ends[i]])]
            if out:
                columns = [pa.array(c) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), search,
                       f"doc_id {kind}, item_id {item_kind}, first_word long, n_words long, similarity double")


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept; null ids stay."""
    return without_ids(docs, stored(leaks.select("doc_id").distinct(), "leaks"))
