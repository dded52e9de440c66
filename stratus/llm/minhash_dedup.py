"""Near-duplicate documents by MinHash and sequential Bayesian verification.

1. Texts become sets of word shingles. Texts with equal sets form one class, and
   only its smallest id goes on.
2. Signatures are cut into bands; documents that agree in a band share a bucket.
   Each bucket links its members to its smallest one, so a bucket of any size
   gives as many candidates as it has members.
3. Candidates are compared batch by batch of their signatures. A pair is dropped as
   soon as its similarity is unlikely to reach the threshold; survivors are
   compared by their full sets.
4. Buckets that still hold documents of several components are searched in full, in
   blocks, for links between the components.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import WordHashes, map_batches, mix, shingle_hashes, split_by_ids, stored, text_slices
from stratus.llm.components import components

BANDS, ROWS, BATCH = 25, 5, 25
HASHES = BANDS * ROWS
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a non-empty set of shingles."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2000):
        np.minimum(least, (shingles[start:start + 2000, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def needed_matches(threshold: float, miss: float) -> dict[int, int]:
    """Fewest agreeing hashes, after each batch, that keep a pair.

    With a uniform prior the similarity after m of n agreements is Beta(m+1, n-m+1);
    its chance to reach the threshold equals that of at most m successes in n+1 trials.
    """
    needed = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        chance = 0.0
        for m in range(n + 1):
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if chance >= miss:
                needed[n] = m
                break
    return needed


def plausible(a: np.ndarray, b: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Which rows of two signature arrays stay likely to be similar through all batches."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for n, least in needed.items():
        matches = matches + (a[alive, n - BATCH:n] == b[alive, n - BATCH:n]).sum(axis=1)
        good = matches >= least
        alive, matches = alive[good], matches[good]
    return alive


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` per cent of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    shared = int((b[at] == a).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _stack(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, width)


def _features(docs: DataFrame, shingle_words: int, full: bool) -> DataFrame:
    """Set size and, as asked for, either the set itself or its digest, buckets and signature."""
    hashes = WordHashes(plain=False)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch):
        for part in text_slices(batch, 2_000_000):
            words, sizes = hashes(part.column("text").to_pylist())
            sets = [np.unique(shingle_hashes(w, shingle_words)) for w in np.split(words, np.cumsum(sizes)[:-1])]
            if full:
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 ["doc_id", "shingles"])
                continue
            signatures = [signature(s) if len(s) else None for s in sets]
            with_words = [s for s in signatures if s is not None]
            buckets = np.zeros((0, BANDS), dtype=np.uint64)
            if with_words:
                bands = np.stack(with_words).reshape(-1, BANDS, ROWS).astype(np.uint64)
                buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
                for row in range(ROWS):
                    buckets = mix(buckets * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
            left = iter(buckets.view(np.int64))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([int(mix(s).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([next(left) if s is not None else None for s in signatures], pa.list_(pa.int64())),
                pa.array([s.tobytes() if s is not None else None for s in signatures], pa.binary())],
                ["doc_id", "n_shingles", "digest", "digest2", "buckets", "signature"])

    columns = "shingles binary" if full else (
        "n_shingles long, digest long, digest2 long, buckets array<long>, signature binary")
    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {kind}, {columns}")


def _sets_of(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """Shingle sets of the documents with these ids, and of few others."""
    return _features(split_by_ids(docs.select("doc_id", "text"), ids)[0], shingle_words, True).dropDuplicates(["doc_id"])


def _verified(pairs: DataFrame, features: DataFrame, docs: DataFrame, shingle_words: int, percent: int,
              needed: dict[int, int]) -> DataFrame:
    """The pairs (a, b) that pass the signature batches and then the comparison of full sets."""
    kind = pairs.schema["a"].dataType.simpleString()

    def probe(batch: pa.RecordBatch):
        keep = plausible(_stack(batch.column("sig_a"), np.uint32, HASHES), _stack(batch.column("sig_b"), np.uint32, HASHES),
                         needed)
        yield batch.select(["a", "b"]).take(pa.array(keep))

    def compare(batch: pa.RecordBatch):
        keep = [similar(np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64), percent)
                for x, y in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist(), strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    paired = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sizes = stored(features.select("doc_id", "n_shingles", "signature").join(paired, "doc_id", "left_semi"), "signatures")
    with_signatures = (pairs.join(sizes.toDF("a", "n_a", "sig_a"), "a").join(sizes.toDF("b", "n_b", "sig_b"), "b")
                       .filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    likely = stored(map_batches(with_signatures.select("a", "b", "sig_a", "sig_b"), probe, f"a {kind}, b {kind}"),
                    "candidates")
    ids = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    sets = _sets_of(docs, ids, shingle_words)
    both = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return map_batches(both.select("a", "b", "set_a", "set_b"), compare, f"a {kind}, b {kind}")


def _links_in_block(rows: pd.DataFrame, percent: int, needed: dict[int, int]) -> list[tuple[int, int]]:
    """Links between components among the rows of one or two chunks of a bucket."""
    groups = {c: i for i, c in enumerate(dict.fromkeys(rows["component"]))}
    group = rows["component"].map(groups).to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
    # Signatures follow from the sets, so they need not travel with every copy of a row.
    signatures = np.stack([signature(s) for s in sets])
    ids, found = rows["doc_id"].tolist(), []
    for i in range(len(rows) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        likely = others[plausible(np.broadcast_to(signatures[i], (len(others), HASHES)), signatures[others], needed)]
        for j in likely:
            if group[i] != group[j] and similar(sets[i], sets[j], percent):
                found.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return found


def _leftover_links(buckets: DataFrame, labels: DataFrame, docs: DataFrame, shingle_words: int, percent: int,
                    needed: dict[int, int], chunk: int = 400) -> DataFrame:
    """Links between different components that met in a bucket of three or more."""
    members = stored(buckets.join(labels, "doc_id", "left")
                     .withColumn("component", F.coalesce("component", "doc_id")), "members")
    mixed = (members.groupBy("bucket")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
                  F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who"))
             .filter("n > 2 AND low < high"))
    # Bands that gather the same documents need one look.
    mixed = mixed.groupBy("who", "n").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    rows = stored(members.join(mixed, "bucket"), "members")
    known = _sets_of(docs, rows.select("doc_id").distinct(), shingle_words)
    chunks = F.ceil(F.col("n") / chunk).cast("int")
    own = F.pmod(F.xxhash64("doc_id", F.lit(5)), chunks).cast("int")
    blocks = (rows.withColumn("own", own)
              .withColumn("with", F.explode(F.sequence(F.lit(0), chunks - 1)))
              .select("bucket", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"),
                      "doc_id", "component"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_links_in_block(pdf, percent, needed), columns=["a", "b"], dtype="int64")

    return blocks.join(known, "doc_id").groupBy("bucket", "i", "j").applyInPandas(search, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, miss: float = 1e-5) -> DataFrame:
    """Set size, component and whether a document is its component's first, for every row.

    Words stand between ASCII white space, A-Z lower-cased. Documents whose shingle sets
    have a Jaccard similarity of at least ``threshold`` (in whole per cents) are linked; ``component_id`` is the
    smallest doc_id reachable. ``miss`` is the chance at which a candidate counts as hopeless. A text with fewer words than
    a shingle is one shingle; null and blank texts have none and are linked with nothing. Rows with a null id are
    kept and never linked; rows that repeat an id are taken for copies of one document.
    """
    percent = round(threshold * 100)
    needed = needed_matches(threshold, miss)
    features = stored(_features(docs, shingle_words, False), "features")
    filled = features.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest = ["n_shingles", "digest", "digest2"]
    first = filled.groupBy(digest).agg(F.min("doc_id").alias("first"))
    leaders = stored(filled.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                     .dropDuplicates(["doc_id"]), "leaders")
    buckets = leaders.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    buckets = stored(buckets.join(shared.select("bucket", "a"), "bucket"), "buckets")
    pairs = stored(buckets.filter("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct(), "pairs")
    links = stored(_verified(pairs, leaders, docs, shingle_words, percent, needed), "links")
    labels = components(links).withColumnRenamed("node", "doc_id")
    more = stored(_leftover_links(buckets.select("doc_id", "bucket"), labels, docs, shingle_words, percent, needed), "links")
    if not more.isEmpty():
        labels = components(links.union(more)).withColumnRenamed("node", "doc_id")
    class_of = (first.join(labels.withColumnRenamed("doc_id", "first"), "first", "left")
                .select(*digest, F.coalesce("component", "first").alias("found")))
    return (features.join(class_of, digest, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("found")))
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
