"""Removal of line runs that repeat across or within documents.

Documents are sequences of line ids. A suffix array over all of them is built by
prefix doubling as Spark joins and sorts: positions whose run of k lines
repeats get the sorted rank of that run, and pairs of ranks k lines apart give the
ranks of runs of 2k lines. Positions whose run is unique leave the array, so
each round works on what still repeats.

Suffixes that share a prefix of n lines form one interval of the array, and two
ranks name it: those of the prefix's first and last power-of-two run. A repeated run is as
long as the longest shared prefix, and every line of one with enough words also lies in
a shortest run with enough words. So intervals are looked up for these shortest
runs only, and their number of lines bounds the rounds. All copies in an
interval but the earliest are deleted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import map_batches, split_by_ids, stored, text_slices


def shortest_runs(weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and length of the runs that reach ``least`` words and, cut at one end, no longer do."""
    ends = np.cumsum(weights)
    before = ends - weights
    forward = np.searchsorted(ends, before + least)
    start = np.flatnonzero(forward < len(weights))
    length = forward[start] - start + 1
    backward = np.searchsorted(before, ends - least, side="right") - 1
    last = np.flatnonzero(backward >= 0)
    pairs = np.unique(np.stack([np.append(start, backward[last]),
                                np.append(length, last - backward[last] + 1)]), axis=1)
    return pairs[0], pairs[1]


def _line_rows(docs: DataFrame, least: int) -> DataFrame:
    """One row per line: id, lengths of the shortest runs from it, and the longest shortest run over it."""
    def rows(batch: pa.RecordBatch):
        for part in text_slices(batch, 4_000_000):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                if text is None or doc_id is None:
                    continue
                lines = text.encode("utf-8", "surrogatepass").split(b"\n")
                weights = np.fromiter((max(1, len(x.split())) for x in lines), dtype=np.int64, count=len(lines))
                start, length = shortest_runs(weights, least)
                if not len(start):
                    continue
                reach = np.zeros(len(lines), dtype=np.int32)
                covered = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
                np.maximum.at(reach, covered, np.repeat(length, length).astype(np.int32))
                offsets = np.searchsorted(start, np.arange(len(lines) + 1)).astype(np.int32)
                ids = np.fromiter((xxhash.xxh64_intdigest(x.strip()) for x in lines), dtype=np.uint64, count=len(lines))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(doc_id, part.schema.field("doc_id").type), len(lines)),
                     pa.array(np.arange(len(lines), dtype=np.int32)), pa.array(ids.view(np.int64)), pa.array(reach),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(length.astype(np.int32)))],
                    ["doc_id", "line", "rank", "reach", "runs"])

    def joined(batch: pa.RecordBatch):
        found = list(rows(batch))
        if found:
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), joined,
                       f"doc_id {kind}, line int, rank long, reach int, runs array<int>").filter("reach > 0")


def _doubled(level: DataFrame, step: int, name: str) -> DataFrame:
    """Ranks of the repeated runs of ``2 * step`` lines from those of ``step`` lines."""
    wide = level.filter(F.col("reach") >= 2 * step)
    after = wide.select("doc_id", (F.col("line") - step).alias("line"), F.col("rank").alias("next"))
    pairs = stored(wide.join(after, ["doc_id", "line"]), name)
    repeated = pairs.groupBy("rank", "next").count().filter("count > 1").select("rank", "next")
    # Numbers follow the sort order; storing them fixes them for good.
    ranked = stored(repeated.repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
                    .withColumn("new_rank", F.monotonically_increasing_id()), name)
    return stored(pairs.join(ranked, ["rank", "next"]).select("doc_id", "line", F.col("new_rank").alias("rank"), "reach"),
                  name)


def _one_text_per_id(docs: DataFrame) -> DataFrame:
    """Each id with one text, the greatest where rows repeat an id; only such rows are shuffled."""
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    several = texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    maybe, single = split_by_ids(texts, several)
    return maybe.groupBy("doc_id").agg(F.max("text").alias("text")).unionByName(single)


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Line numbers to delete per document: those in later copies of runs of ``min_words`` or more words.

    Copies are ordered by doc_id, then line. Lines are compared without white
    space at their ends, and an empty line counts as one word. Null texts and rows with a
    null id have no lines here; rows that repeat an id are taken for copies of one document.
    """
    lines = stored(_line_rows(_one_text_per_id(docs), min_words), "lines")
    # Stored, so that the join reads both sides from plain shuffles, which Spark splits where one line is frequent.
    repeated = stored(lines.groupBy("rank").count().filter("count > 1").select("rank"), "repeated")
    level = first = stored(lines.join(repeated, "rank"), "repeats")
    level = level.select("doc_id", "line", "rank", "reach")
    levels, step = level.withColumn("level", F.lit(0)), 1
    while 2 * step <= min_words and not level.filter(F.col("reach") >= 2 * step).isEmpty():
        level = _doubled(level, step, "ranks")
        step *= 2
        levels = levels.unionByName(level.withColumn("level", F.lit(step.bit_length() - 1)))

    runs = (first.select("doc_id", "line", F.explode("runs").alias("n_lines"))
            .withColumn("level", F.floor(F.log2("n_lines") + 1e-9).cast("int"))
            .withColumn("last", F.col("line") + F.col("n_lines") - F.pow(F.lit(2), F.col("level")).cast("int")))
    head = levels.select("level", "doc_id", "line", F.col("rank").alias("head"))
    tail = levels.select("level", "doc_id", F.col("line").alias("last"), F.col("rank").alias("tail"))
    runs = stored(runs.join(head, ["level", "doc_id", "line"]).join(tail, ["level", "doc_id", "last"])
                  .select("doc_id", "line", "n_lines", "head", "tail"), "runs")
    interval = ["n_lines", "head", "tail"]
    earliest = stored(runs.groupBy(interval)
                      .agg(F.min(F.struct("doc_id", "line")).alias("earliest"), F.count("*").alias("n"))
                      .filter("n > 1"), "earliest")
    later = runs.join(earliest, interval).filter(F.struct("doc_id", "line") > F.col("earliest"))
    return (later.select("doc_id", F.explode(F.sequence("line", F.col("line") + F.col("n_lines") - 1)).alias("line"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("deleted")))


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every row with ``text`` freed of later copies, plus ``n_lines`` and ``n_deleted`` of the original text.

    A text whose lines are all deleted becomes empty; a null text stays null
    with 0 lines. Columns of the input keep their order; a column of the
    input that is named like an added one is replaced.
    """
    gone = stored(repeated_lines(docs, min_words), "deleted")
    cut, whole = split_by_ids(docs, gone.select("doc_id"))
    gone = gone.select(F.col("doc_id").alias("__doc"), F.col("deleted").alias("__deleted"))
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__deleted"))
    text = F.when(F.col("__deleted").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    counts = {"n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
              "n_deleted": F.coalesce(F.size("__deleted"), F.lit(0)), "text": text}
    cut = cut.join(gone, cut["doc_id"] == gone["__doc"], "left").withColumns(counts).drop("__doc", "__deleted")
    return cut.unionByName(whole.withColumns({"n_lines": counts["n_lines"], "n_deleted": F.lit(0)}))
