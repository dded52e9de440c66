"""Log probabilities of texts by online logistic mixing of hashed-context bit predictors.

A word's hash gives it a code of ``CODE_BITS`` bits and so a path in a binary tree.
At each node the next bit is predicted from counts in several contexts: the whole corpus, the
text's kind (one of ``KINDS`` groups that share vocabulary) and, for a code's first ``NEXT_BITS`` bits,
the preceding word and the preceding two words. Contexts of preceding words are hashed to ``SLOTS`` slots each.
The predictions are mixed in the logistic domain by weights that are gated by depth and by how sure the
contexts are, and refined online over all words of the corpus. Words with one code share its
probability by their exact counts. A text's probability is that of its kind times those of its words in it.

Counts, kinds and weights come from all training texts; a sample only gives kinds and weights their
first values. Frequent words' counts go to every task, up to a fixed
number of words; those of the others are joined in by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import WordHashes, map_batches, mix, ship_package, stored, text_slices

CODE_BITS, KINDS, FEATURES = 17, 8, 1 << 12
#: Slots for the contexts of one and of two preceding words, and the bits of a code that they predict.
SLOTS, NEXT_BITS = 1 << 13, 7
#: Most words whose counts are sent to every task.
HEAD_WORDS = 1 << 19
#: Stands for the end of a text; no word has this hash but by chance.
END = np.uint64(0x5DEECE66D5DEECE6)


def _codes(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CODE_BITS)).astype(np.int64)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum per text of the last axis; texts without words give 0."""
    out = np.zeros((*values.shape[:-1], len(sizes)))
    filled = sizes > 0
    if filled.any():
        out[..., filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled], axis=-1, dtype=np.float64)
    return out


def _kind_table(counts: np.ndarray) -> np.ndarray:
    """Smoothed log probabilities of the features in each kind."""
    common = counts.sum(axis=0) + 0.01
    totals = counts + 20 * common / common.sum()
    return np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32)


def find_kinds(texts: list[str], steps: int = 15, seed: int = 3) -> np.ndarray:
    """Log word-feature probabilities of each kind, from hard clustering of texts by their vocabulary."""
    words, sizes = WordHashes(plain=False)(texts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(text * FEATURES + (words % np.uint64(FEATURES)).astype(np.int64),
                         minlength=len(sizes) * FEATURES).reshape(len(sizes), FEATURES).astype(np.float32)
    kind = np.random.default_rng(seed).integers(0, KINDS, len(sizes))
    for _ in range(steps + 1):
        table = _kind_table(np.stack([counts[kind == k].sum(axis=0) for k in range(KINDS)]))
        kind = (counts @ table.T).argmax(axis=1)
    return table


def _kinds_of(table: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return _sums(table[:, (words % np.uint64(FEATURES)).astype(np.int64)], sizes).argmax(axis=0)


def refine_kinds(docs: DataFrame, table: np.ndarray, steps: int = 3) -> np.ndarray:
    """Further steps of the clustering, each over all texts."""
    hashes = WordHashes(plain=False)
    for _ in range(steps):
        shared = docs.sparkSession.sparkContext.broadcast(table)

        def count(batch: pa.RecordBatch, shared=shared):
            sums = np.zeros(KINDS * FEATURES, dtype=np.int64)
            for part in text_slices(batch, 2_000_000):
                words, sizes = hashes(part.column("text").to_pylist())
                kind = np.repeat(_kinds_of(shared.value, words, sizes), sizes)
                sums += np.bincount(kind * FEATURES + (words % np.uint64(FEATURES)).astype(np.int64), minlength=len(sums))
            slot = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(sums[slot])], ["slot", "n"])

        found = map_batches(docs.select("text"), count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(KINDS * FEATURES)
        counts[np.asarray(found["slot"])] = np.asarray(found["n"])
        table = _kind_table(counts.reshape(KINDS, FEATURES))
    return table


@dataclass
class Tokens:
    """The tokens of some texts in a row, each text closed by an end."""

    word: np.ndarray
    sizes: np.ndarray
    text_kind: np.ndarray

    @classmethod
    def read(cls, texts: list[str | None], hashes: WordHashes, table: np.ndarray) -> Tokens:
        words, sizes = hashes(texts)
        return cls(np.insert(words, np.cumsum(sizes), END), sizes + 1, _kinds_of(table, words, sizes))

    @property
    def kind(self) -> np.ndarray:
        return np.repeat(self.text_kind, self.sizes)

    def slots(self) -> np.ndarray:
        """Slots of the contexts before each token: one preceding word, and two. A text starts after an end."""
        one = np.append(END, self.word[:-1])
        two = np.where(one == END, END, np.append(END, one[:-1]) * np.uint64(0x9E3779B97F4A7C15) + one)
        return np.stack([one % np.uint64(SLOTS), np.uint64(SLOTS) + mix(two) % np.uint64(SLOTS)]).astype(np.int64)


def count_words(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Occurrences of each word hash per kind over all texts, ends of texts included.

    Rows of kind ``KINDS`` count what follows preceding words: ``word`` is then the slot and the first bits of the next code.
    """
    shared, hashes = docs.sparkSession.sparkContext.broadcast(table), WordHashes(plain=False)

    def rows(word: np.ndarray, kind: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.full(len(word), kind, np.int32)),
                                           pa.array(n.astype(np.int64))], ["word", "kind", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = np.zeros(2 * SLOTS << NEXT_BITS, dtype=np.int64)
        for batch in batches:
            found: list[list[np.ndarray]] = [[] for _ in range(KINDS)]
            for part in text_slices(batch, 2_000_000):
                tokens = Tokens.read(part.column("text").to_pylist(), hashes, shared.value)
                of_word = tokens.kind
                for k in range(KINDS):
                    found[k].append(tokens.word[of_word == k])
                for slot in tokens.slots():
                    following += np.bincount((slot << NEXT_BITS) + (_codes(tokens.word) >> (CODE_BITS - NEXT_BITS)),
                                             minlength=len(following))
            for k in range(KINDS):
                if found[k]:
                    yield rows(*_with_kind(np.concatenate(found[k]), k))
        seen = np.flatnonzero(following)
        yield rows(seen, KINDS, following[seen])

    ship_package(docs.sparkSession)
    return docs.select("text").mapInArrow(count, "word long, kind int, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))


def _with_kind(words: np.ndarray, kind: int) -> tuple[np.ndarray, int, np.ndarray]:
    word, n = np.unique(words, return_counts=True)
    return word, kind, n


def _stretched(counts: np.ndarray, floor: float) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per depth, the stretched chance of a one bit at each node of each row's tree, and the words seen there.

    The chances come as counted, without one word whose bit is 0, and without one whose bit is 1.
    """
    chances, seen = [], []
    ones = counts.astype(np.float64)
    while ones.shape[1] > 1:
        pairs = ones.reshape(len(ones), -1, 2)
        zero, one = pairs[..., 0], pairs[..., 1]
        chances.append(np.stack([np.log((np.maximum(one - a, 0) + floor) / (np.maximum(zero - b, 0) + floor))
                                 for a, b in ((0, 0), (0, 1), (1, 0))]).astype(np.float32))
        ones = pairs.sum(axis=2)
        seen.append(ones)
    return chances[::-1], seen[::-1]


class BitMixer:
    """Gated weights that combine the contexts' bit predictions, refined one group of words at a time.

    The first bits are gated by how surely one next code follows the preceding words, later ones by how much
    the kind has seen of the node.
    """

    SURE, LEVELS, INPUTS = 6, 36, 5

    def __init__(self, counts: np.ndarray, following: np.ndarray) -> None:
        """``counts`` holds each kind's words per code, ``following`` each slot's next words by their first bits."""
        self.by_kind, seen = _stretched(np.concatenate([counts, counts.sum(axis=0, keepdims=True)]), 0.02)
        self.levels = [np.minimum(np.log2(s + 1), 11).astype(np.int8) for s in seen]
        self.by_slot, _ = _stretched(following, 0.4)
        share = following.max(axis=1) / (following.sum(axis=1) + 2)
        self.sure = np.minimum(self.SURE * share, self.SURE - 1).astype(np.int64)
        self.weights = np.tile([0.5, 0.5, 0.0, 0.0, 0.0], (CODE_BITS, self.LEVELS, 1))
        self.weights[:NEXT_BITS] = [0.3, 0.2, 0.3, 0.2, 0.0]
        #: Words learned from, by depth and gate.
        self.hits = np.zeros((CODE_BITS, self.LEVELS))

    def _inputs(self, depth: int, kind: np.ndarray, slots: np.ndarray | None, node: np.ndarray,
                left_out: np.ndarray | int) -> tuple[list[np.ndarray], np.ndarray]:
        """Stretched predictions of a one bit, and the gate. ``left_out`` is 0, or 1 + the bit of a word that must not count itself."""
        table = self.by_kind[depth]
        inputs = [table[left_out, kind, node], table[left_out, KINDS, node]]
        if depth < NEXT_BITS:
            table = self.by_slot[depth]
            return ([*inputs, table[left_out, slots[0], node], table[left_out, slots[1], node]],
                    self.SURE * self.sure[slots[0]] + self.sure[slots[1]])
        return inputs, self.levels[depth][kind, node].astype(np.int64)

    def _odds(self, depth: int, inputs: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        weights = self.weights[depth].T
        odds = weights[-1][gate]
        for weight, value in zip(weights, inputs, strict=False):
            odds += weight[gate] * value
        return np.clip(odds, -30, 30)

    def learn(self, kind: np.ndarray, slots: np.ndarray, code: np.ndarray, rate: float) -> None:
        """One online step for each bit of a few words."""
        for depth in range(CODE_BITS):
            bit = (code >> (CODE_BITS - 1 - depth)) & 1
            inputs, gate = self._inputs(depth, kind, slots, code >> (CODE_BITS - depth), bit + 1)
            step = rate * (bit - 1 / (1 + np.exp(-self._odds(depth, inputs, gate))))
            for i, value in enumerate(inputs):
                self.weights[depth, :, i] += np.bincount(gate, step * np.clip(value, -8, 8), self.LEVELS)
            self.weights[depth, :, -1] += np.bincount(gate, step, self.LEVELS)
            self.hits[depth] += np.bincount(gate, minlength=self.LEVELS)

    def first_bits(self, kind: np.ndarray, slots: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Natural log probability of the first bits of each word's code after the words before it."""
        logs = np.zeros(len(code))
        for depth in range(NEXT_BITS):
            bit = (code >> (CODE_BITS - 1 - depth)) & 1
            odds = self._odds(depth, *self._inputs(depth, kind, slots, code >> (CODE_BITS - depth), 0))
            logs -= np.log1p(np.exp(np.where(bit == 1, -odds, odds)))
        return logs

    def later_bits(self) -> np.ndarray:
        """Natural log probability of the later bits of every code in every kind, given its first bits."""
        logs = np.zeros((KINDS, 1 << NEXT_BITS))
        for depth in range(NEXT_BITS, CODE_BITS):
            count = 1 << depth
            odds = self._odds(depth, *self._inputs(depth, np.repeat(np.arange(KINDS), count), None,
                                                   np.tile(np.arange(count), KINDS), 0)).reshape(KINDS, count)
            logs = np.stack([logs - np.logaddexp(0, odds), logs - np.logaddexp(0, -odds)], axis=2).reshape(KINDS, -1)
        return logs


def refine_weights(docs: DataFrame, mixer: BitMixer, table: np.ndarray, rate: float = 0.0001, group: int = 8000) -> None:
    """Learn on from every word of all texts.

    Each batch of texts starts from the mixer's weights. The results are averaged, each weight by
    the words that it was learned from.
    """
    shared, hashes = docs.sparkSession.sparkContext.broadcast((mixer, table)), WordHashes(plain=False)

    sums_of = [f"weight{i}" for i in range(mixer.INPUTS)]

    def learn(batch: pa.RecordBatch):
        start, table = shared.value
        own = copy(start)
        own.weights, own.hits = start.weights.copy(), np.zeros_like(start.hits)
        for part in text_slices(batch, 2_000_000):
            tokens = Tokens.read(part.column("text").to_pylist(), hashes, table)
            kind, slots, code = tokens.kind, tokens.slots(), _codes(tokens.word)
            # Words of one text are spread over the groups.
            order = np.random.default_rng(len(code)).permutation(len(code))
            for i in range(0, len(order), group):
                some = order[i:i + group]
                own.learn(kind[some], slots[:, some], code[some], rate)
        hits = own.hits.reshape(-1)
        sums = own.weights.reshape(len(hits), -1) * hits[:, None]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(hits))), pa.array(hits), *map(pa.array, sums.T.copy())],
                                         ["slot", "hits", *sums_of])

    found = (map_batches(docs.select("text"), learn, ", ".join(["slot long", "hits double", *[f"{c} double" for c in sums_of]]))
             .groupBy("slot").agg(*[F.sum(c).alias(c) for c in ("hits", *sums_of)]).filter("hits > 0").toArrow())
    slot, hits = np.asarray(found["slot"]), np.asarray(found["hits"])
    mixer.weights.reshape(-1, mixer.INPUTS)[slot] = np.stack([np.asarray(found[c]) for c in sums_of], axis=1) / hits[:, None]
    mixer.hits.reshape(-1)[slot] += hits


@dataclass
class TextModel:
    """What a task needs to score texts."""

    kinds: np.ndarray
    mixer: BitMixer
    later_bits: np.ndarray
    kind_logs: np.ndarray
    code_shares: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def fit_text_model(docs: DataFrame, sample_texts: int = 2000, seed: int = 5) -> tuple[TextModel, DataFrame, int, int]:
    """The model, the counts of all words, and the numbers of tokens and distinct tokens.

    About ``sample_texts`` texts give the kinds and the mixing weights their first values; all texts refine them.
    """
    total = docs.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = (docs.filter(F.col("text").isNotNull() & (draw < min(1.0, sample_texts / max(1, total))))
              .select("text").toArrow().column("text").to_pylist()) or [""]
    kinds = refine_kinds(docs, find_kinds(sample))
    counted = stored(count_words(docs, kinds), "words")
    by_kind = counted.filter(F.col("kind") < KINDS)
    words = stored(by_kind.groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens_seen, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    code = F.shiftrightunsigned("word", 64 - CODE_BITS).cast("int")
    table = by_kind.groupBy(code.alias("code"), "kind").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((KINDS, 1 << CODE_BITS))
    counts[np.asarray(table["kind"]), np.asarray(table["code"])] = np.asarray(table["n"])
    sizes = words.groupBy(code.alias("code")).count().toArrow()
    per_code = np.zeros(1 << CODE_BITS)
    per_code[np.asarray(sizes["code"])] = np.asarray(sizes["count"])

    pairs = counted.filter(F.col("kind") == KINDS).select(F.col("word").cast("int"), "n").toArrow()
    following = np.zeros(2 * SLOTS << NEXT_BITS)
    following[np.asarray(pairs["word"])] = np.asarray(pairs["n"])
    del pairs

    mixer = BitMixer(counts, following.reshape(2 * SLOTS, -1))
    tokens = Tokens.read(sample, WordHashes(plain=False), kinds)
    kind, slots, codes = tokens.kind, tokens.slots(), _codes(tokens.word)
    order = np.random.default_rng(seed).permutation(len(codes))[:400_000] if tokens_seen else []
    for start in range(0, len(order), 500):
        part = order[start:start + 500]
        mixer.learn(kind[part], slots[:, part], codes[part], 0.002 / (1 + start / 100_000))
    refine_weights(docs, mixer, kinds)

    # The least count, a power of two, from which at most HEAD_WORDS words remain.
    steps = words.groupBy(F.floor(F.log2("n")).alias("step")).count().orderBy("step").collect()
    left, least = distinct, 1
    for row in steps:
        if left <= HEAD_WORDS:
            break
        left, least = left - row["count"], 2 << row["step"]
    head = words.filter(F.col("n") >= least).toArrow().combine_chunks()
    keys = np.asarray(head["word"]).astype(np.int64).view(np.uint64)
    rank = np.argsort(keys)
    share = counts.sum(axis=1) + 1
    model = TextModel(kinds, mixer, mixer.later_bits().astype(np.float32), np.log(share / share.sum()),
                      np.log10(counts.sum(axis=0) + 0.5 * (per_code + 1)).astype(np.float32),
                      keys[rank], np.asarray(head["n"]).astype(np.int64)[rank])
    return model, words, int(tokens_seen), int(distinct)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows whose ``held_out`` is false.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end per text.
    ``base_score`` is the smoothed unigram's, ``score`` the model's, and ``bits_per_byte`` that of ``score`` over the text's
    bytes (null for empty texts). Null texts count as empty: they have the end alone. Each input row gives
    one row; columns other than doc_id, text and held_out are not read.
    """
    model, words, tokens, distinct = fit_text_model(docs.filter(~F.col("held_out")))
    shared, hashes = docs.sparkSession.sparkContext.broadcast(model), WordHashes(plain=False)

    def score(batch: pa.RecordBatch):
        model, rng = shared.value, np.random.default_rng()
        for part in text_slices(batch, 2_000_000):
            read = Tokens.read(part.column("text").to_pylist(), hashes, model.kinds)
            flat, sizes, kind = read.word, read.sizes, read.kind
            word, at = np.unique(flat, return_inverse=True)
            place = np.minimum(np.searchsorted(model.words, word), max(0, len(model.words) - 1))
            known = model.words[place] == word if len(model.words) else np.zeros(len(word), dtype=bool)
            count_logs = np.where(known, np.log10(model.counts[place] + 0.5), 0.0) if len(model.words) else np.zeros(len(word))
            code = _codes(flat)
            logs = model.mixer.first_bits(kind, read.slots(), code) + model.later_bits[kind, code]
            mixed = (_sums(logs, sizes) + model.kind_logs[read.text_kind]) / np.log(10)
            rare = ~known[at]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("held_out"), pa.array(rng.integers(0, 1 << 62, len(sizes))),
                pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()), pa.array(sizes.astype(np.int64)),
                pa.array(_sums(known[at].astype(np.int64), sizes).astype(np.int64)), pa.array(_sums(count_logs[at], sizes)),
                pa.array(mixed - _sums(model.code_shares[code], sizes)),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(_sums(rare.astype(np.int64), sizes))).astype(np.int32),
                                         flat[rare].view(np.int64))],
                ["doc_id", "held_out", "row", "n_bytes", "n_tokens", "n_known", "count_logs", "mixed", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(map_batches(docs.select("doc_id", "text", "held_out"), score,
                                f"doc_id {kind}, held_out boolean, row long, n_bytes long, n_tokens long, n_known long, "
                                "count_logs double, mixed double, rare array<long>"), "scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs")))
    logs = F.col("count_logs") + F.coalesce("more_logs", F.lit(0.0))
    level = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return (scored.join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * level).alias("base_score"),
                    (logs + F.col("mixed")).alias("score"), "n_bytes")
            .withColumn("bits_per_byte", F.when(F.col("n_bytes") > 0, -F.col("score") * float(np.log2(10)) / F.col("n_bytes")))
            .drop("n_bytes"))
