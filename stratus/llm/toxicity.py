"""Toxic spans and document scores from a linear-chain conditional random field.

Words of labelled documents are tagged first: in toxic documents, words whose
form or beginning occurs there far more often than chance allows. The field
learns these tags from hashed word features and from the tag of the
neighbouring word. Forward-backward marginals over whole texts then give the
offending spans and, calibrated on documents the field did not see, the
document scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import (
    LONGEST_SAMPLED, MEMO_SIZE, map_batches, plain_words, sampled_share, subword_buckets, text_slices,
)

_SPAN_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
#: Beginnings of a word, in bytes, that are features of their own.
STARTS = (4, 5, 6)
#: Likelihood ratios from which a word may count as telling; each training picks one.
LEVELS = (12.0, 15.0, 20.0, 25.0, 30.0, 40.0, 60.0)
#: Words and texts that training looks at together, so that its memory hardly grows with the sample.
WORDS_AT_ONCE, TEXTS_AT_ONCE = 1 << 18, 20


def scan_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray, width: int = 256) -> np.ndarray:
    """All values of r[t] = (a[t] + b[t] r[t-1]) / (c[t] + d[t] r[t-1]), with r before the first 1.

    Each step is a 2x2 matrix. Rows of ``width`` steps are multiplied side by
    side, the rows are chained, and a second pass fills in every value, so a
    very long text takes no longer than many short ones.
    """
    n = len(a)
    rows = -(-n // width)
    a, b, c, d = (np.append(x, np.full(rows * width - n, y)).reshape(rows, width).T.copy()
                  for x, y in ((a, 0.0), (b, 1.0), (c, 1.0), (d, 0.0)))
    p, q, r, s = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for t in range(width):
        p, q, r, s = b[t] * p + a[t] * r, b[t] * q + a[t] * s, d[t] * p + c[t] * r, d[t] * q + c[t] * s
        scale = 1 / (p + q + r + s)
        p, q, r, s = p * scale, q * scale, r * scale, s * scale
    entry = np.ones(rows)
    value = 1.0
    for k, (pk, qk, rk, sk) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist(), strict=True)):
        entry[k] = value
        value = (pk * value + qk) / (rk * value + sk)
    out = np.empty((width, rows))
    for t in range(width):
        entry = out[t] = (a[t] + b[t] * entry) / (c[t] + d[t] * entry)
    return out.T.reshape(-1)[:n]


def marginals(odds: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of the toxic tag for each word, with the forward and backward odds.

    ``odds`` are the words' own odds, ``first`` marks the first word of each
    text, ``moves[i, j]`` weighs tag j after tag i; a text starts as after a clean word.
    """
    start = moves[0, 1] / moves[0, 0]
    forward = scan_odds(odds * np.where(first, start, moves[0, 1]), odds * np.where(first, start, moves[1, 1]),
                        np.where(first, 1.0, moves[0, 0]), np.where(first, 1.0, moves[1, 0]))
    last = np.append(first[1:], True)
    coming = np.append(odds[1:], 1.0)
    backward = scan_odds(*(x[::-1] for x in (
        np.where(last, 1.0, moves[1, 0]), np.where(last, 1.0, moves[1, 1] * coming),
        np.where(last, 1.0, moves[0, 0]), np.where(last, 1.0, moves[0, 1] * coming))))[::-1]
    both = forward * backward
    return both / (1 + both), forward, backward


def word_features(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word index, bucket and value of each feature.

    The whole word weighs more than its beginnings, so that what a known word
    explains is not laid on harmless words that begin like it.
    """
    index, bucket = subword_buckets(words, (), buckets, STARTS)
    value = np.ones(len(index))
    value[:len(words)] = 4.0
    return index, bucket, value


@dataclass
class ToxicityModel:
    """Feature weights, tag transitions, and the logistic map from marginals to a score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    score_weights: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0, 0.0]))

    def __post_init__(self) -> None:
        self._memo: dict[bytes, float] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_memo"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def word_odds(self, words: list[bytes]) -> np.ndarray:
        index, bucket, value = word_features(words, len(self.weights))
        logits = np.bincount(index, self.weights[bucket] * value, len(words)) + self.bias
        return np.exp(np.clip(logits, -30, 30))

    def tag(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Toxic chance of each word of the texts in a row, and the texts' word counts."""
        if len(self._memo) > MEMO_SIZE:
            self._memo.clear()
        fresh = list(set().union(*texts).difference(self._memo))
        if fresh:
            self._memo.update(zip(fresh, self.word_odds(fresh).tolist(), strict=True))
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        known = self._memo.__getitem__
        odds = np.fromiter((known(w) for words in texts for w in words), dtype=np.float64, count=int(sizes.sum()))
        if not len(odds):
            return odds, sizes
        first = np.zeros(len(odds), dtype=bool)
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        return marginals(odds, first, self.moves)[0], sizes

    def summaries(self, chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per text: a constant, the logit of its surest word, and the log of its expected toxic words."""
        out = np.zeros((len(sizes), 3))
        out[:, 0], out[:, 1] = 1, -12
        filled = sizes > 0
        if filled.any():
            starts = (np.cumsum(sizes) - sizes)[filled]
            top = np.clip(np.maximum.reduceat(chances, starts), 6e-6, 1 - 6e-6)
            out[filled, 1] = np.log(top / (1 - top))
            out[filled, 2] = np.log1p(np.add.reduceat(chances, starts))
        return out

    def scores(self, chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.summaries(chances, sizes) @ self.score_weights, -30, 30)))


def _ratios(item: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How surely each distinct item occurs in toxic documents more often than chance explains.

    ``item`` and ``doc`` list who occurs where. The value is the likelihood ratio
    against the overall share of toxic documents, 0 for items mostly of clean ones.
    """
    pairs = np.unique(item.astype(np.int64) * len(toxic) + doc)
    kind = pairs // len(toxic)
    inside = np.bincount(kind, toxic[pairs % len(toxic)], int(item.max()) + 1)
    total = np.bincount(kind, minlength=len(inside))
    base = toxic.mean()
    share = inside / np.maximum(total, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(inside > 0, inside * np.log(share / base), 0)
                     + np.where(total > inside, (total - inside) * np.log((1 - share) / (1 - base)), 0))
    return np.where(share > max(0.5, base), ratio, 0.0)


def word_evidence(names: list[bytes], kind: np.ndarray, doc: np.ndarray, toxic: np.ndarray, fit: np.ndarray) -> np.ndarray:
    """For each word of ``names``, the greatest likelihood ratio of its form and its beginnings.

    ``kind`` lists the words of all texts as places in ``names``, and ``doc`` whose they are.
    Only texts in ``fit`` are counted; words of the others share what their beginnings show there.
    """
    evidence = np.zeros(len(names))
    counted = fit[doc]
    number = np.cumsum(fit) - 1
    pairs = np.unique(kind[counted].astype(np.int64) * len(toxic) + number[doc[counted]])
    kind, doc = pairs // len(toxic), pairs % len(toxic)
    for cut in (None, *STARTS):
        forms: dict[bytes, int] = {}
        form = np.fromiter((forms.setdefault(w[:cut], len(forms)) for w in names), dtype=np.int64, count=len(names))
        ratio = np.zeros(len(forms))
        found = _ratios(form[kind], doc, toxic[fit])
        ratio[:len(found)] = found
        evidence = np.maximum(evidence, ratio[form])
    return evidence


def least_evidence(top: np.ndarray, toxic: np.ndarray, share: float) -> float:
    """The evidence from which a word tells most about its text, judged on texts that gave none of it.

    ``top`` is the greatest evidence in each text. Texts count so that toxic ones make up ``share``.
    """
    weight = np.where(toxic > 0, share / max(1e-9, toxic.mean()), (1 - share) / max(1e-9, 1 - toxic.mean()))
    best, least = 1e-9, LEVELS[-1]
    for level in reversed(LEVELS):
        told = 0.0
        for touched in (top >= level, top < level):
            for group in (toxic > 0, toxic == 0):
                both = weight[touched & group].sum()
                if both:
                    told += both * np.log(both * weight.sum() / weight[touched].sum() / weight[group].sum())
        # Of levels that tell as much, the lowest knows the most words.
        if told >= best * (1 - 1e-9):
            best, least = max(best, told), level
    return least


def _log_odds(share: float) -> float:
    return float(np.log((share + 1e-3) / (1 - share + 1e-3)))


def train(texts: list[str], toxic: list[int], share: float | None = None, buckets: int = 1 << 18,
          steps: int = 40) -> ToxicityModel:
    """Fit the field on two thirds of the texts; the rest decide which words tell, and the document score.

    ``share`` is the share of toxic texts where scores will be used, by default that of ``texts``.
    """
    distinct = dict(zip(texts, toxic, strict=True))
    label = np.array(list(distinct.values()), dtype=np.float64)
    fit = np.arange(len(distinct)) % 3 != 0 if len(distinct) >= 30 else np.ones(len(distinct), dtype=bool)
    kinds: dict[bytes, int] = {}
    coded, chosen = [], []
    for i, text in enumerate(distinct):
        words = plain_words(text)
        if words:
            coded.append(np.fromiter((kinds.setdefault(w, len(kinds)) for w in words), dtype=np.int32, count=len(words)))
            chosen.append(i)
    model = ToxicityModel(np.zeros(buckets), -6.0, np.array([[0.9, 0.1], [0.5, 0.5]]))
    if share is None:
        share = label.mean() if len(label) else 0.0
    learned, marked = fit[chosen], label[chosen]
    if len(set(marked[learned])) < 2:
        model.score_weights = np.array([_log_odds(share), 0, 0])
        return model
    rest = ~fit if len(set(label[~fit])) == 2 else fit
    sizes, kind, names = np.array([len(c) for c in coded]), np.concatenate(coded), list(kinds)
    doc = np.repeat(np.arange(len(coded), dtype=np.int32), sizes)
    del coded, kinds
    evidence = word_evidence(names, kind, doc, marked, learned)
    top = np.zeros(len(distinct))
    np.maximum.at(top, np.array(chosen)[doc], evidence[kind])
    telling = evidence >= least_evidence(top[rest], label[rest], share)
    used = learned[doc]
    tags = (telling[kind] & (marked[doc] > 0))[used].astype(np.float64)
    _fit_field(model, names, kind[used], sizes[learned], tags, steps)
    unseen = [t for t, use in zip(distinct, rest, strict=True) if use]
    summary = np.concatenate([model.summaries(*model.tag([plain_words(t) for t in unseen[i:i + TEXTS_AT_ONCE]]))
                              for i in range(0, len(unseen), TEXTS_AT_ONCE)])
    model.score_weights = _logistic(summary, label[rest])
    # The sample may hold more toxic texts than there are elsewhere.
    model.score_weights[0] += _log_odds(share) - _log_odds(label[rest].mean())
    model.__post_init__()
    return model


def _fit_field(model: ToxicityModel, names: list[bytes], kind: np.ndarray, sizes: np.ndarray, tags: np.ndarray,
               steps: int) -> None:
    """Climb the conditional likelihood of the tags by scaled gradients over all texts."""
    parts = [word_features(names[i:i + WORDS_AT_ONCE], len(model.weights)) for i in range(0, len(names), WORDS_AT_ONCE)]
    index = np.concatenate([part[0] + i * WORDS_AT_ONCE for i, part in enumerate(parts)])
    bucket, value = (np.concatenate([part[k] for part in parts]) for k in (1, 2))
    del parts
    starts = np.cumsum(sizes) - sizes
    first = np.zeros(len(kind), dtype=bool)
    first[starts] = True
    # Stretches of whole texts: chances in one text do not depend on another.
    cuts = [*starts[np.flatnonzero(np.diff(starts // WORDS_AT_ONCE, prepend=-1))].tolist(), len(kind)]
    stretches = [slice(*ends) for ends in zip(cuts, cuts[1:])]
    inner = np.flatnonzero(~first)
    pair = np.bincount((tags[inner - 1] * 2 + tags[inner]).astype(np.int64), minlength=4).reshape(2, 2) + 1.0
    del inner
    # Transitions start from the tags' own counts, freed of what the words explain.
    model.moves = pair / pair.sum(axis=1, keepdims=True)
    speed = np.full(len(model.weights), 1e-8)
    prior, bias_speed = 1e-3, 1e-8
    missed = np.empty(len(kind))
    for _ in range(steps):
        logits = np.bincount(index, model.weights[bucket] * value, len(names)) + model.bias
        word_odds = np.exp(np.clip(logits, -30, 30))
        expected = np.ones((2, 2))
        for part in stretches:
            odds = word_odds[kind[part]]
            chance, forward, backward = marginals(odds, first[part], model.moves)
            missed[part] = tags[part] - chance
            expected += _expected_moves(odds, forward, backward, np.flatnonzero(~first[part]), model.moves)
        error = np.bincount(kind, missed, len(names))
        gradient = np.bincount(bucket, error[index] * value, len(model.weights)) - prior * model.weights
        speed += gradient ** 2
        model.weights += 0.5 * gradient / np.sqrt(speed)
        bias_speed += error.sum() ** 2
        model.bias += 0.5 * error.sum() / np.sqrt(bias_speed)
        model.moves = model.moves * (pair / expected) ** 0.3
        model.moves /= model.moves.sum(axis=1, keepdims=True)


def _expected_moves(odds: np.ndarray, forward: np.ndarray, backward: np.ndarray, inner: np.ndarray,
                    moves: np.ndarray) -> np.ndarray:
    """How often each tag is expected to follow each other one; ``inner`` are the words that do not begin a text."""
    before, now = forward[inner - 1], odds[inner] * backward[inner]
    joint = np.stack([np.full(len(inner), moves[0, 0]), moves[0, 1] * now, before * moves[1, 0], before * moves[1, 1] * now])
    return (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(hessian, x.T @ (y - p) - ridge * w), -2, 2)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = 3000, seed: int = 11) -> ToxicityModel:
    """Train on about ``sample_texts`` labelled texts, half of them toxic where there are as many.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic; rows without
    text or label are left out, and so are texts of over ``LONGEST_SAMPLED`` bytes, so the sample fits into memory.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    size = F.octet_length("text")
    labelled = docs.filter(size <= LONGEST_SAMPLED).select("doc_id", size.alias("size")).join(known, "doc_id")
    found = {r["toxic"]: r for r in labelled.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
    sizes = {toxic: r["n"] for toxic, r in found.items()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    clean, toxic = (sampled_share(sample_texts / 2, r["n"], r["size"], 2) if (r := found.get(k)) else 1.0 for k in (0, 1))
    chosen = labelled.filter(draw < F.when(F.col("toxic") == 1, toxic).otherwise(clean)).select("doc_id", "toxic").distinct()
    rows = docs.filter(size <= LONGEST_SAMPLED).select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toArrow()
    return train(rows.column("text").to_pylist(), rows.column("toxic").to_pylist(),
                 sizes.get(1, 0) / max(1, sum(sizes.values())))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Score, decision and offending character spans of each text.

    ``predicted`` is 1 from a score of ``threshold``; spans join neighbouring
    words whose toxic chance is at least one half, ends excluded. Null and
    empty texts are scored like texts without words and have no spans. Each
    input row gives one row; columns other than doc_id and text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch):
        model = shared.value
        for part in text_slices(batch, 1_000_000):
            texts = part.column("text").to_pylist()
            words = [plain_words(t) for t in texts]
            chances, sizes = model.tag(words)
            scores = model.scores(chances, sizes)
            spans: list[list[dict[str, int]]] = [[] for _ in texts]
            starts = np.cumsum(sizes) - sizes
            hits = np.flatnonzero(chances >= 0.5)
            for i in np.unique(np.searchsorted(starts + sizes, hits, side="right")):
                spans[i] = toxic_spans(texts[i], chances[starts[i]:starts[i] + sizes[i]])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "score", "predicted", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), score,
                       f"doc_id {kind}, score double, predicted int, spans array<struct<start:int,end:int>>")


def toxic_spans(text: str, chances: np.ndarray) -> list[dict[str, int]]:
    """Character spans of the words with a toxic chance of one half or more, neighbours joined."""
    found: list[dict[str, int]] = []
    previous = False
    for word, chance in zip(_SPAN_WORD.finditer(text), chances, strict=False):
        if chance >= 0.5:
            if previous:
                found[-1]["end"] = word.end()
            else:
                found.append({"start": word.start(), "end": word.end()})
        previous = chance >= 0.5
    return found
