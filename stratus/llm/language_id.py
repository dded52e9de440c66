"""Language identification from averaged subword embeddings.

Words are bags of hashed byte n-grams; a text is the average of its word
vectors, and a linear softmax names its language. The model is trained by
stochastic gradient descent in numpy on a bounded sample of labelled texts and
calibrated on texts it did not see. For scoring, embeddings and softmax weights
fold into one small table of per-language weights, so each distinct word is
worked out once per worker.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import LONGEST_SAMPLED, MEMO_SIZE, map_batches, sampled_share, subword_buckets, text_slices

UNDETERMINED = "und"
NGRAMS = (2, 3, 4, 5)


@dataclass
class LanguageModel:
    """Language names, folded subword weights, and the calibration of their scores."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def __post_init__(self) -> None:
        self._memo: dict[bytes, int] = {}
        self._table = np.zeros((0, len(self.languages)), dtype=np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def probabilities(self, texts: list[list[bytes]]) -> np.ndarray:
        """Calibrated probability of each language for texts given as words."""
        if len(self._memo) > MEMO_SIZE:
            self.__post_init__()
        fresh = list(set().union(*texts).difference(self._memo))
        if fresh:
            index, bucket = subword_buckets(fresh, NGRAMS, len(self.weights))
            sums = np.stack([np.bincount(index, self.weights[bucket, c], len(fresh))
                             for c in range(len(self.languages))], axis=1)
            self._memo.update(zip(fresh, range(len(self._table), len(self._table) + len(fresh)), strict=True))
            means = sums / np.bincount(index, minlength=len(fresh))[:, None]
            self._table = np.concatenate([self._table, means.astype(np.float32)])
        known = self._memo.__getitem__
        logits = np.stack([self._table[list(map(known, words))].mean(axis=0, dtype=np.float64) if words
                           else np.zeros(len(self.languages)) for words in texts]) + self.bias
        return _softmax(logits / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def words_of(text: str | None) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").split() if text else []


def _pieces(texts: list[str], labels: np.ndarray, size: int) -> tuple[list[list[bytes]], np.ndarray]:
    """Texts cut into runs of up to ``size`` words, so that short texts are learned too."""
    found, owner = [], []
    for text, label in zip(texts, labels, strict=True):
        words = words_of(text)
        for start in range(0, len(words), size):
            found.append(words[start:start + size])
            owner.append(label)
    return found, np.array(owner, dtype=np.int64)


def train(texts: list[str], languages: list[str], buckets: int = 1 << 14, dimensions: int = 16,
          epochs: int = 3, piece_words: int = 40, precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit the model on texts with their languages; one in five texts calibrates it.

    ``precision`` sets the score from which answers count as accepted: above
    it, at least that share of the calibration texts is named rightly.
    """
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages], dtype=np.int64)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    hold = order[:len(order) // 5] if len(order) >= 25 else order
    fit = order[len(order) // 5:] if len(order) >= 25 else order
    pieces, owner = _pieces([texts[i] for i in fit], label[fit], piece_words)

    embeddings = rng.normal(0, 0.3, (buckets, dimensions)).astype(np.float32)
    softmax = np.zeros((dimensions, len(names)), dtype=np.float32)
    bias = np.zeros(len(names), dtype=np.float32)
    balance = (len(owner) / (len(names) * np.maximum(np.bincount(owner, minlength=len(names)), 1))) ** 0.5
    batch, steps, step = 128, max(1, epochs * -(-len(pieces) // 128)), 0
    for _ in range(epochs):
        shuffled = rng.permutation(len(pieces))
        for start in range(0, len(shuffled), batch):
            rows = shuffled[start:start + batch]
            bags = _bags([pieces[i] for i in rows], buckets)
            rate = 1.0 - step / steps
            step += 1
            hidden = bags @ embeddings
            error = _softmax(hidden @ softmax + bias).astype(np.float32)
            error[np.arange(len(rows)), owner[rows]] -= 1
            error *= (balance[owner[rows]] / len(rows))[:, None].astype(np.float32)
            back = error @ softmax.T
            softmax -= 5 * rate * (hidden.T @ error)
            bias -= 0.5 * rate * error.sum(axis=0)
            embeddings -= 200 * rate * (bags.T @ back)
    model = LanguageModel(names, (embeddings @ softmax).astype(np.float32), bias.astype(np.float64), 1.0, 0.0)
    return _calibrated(model, *_pieces([texts[i] for i in hold], label[hold], piece_words), precision)


def _bags(pieces: list[list[bytes]], buckets: int) -> np.ndarray:
    """Average subword bag of each piece: word bags are means, and pieces average their words."""
    flat = [w for words in pieces for w in words]
    piece = np.repeat(np.arange(len(pieces)), [len(w) for w in pieces])
    index, bucket = subword_buckets(flat, NGRAMS, buckets)
    share = 1 / np.bincount(index, minlength=len(flat)) / np.bincount(piece)[piece]
    return np.bincount(piece[index] * buckets + bucket, share[index],
                       len(pieces) * buckets).reshape(len(pieces), buckets).astype(np.float32)


def _calibrated(model: LanguageModel, pieces: list[list[bytes]], owner: np.ndarray, precision: float) -> LanguageModel:
    if not pieces:
        return model
    logits = np.log(np.maximum(model.probabilities(pieces), 1e-30))

    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(owner)), owner] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    scores = _softmax(logits / model.temperature)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == owner
    order = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1))
    model.threshold = float(best[order[good[-1]]]) if len(good) else 1.0
    return model


def fit_languages(docs: DataFrame, sample_texts: int = 3000, seed: int = 7) -> LanguageModel | None:
    """Train on about ``sample_texts`` labelled texts, shared evenly among the languages.

    ``docs`` needs doc_id, text and lang; rows without text or language are
    left out, and so are texts of over ``LONGEST_SAMPLED`` bytes. Null if nothing is labelled.
    """
    size = F.octet_length("text")
    labelled = docs.filter(F.col("lang").isNotNull() & (size <= LONGEST_SAMPLED)).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r for r in labelled.groupBy("lang").agg(F.count("*").alias("n"), F.sum(size).alias("size")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, r in sizes.items() for x in (
        lang, sampled_share(sample_texts / len(sizes), r["n"], r["size"], len(sizes)))])
    # A row's hash decides, so repeated runs draw the same texts.
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.filter(draw < share[F.col("lang")]).select("text", "lang").toArrow()
    if not rows.num_rows:
        rows = labelled.select("text", "lang").limit(sample_texts).toArrow()
    return train(rows.column("text").to_pylist(), rows.column("lang").to_pylist(), seed=seed)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of each text, its probability, and whether that passes the rejection threshold.

    Texts that are null or hold no letter are ``und`` with score 0 and are
    never accepted, as are all texts without a model. Each input row gives one
    row; columns other than doc_id and text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batch: pa.RecordBatch):
        model = shared.value
        for part in text_slices(batch, 4_000_000):
            texts = part.column("text").to_pylist()
            lettered = np.array([model is not None and any(map(str.isalpha, t or "")) for t in texts])
            best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if lettered.any():
                chances = model.probabilities([words_of(texts[i]) for i in np.flatnonzero(lettered)])
                score[lettered] = chances.max(axis=1)
                for i, k in zip(np.flatnonzero(lettered), chances.argmax(axis=1), strict=True):
                    best[i] = model.languages[k]
            accepted = lettered & (score >= (model.threshold if model else 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(best), pa.array(score), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), identify,
                       f"doc_id {kind}, lang_pred string, score double, accepted boolean")
