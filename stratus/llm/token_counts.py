"""Token counts of texts under a word-level BPE vocabulary.

Pre-tokens new to a worker are held together as one ragged integer array.
In each step every sequence applies its own lowest-rank pair, all at once;
when no sequence has a known pair left, the surviving symbols are counted.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from stratus.llm.common import MEMO_SIZE, map_batches, text_slices

WORD_END = "</w>"
NO_PAIR = np.iinfo(np.int64).max


def _byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b if b in printable else next(shifted)) for b in range(256)]


class PairMerger:
    """Counts the symbols that are left of words after all merges."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self._size = np.int64(len(vocabulary))
        symbols = _byte_symbols()
        self._inner = np.array([vocabulary[s] for s in symbols], dtype=np.int64)
        self._last = np.array([vocabulary[s + WORD_END] for s in symbols], dtype=np.int64)
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] * int(self._size) + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        self._made = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(f"{split}|\\n")
        special = [t["content"] for t in spec["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._memo: dict[str, int] = {}

    def merged_lengths(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty word once no known pair is left."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        flat = np.frombuffer(b"".join(words), dtype=np.uint8)
        last = np.zeros(len(flat), dtype=bool)
        last[np.cumsum(lengths) - 1] = True
        symbols = np.where(last, self._last[flat], self._inner[flat])
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            ranks = self._pair_ranks(symbols, owner)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            active = lowest < NO_PAIR
            chosen = (ranks == np.repeat(lowest, np.diff([*starts, len(owner)]))) & (ranks < NO_PAIR)
            # Of overlapping pairs, such as those of "aaa", every second one merges.
            hits = np.flatnonzero(chosen)
            run_start = np.diff(hits, prepend=-2) != 1
            offset = np.arange(len(hits)) - np.maximum.accumulate(np.where(run_start, np.arange(len(hits)), 0))
            hits = hits[offset % 2 == 0]
            symbols[hits] = self._made[ranks[hits]]
            keep = np.repeat(active, np.diff([*starts, len(owner)]))
            keep[hits + 1] = False
            sizes = np.bincount(owner, minlength=len(words)) - np.bincount(owner[hits], minlength=len(words))
            present = owner[starts]
            counts[present] = sizes[present]
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        keys = symbols[:-1] * self._size + symbols[1:]
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        known = (self._keys[at] == keys) & (owner[:-1] == owner[1:])
        return np.append(np.where(known, self._ranks[at], NO_PAIR), NO_PAIR)

    def pre_tokens(self, chunks: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        """Words of texts without white space, as the vocabulary's own rules cut them, and whose they are."""
        text = b"\n".join(chunks).decode("utf-8", "surrogatepass")
        # Lower-casing works by single characters, so a final sigma stays a plain one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        found = self._words.findall(text)
        ends = np.fromiter(("\n".__eq__(w) for w in found), dtype=bool, count=len(found))
        words = [w.encode("utf-8", "surrogatepass") for w in found if w != "\n"]
        return words, np.cumsum(ends)[~ends]

    def _learn(self, chunks: list[bytes]) -> None:
        words, owner = self.pre_tokens(chunks)
        distinct = list(set(words))
        left = dict(zip(distinct, self.merged_lengths(distinct).tolist(), strict=True)) if distinct else {}
        sizes = np.fromiter(map(left.__getitem__, words), dtype=np.int64, count=len(words))
        totals = np.bincount(owner, weights=sizes, minlength=len(chunks)).astype(np.int64)
        self._memo.update(zip(chunks, totals.tolist(), strict=True))

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; a null text has none.

        No word and no normalisation reaches over white space, so texts are
        looked up by the chunks between it.
        """
        counts = np.zeros(len(texts), dtype=np.int64)
        chunks: list[list[bytes]] = []
        for i, text in enumerate(texts):
            if text and self._special:
                pieces = self._special.split(text)
                counts[i] = len(pieces) - 1
                text = " ".join(pieces)
            chunks.append(text.encode("utf-8", "surrogatepass").split() if text else [])
        if len(self._memo) > MEMO_SIZE:
            self._memo.clear()
        fresh = list(set().union(*chunks).difference(self._memo))
        if fresh:
            self._learn(fresh)
        known = self._memo.__getitem__
        return counts + np.fromiter((sum(map(known, c)) for c in chunks), dtype=np.int64, count=len(texts))


_mergers: dict[str, PairMerger] = {}


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds a context of ``limit`` tokens.

    ``vocabulary`` is the path of a word-level BPE file in JSON, readable on
    every machine. Null and empty texts have 0 bytes and 0 tokens; each input
    row gives one row, repeated or null ids included; other columns are not read.
    """
    def count(batch: pa.RecordBatch):
        merger = _mergers.get(vocabulary) or _mergers.setdefault(vocabulary, PairMerger(vocabulary))
        for part in text_slices(batch):
            tokens = merger.count(part.column("text").to_pylist())
            n_bytes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), n_bytes, pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), count,
                       f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
