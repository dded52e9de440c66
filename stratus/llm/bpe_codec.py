"""Texts to token ids and back under a word-level BPE vocabulary.

Encoding speculates and verifies. Each new word is first cut greedily into the longest
known tokens. A cut is what merging would give if no merge would join a pair of symbols
across any of its boundaries, so all boundaries of all new words are tested at once; only
words with a failing boundary are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stratus.llm.common import ByteBoundedMemo, map_batches, text_slices
from stratus.llm.token_counts import _byte_symbols

NEVER = np.iinfo(np.int64).max
#: Longest words, in bytes, that are merged side by side.
_SIDE_BY_SIDE = 64


class WordCodec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if spec.get("decoder") or model.get("ignore_merges") or not model.get("end_of_word_suffix"):
            raise ValueError(f"{path} is not a plain word-level BPE vocabulary")
        self._end = model["end_of_word_suffix"]
        self._ids: dict[str, int] = model["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile(f"({'|'.join(map(regex.escape, added))})") if added else None
        self._special_ids = {text: np.uint32(i).tobytes() for text, i in added.items()}
        self._symbol_of = dict(enumerate(_byte_symbols()))
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self._tokens = [b""] * (1 + max([*self._ids.values(), *added.values()]))
        for text, i in [*self._ids.items(), *added.items()]:
            self._tokens[i] = text.encode()
        self._read_merges([m if isinstance(m, list) else m.split(" ") for m in model["merges"]])
        self._memo = ByteBoundedMemo()

    def _read_merges(self, merges: list[list[str]]) -> None:
        left = np.array([self._ids[a] for a, _ in merges], dtype=np.int64)
        right = np.array([self._ids[b] for _, b in merges], dtype=np.int64)
        made = np.array([self._ids[a + b] for a, b in merges], dtype=np.int64)
        self._size = len(self._tokens)
        keys = left * self._size + right
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merge_of, self._made = dict(zip(keys.tolist(), range(len(merges)), strict=True)), made
        # How each token is made; one that no merge makes stands for itself.
        self._made_at = np.full(self._size, -1)
        self._left, self._right = np.arange(self._size), np.arange(self._size)
        self._made_at[made], self._left[made], self._right[made] = np.arange(len(merges)), left, right
        # Proposals are tokens that merging itself arrives at: made in one way only, of
        # earlier tokens, and not cut elsewhere by a merge that comes first.
        good = np.bincount(made, minlength=self._size) <= 1
        in_order = np.maximum(self._made_at[left], self._made_at[right]) < np.arange(len(merges))
        good[made] &= in_order
        good[made[in_order]] &= ~self._joined(left[in_order], right[in_order], np.flatnonzero(in_order))
        while not (good[made] <= good[left] & good[right]).all():
            good[made] &= good[left] & good[right]
        self._proposals = {text: i for text, i in self._ids.items() if good[i]}
        #: By its first symbols, the length of the longest token that starts so.
        self._reach: dict[str, int] = {}
        for text in self._proposals:
            self._reach[text[:3]] = max(self._reach.get(text[:3], 0), len(text))

    def _joined(self, a: np.ndarray, b: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether a merge ranked under ``before`` would join symbols across the boundary of each pair of tokens.

        Both tokens are taken apart from their last merge backwards, so that each step looks at
        symbols that lie side by side at one moment of merging. Of equal merges the left one comes first.
        """
        a, b = a.copy(), b.copy()
        a_ends, b_ends = before.astype(np.int64), before.astype(np.int64)
        joined = np.zeros(len(a), dtype=bool)
        left = np.arange(len(a))
        while len(left):
            x, y = a[left], b[left]
            rank = self._ranks_of(x, y)
            hit = (rank < a_ends[left]) & (rank <= b_ends[left]) & (rank < before[left])
            joined[left[hit]] = True
            made_x, made_y = self._made_at[x], self._made_at[y]
            take_x = made_x > made_y
            i, j = left[take_x], left[~take_x]
            a_ends[i], a[i] = made_x[take_x], self._right[x[take_x]]
            b_ends[j], b[j] = made_y[~take_x], self._left[y[~take_x]]
            left = left[~hit & (np.maximum(made_x, made_y) >= 0)]
        return joined

    def _propose(self, word: str) -> list[int] | None:
        """Longest known tokens from left to right, or none where the end cannot be reached."""
        known, out, start = self._proposals, [], 0
        whole = known.get(word + self._end)
        if whole is not None:
            return [whole]
        while start < len(word):
            reach = self._reach.get((word[start:start + 3] + self._end)[:3], 2)
            rest = known.get(word[start:] + self._end) if len(word) - start <= reach else None
            if rest is not None:
                return [*out, rest]
            for stop in range(min(len(word) - 1, start + reach), start, -1):
                token = known.get(word[start:stop])
                if token is not None:
                    out.append(token)
                    start = stop
                    break
            else:
                return None
        return out

    def _ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens; ``NEVER`` where there is none."""
        keys = a * self._size + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], NEVER)

    def merged(self, words: list[str]) -> list[list[int]]:
        """Tokens of words by merging the lowest-ranked pair of each again and again."""
        out: list[list[int]] = [[]] * len(words)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for size in np.unique(sizes):
            place = np.flatnonzero(sizes == size)
            if size > _SIDE_BY_SIDE:
                for i in place:
                    out[i] = self._merged_long(words[i])
                continue
            tokens = np.array([self._symbols(words[i]) for i in place], dtype=np.int64)
            ranks = self._ranks_of(tokens[:, :-1], tokens[:, 1:])
            # Each word merges one pair at a time, so those still merging stay equally long.
            ranks = np.column_stack([ranks, np.full(len(place), NEVER)])
            while True:
                at = ranks.argmin(axis=1)
                rank = ranks[np.arange(len(place)), at]
                for i in np.flatnonzero(rank == NEVER):
                    out[place[i]] = tokens[i].tolist()
                going = rank < NEVER
                if not going.any():
                    break
                place, tokens, ranks, at, rank = place[going], tokens[going], ranks[going], at[going], rank[going]
                row = np.arange(len(place))
                tokens[row, at] = self._made[rank]
                tokens = tokens[np.arange(tokens.shape[1]) != at[:, None] + 1].reshape(len(place), -1)
                ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(place), -1)
                for start in (at - 1, at):
                    inside = (start >= 0) & (start + 1 < tokens.shape[1])
                    r, c = row[inside], start[inside]
                    ranks[r, c] = self._ranks_of(tokens[r, c], tokens[r, c + 1])
        return out

    def _symbols(self, word: str) -> list[int]:
        return [self._ids[c] for c in word[:-1]] + [self._ids[word[-1] + self._end]]

    def _merged_long(self, word: str) -> list[int]:
        """The same for one word of any length, with its pairs in a heap."""
        symbols = self._symbols(word)
        following, previous = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        waiting: list[tuple[int, int]] = []

        def rank_at(i: int) -> int:
            if i < 0 or symbols[i] < 0 or following[i] >= len(symbols):
                return -1
            return self._merge_of.get(symbols[i] * self._size + symbols[following[i]], -1)

        def look(i: int) -> None:
            if (rank := rank_at(i)) >= 0:
                heapq.heappush(waiting, (rank, i))

        for i in range(len(symbols)):
            look(i)
        while waiting:
            rank, i = heapq.heappop(waiting)
            if rank_at(i) != rank:
                continue
            gone = following[i]
            symbols[i], symbols[gone] = int(self._made[rank]), -1
            following[i] = following[gone]
            if following[gone] < len(symbols):
                previous[following[gone]] = i
            look(previous[i])
            look(i)
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed token ids of non-empty words, written in the vocabulary's byte symbols."""
        cuts = [self._propose(w) for w in words]
        sizes = np.fromiter((len(c) if c else 0 for c in cuts), dtype=np.int64, count=len(cuts))
        flat = np.fromiter((t for c in cuts if c for t in c), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        pairs, which = np.unique(flat[inside] * self._size + flat[inside + 1], return_inverse=True)
        joined = self._joined(pairs // self._size, pairs % self._size, np.full(len(pairs), NEVER))
        failing = sizes == 0
        failing[owner[inside[joined[which]]]] = True
        again = np.flatnonzero(failing)
        for i, tokens in zip(again, self.merged([words[i] for i in again]), strict=True):
            cuts[i] = tokens
        return [np.array(c, dtype="<u4").tobytes() for c in cuts]

    def _learn(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """Packed ids of stretches of text without ASCII white space."""
        text = b"\n".join(chunks).decode("utf-8", "surrogatepass")
        # Lower-casing works by single characters, so a final sigma stays a plain one.
        found = self._words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        distinct = list(set(found) - {"\n"})
        symbols = [w.encode("utf-8", "surrogatepass").decode("latin-1").translate(self._symbol_of) for w in distinct]
        ids = dict(zip(distinct, self.encode_words(symbols), strict=True))
        out, parts = [], []
        for word in [*found, "\n"]:
            if word == "\n":
                out.append(b"".join(parts))
                parts = []
            else:
                parts.append(ids[word])
        return dict(zip(chunks, out, strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids (little-endian, unsigned, 32 bits) of each text; none for null.

        No word and no normalisation reaches over white space, so texts are looked
        up by the chunks between it.
        """
        pieces: list[list] = []
        for text in texts:
            parts = self._special.split(text) if text and self._special else [text or ""]
            pieces.append([p if p in self._special_ids else p.encode("utf-8", "surrogatepass").split() for p in parts])
        wanted = set().union(*(p for parts in pieces for p in parts if isinstance(p, list)))
        known = self._memo.lookup(wanted, self._learn)
        return [b"".join(self._special_ids[p] if isinstance(p, str) else b"".join(map(known.__getitem__, p)) for p in parts)
                for parts in pieces]

    def decode(self, ids: bytes) -> bytes:
        """Token texts with a space between, as this kind of vocabulary decodes; UTF-8."""
        return b" ".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_codecs: dict[str, WordCodec] = {}


def _codec(path: str) -> WordCodec:
    return _codecs.get(path) or _codecs.setdefault(path, WordCodec(path))


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens and packed token ids (little-endian, unsigned, 32 bits each) of every text.

    ``vocabulary`` is the path of a word-level BPE file in JSON, readable on every machine.
    Null and empty texts have no tokens and empty ids. Strings of special tokens inside a text become those
    tokens. Each input row gives one row, repeated or null ids included; other columns are not read.
    """
    def encode(batch: pa.RecordBatch):
        for part in text_slices(batch, 2_000_000):
            ids = _codec(vocabulary).encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), encode, f"doc_id {kind}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the decoded ``text`` to rows of (doc_id, n_tokens, ids): token texts with a space between them.

    Empty or null ids decode to an empty text.
    """
    def decode(batch: pa.RecordBatch):
        for part in text_slices(batch, 2_000_000, "ids"):
            texts = [_codec(vocabulary).decode(i or b"").decode() for i in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    columns = encoded.select("doc_id", "n_tokens", "ids")
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(columns, decode, f"doc_id {kind}, n_tokens long, ids binary, text string")
