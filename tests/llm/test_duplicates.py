"""Duplicate finders against brute force over small rows built here."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stratus.llm.components import components
from stratus.llm.embedding_dedup import _linked_blocks, bucket_ids, rotations_for, similar_vectors
from stratus.llm.line_dedup import repeated_lines, without_repeats
from stratus.llm.minhash_dedup import _links_in_block, near_duplicates, needed_matches, plausible, signature

DOCS = "doc_id long, text string"


def lowest_reachable(ids, linked):
    """Smallest id reachable from each id by a brute-force relation."""
    label = {i: i for i in ids}
    pairs = [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, size):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(200)]
    base = [rng.choice(vocabulary) for _ in range(90)]
    rows = []
    for i in range(120):
        words = list(base)
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, " ".join(words)))
    rows += [(200, ""), (201, None), (202, "One"), (203, "one"), (204, "one  two"), (205, "ONE\ntwo"), (206, "   ")]
    sets = {i: shingles(t, size) for i, t in rows}
    expected = lowest_reachable(list(sets), lambda a, b: sets[a] and sets[b]
                                and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_near_duplicates_keep_null_ids_and_repeated_rows(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")]
    found = near_duplicates(spark.createDataFrame(rows, DOCS), 2).collect()
    assert sorted((str(r.doc_id), r.kept) for r in found) == [("1", True), ("1", True), ("2", False), ("None", True)]
    assert near_duplicates(spark.createDataFrame([], DOCS), 2).collect() == []


def test_signature_batches_keep_similar_and_drop_distant_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 500).astype(np.uint64)
    close = np.append(base[50:], rng.integers(0, 2 ** 63, 50).astype(np.uint64))
    far = np.append(base[350:], rng.integers(0, 2 ** 63, 350).astype(np.uint64))
    pairs = np.stack([signature(base)] * 2), np.stack([signature(close), signature(far)])
    assert plausible(*pairs, needed_matches(0.8, 1e-5)).tolist() == [0]


def test_links_in_a_block_need_only_the_sets():
    rng = np.random.default_rng(4)
    base = np.sort(rng.integers(0, 2**63, 300, dtype=np.uint64))
    near, far = base[10:], np.sort(rng.integers(0, 2**63, 300, dtype=np.uint64))
    rows = pd.DataFrame({"doc_id": [1, 2, 3, 4], "component": [1, 2, 3, 1], "shingles": [s.tobytes() for s in (base, near, far, base)]})
    assert _links_in_block(rows, 80, needed_matches(0.8, 1e-5)) == [(1, 2)]


def test_components_of_chains_stars_and_self_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}}


def repeats_by_definition(rows, least):
    """Lines inside any run with enough words that stands somewhere before."""
    seen, gone = {}, defaultdict(set)
    for doc_id, text in sorted(r for r in rows if r[1] is not None):
        lines = [x.strip() for x in text.split("\n")]
        for i in range(len(lines)):
            weight = 0
            for j in range(i, len(lines)):
                weight += max(1, len(lines[j].split()))
                if weight >= least and seen.setdefault(tuple(lines[i:j + 1]), (doc_id, i)) < (doc_id, i):
                    gone[doc_id] |= set(range(i, j + 1))
    return dict(gone)


@pytest.mark.parametrize("least", [3, 12])
def test_repeated_lines_match_brute_force(spark, least):
    rng = random.Random(least)
    pool = ["a b c", "d", "", "e f g h i j", "k l", "m n o p", " d "]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14)))) for i in range(50)]
    rows += [(90, None), (91, ""), (92, "single")]
    found = repeated_lines(spark.createDataFrame(rows, DOCS).repartition(3), least).collect()
    assert {r.doc_id: set(r.deleted) for r in found} == repeats_by_definition(rows, least)


def test_later_copies_are_cut_out_of_texts(spark):
    passage = "\n".join(["one two three four", "five six seven"])
    rows = [(1, f"start\n{passage}\nend", 5), (2, f"other\n{passage}", 6), (3, passage, 7), (4, None, 8), (5, "start", 9)]
    docs = spark.createDataFrame(rows, DOCS + ", n_deleted long")
    found = {r.doc_id: (r.text, r.n_lines, r.n_deleted) for r in without_repeats(docs, 6).collect()}
    assert found == {1: (rows[0][1], 4, 0), 2: ("other", 3, 2), 3: ("", 2, 2), 4: (None, 0, 0), 5: ("start", 1, 0)}


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    vectors = [c + rng.normal(size=24) * spread for c in centres for spread in rng.uniform(0.02, 0.35, 12)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(500 + i, rows[3][1]) for i in range(5)] + [(600, [x * 3 for x in rows[3][1]])]
    odd = [(700, None), (701, []), (702, [0.0] * 24), (703, [None, 1.0]), (704, [float("nan")] * 24),
           (705, [float("inf")] + [1.0] * 23)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    linked = lambda a, b: units[a] @ units[b] >= 0.95
    low = lowest_reachable(list(units), linked)
    expected = {i: (sum(linked(i, j) for j in units if j != i), low[i]) for i in units} | {i: (0, i) for i, _ in odd}
    found = similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), chunk=7).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


@pytest.mark.parametrize("count", [10 ** 4, 10 ** 6, 10 ** 9])
def test_buckets_keep_close_vectors_together_and_others_apart(count):
    rng = np.random.default_rng(5)
    one, turn = rng.standard_normal((2, 600, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    turn -= (turn * one).sum(axis=1, keepdims=True) * one
    other = 0.95 * one + np.sqrt(1 - 0.95 ** 2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    rotations = rotations_for(count, 64)
    a, b = bucket_ids(one, rotations), bucket_ids(other, rotations)
    assert np.mean([np.isin(x, y).any() for x, y in zip(a, b, strict=True)]) > 0.95
    # Chance meetings of unrelated vectors stay few at the number of vectors that the rotations are for.
    assert count * 12 * 16 / 128.0 ** rotations <= 0.1


def test_blocks_are_found_however_batches_cut_them():
    rows = pd.DataFrame({
        "vec_id": [1, 2, 1, 2, 3, 4, 5], "unit": [np.eye(2)[k].tobytes() for k in (0, 0, 0, 0, 0, 1, 1)],
        "copies": [1, 1, 1, 1, 2, 1, 1], "buckets": [np.array(b) for b in ([7, 8], [7, 8], [7, 8], [7, 8], [8, 9], [9, 10], [9, 10])],
        "bucket": [7, 7, 8, 8, 8, 9, 9], "own": 0, "i": 0, "j": 0})
    for size in (7, 1, 2, 3):
        batches = [pa.RecordBatch.from_pandas(rows.iloc[k:k + size], preserve_index=False) for k in range(0, 7, size)]
        found = pd.concat([b.to_pandas() for b in _linked_blocks(iter(batches), 0.95)])
        links = found.groupby("vec_id")["links"].sum().to_dict()
        assert links == {1: 3, 2: 3, 3: 2, 4: 1, 5: 1}
