"""Scans of whole texts against plain readings, the tokenizer's library and exact counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from conftest import physical_plan
from tokenizers import Tokenizer

from stratus.llm.common import WordHashes
from stratus.llm.decontaminate import benchmark_leaks, without_leaks
from stratus.llm.license_rules import rules
from stratus.llm.licenses import GATE, PHRASES, scan_licenses, screened
from stratus.llm.lm_scoring import (
    CODE_BITS, KINDS, NEXT_BITS, SLOTS, BitMixer, Tokens, _codes, find_kinds, refine_kinds, refine_weights, score_texts,
)
from stratus.llm.mixing import mix_sources, word_count
from stratus.llm.token_counts import default_vocabulary, token_counts

DOCS = "doc_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrase_places(text):
    words, places, labels = WORD.findall((text or "").translate(LOWER)), [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split(" ")
        for i in range(len(words) - len(parts) + 1):
            if words[i:i + len(parts)] == parts:
                places.append(i)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_license_phrases_match_a_plain_reading(spark):
    rng = random.Random(2)
    parts = ["MIT", "license", "cc", "BY", "by", "GNU", "general", "public", "apache", " ", "\n", "-", "_", "é", "permit", "9"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "  ", ", "]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = list(enumerate([*texts, "", None, "x " * 3000 + "mit license"]))
    found = scan_licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found} == {
        i: phrase_places(t) for i, t in rows}


def test_surer_detections_hide_those_inside_them(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3",
        "GNU Lesser General Public License v2.1": "lgpl-2.1",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "a permit license for all": "",
        "available under some odd terms: subject to the foo license": "unknown",
        "x" * 995 + " MIT License": "mit",
        "": "",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(cases)), DOCS)).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(cases.values()))
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in found)


def test_licences_are_found_across_lines_and_comment_marks(spark):
    cases = {
        "Mozilla\nPublic License 2.0": "mpl-2.0",
        "GNU General\nPublic License, version 3": "gpl-3",
        "GNU\n# General\n# Public\n# License": "gpl",
        " * Permission is hereby\n * granted, free of charge, to any\n * person obtaining a copy": "mit",
        "// Neither the name of the\n// holder nor the names of its\n// contributors may be used to\n// endorse": "bsd-3-clause",
        "# The software is\n# provided as is, without\n# warranty of any kind, express or implied": "mit",
        "placed in the public\n   domain": "public-domain",
        "All rights\nreserved": "proprietary",
        "may not be copied without\npermission": "proprietary",
        "see creativecommons.org/licenses/by/4.0": "cc-by-4.0",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(cases)), DOCS)).collect()
    assert all(label in r.labels.split(",") for r, label in zip(sorted(found), cases.values(), strict=True)), found


def test_rules_see_only_texts_that_may_speak_of_a_licence(spark):
    texts = ["", None, "Some plain é-text, 9 words: no more, no less", "An EXAMPLE", "x", "MIT\nLicense", "漢 字\x7f_a"]
    found = screened(spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(2)).collect()
    assert {r.doc_id: (r.n_words, r.text) for r in found} == {
        i: (phrase_places(t)[0], t if i in (3, 5) else None) for i, t in enumerate(texts)}


def test_licences_are_found_by_sql_functions_alone(spark):
    plan = physical_plan(scan_licenses(spark.createDataFrame([(1, "MIT license")], DOCS)))
    assert "Project" in plan
    assert not any(step in plan for step in ("MapInArrow", "MapInPandas", "Python", "Exchange"))


def test_rules_without_their_keyword_or_number_match_nothing():
    texts = ["cc by-sa 3.0", "mpl-2.0", "(MPL) version 1.1", "isc license", "mit licence", "gnu gpl v3.0 or later", "php license 3.01",
             "creative commons attribution 4", "apache license, version 2.0", "creativecommons.org/licenses/by/2.5", "example 2", "gplv2+"]
    matched = 0
    for text in map(str.lower, texts):
        plain = " " + re.sub("[^a-z0-9]+", " ", text)
        hits = [r for r in rules() if re.search(re.sub(r"\(\?<!per\|[^)]*\)", "", r.pattern), text)]
        matched += bool(hits)
        assert all(r.keyword in plain and r.number in text for r in hits), (text, hits)
    assert matched == len(texts) - 1


def test_every_rule_can_pass_the_gate():
    assert len(rules()) > 300
    assert all(any(stem in r.keyword for stem in GATE) or "licen" in r.pattern or "may not be" in r.pattern for r in rules())


def test_token_counts_equal_the_library(spark):
    rng = random.Random(3)
    letters = "aabbcdeStT'\n\t  09.,!ÉéΣσß漢字🙂"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for _ in range(400)]
    texts += ["", None, "a" * 9000, "<|endoftext|>hi<|startoftext|>", "it's we're", "ΟΔΟΣ ΑΣ", "é éx", "\x1c\x1d a\x85b"]
    rows = list(enumerate(texts))
    library = Tokenizer.from_file(default_vocabulary())
    found = token_counts(spark.createDataFrame(rows, DOCS).repartition(3), default_vocabulary()).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in found} == {
        i: (len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 2048)
        for i, t in rows}


def test_benchmark_items_are_found_whole_and_altered(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 20, 60])))) for i in range(12)] + [(50, ""), (51, None)]
    filler = lambda: " ".join(word() for _ in range(40))
    rows = [(i, f"{filler()} {t.upper()}, {filler()}") for i, t in items if t]
    long_item = next(t for _, t in items if t and len(t.split()) == 60).split(" ")
    altered = " ".join([*long_item[:30], "changed", *long_item[31:]])
    rows += [(100, altered), (101, filler()), (102, None), (103, ""), (104, " ".join(long_item[:25]))]
    docs = spark.createDataFrame(rows, DOCS)
    leaks = benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in leaks.collect()}
    whole = {(i, i) for i, t in items if t}
    owner = next(i for i, t in items if t and t.split(" ") == long_item)
    assert set(found) == whole | {(100, owner)}
    assert all(found[k].similarity == 1 and found[k].first_word == 40 for k in whole)
    assert {r.doc_id for r in without_leaks(docs, leaks).collect()} == {101, 102, 103, 104}


def test_benchmark_items_are_found_in_texts_that_lack_some_of_their_words(spark):
    words = [f"w{i * i}" for i in range(37)]
    texts = [words[:-1], words[1:], words[2:-2], words[:26], words[:4], words[:15] + words[16:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)
    leaks = benchmark_leaks(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    # Of the item's 33 shingles the texts share 32, 32, 29, 22, none and 28; the last has 4 of its own.
    assert {r.doc_id: (r.item_id, r.first_word, r.n_words, round(r.similarity, 3)) for r in leaks} == {
        0: (7, 0, 36, 0.97), 1: (7, 0, 36, 0.97), 2: (7, 0, 33, 0.879)}


def test_base_scores_are_exact_and_the_model_beats_them(spark):
    rng = random.Random(5)
    kinds = [[f"{k}{i}" for i in range(60)] for k in "xyz"]
    rows = [(i, " ".join(rng.choice(kinds[i % 3][:rng.randint(1, 60)]) for _ in range(rng.randint(1, 90))), i % 5 == 1)
            for i in range(400)] + [(900, None, False), (901, "", True), (902, "Never SEEN before", True)]
    tokens = {i: [*(t or "").encode().lower().split(), "end"] for i, t, _ in rows}
    counts = Counter(w for i, _, held in rows if not held for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    base = {i: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws) for i, ws in tokens.items()}
    found = score_texts(spark.createDataFrame(rows, DOCS + ", held_out boolean").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base[r.doc_id], abs=1e-9)
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_kinds_and_weights_come_from_all_texts(spark):
    rng = random.Random(9)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(3)) for _ in range(60))
    first, second = [text("abcd") for _ in range(80)], [text("wxyz") for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(first + second)), DOCS)
    # The first values know nothing of the second half's words.
    table = refine_kinds(docs, find_kinds(first))
    tokens = Tokens.read(first + second, WordHashes(plain=False), table)
    assert not set(tokens.text_kind[:80]) & set(tokens.text_kind[80:])
    mixer = BitMixer(*counted(tokens))
    before = mixer.weights.copy()
    refine_weights(docs, mixer, table)
    assert (mixer.hits.sum(axis=1) == len(tokens.word)).all()
    assert not np.array_equal(mixer.weights, before)


def counted(tokens):
    """Words per kind and code, and first bits of the next code per slot."""
    counts, following = np.zeros((KINDS, 1 << CODE_BITS)), np.zeros((2 * SLOTS, 1 << NEXT_BITS))
    np.add.at(counts, (tokens.kind, _codes(tokens.word)), 1)
    for slot in tokens.slots():
        np.add.at(following, (slot, _codes(tokens.word) >> (CODE_BITS - NEXT_BITS)), 1)
    return counts, following


def test_chances_of_all_codes_after_the_same_words_sum_to_one():
    texts = ["a b c a b c a b d", "c b a", "", None, "a"]
    tokens = Tokens.read(texts, WordHashes(plain=False), find_kinds(texts[:3]))
    mixer = BitMixer(*counted(tokens))
    mixer.learn(tokens.kind, tokens.slots(), _codes(tokens.word), 0.01)
    every, later = np.arange(1 << CODE_BITS), mixer.later_bits()
    for kind, slots in zip(tokens.kind, tokens.slots().T):
        logs = mixer.first_bits(np.full(len(every), kind), np.repeat(slots[:, None], len(every), axis=1), every) + later[kind]
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-6)


def test_contexts_start_anew_with_each_text():
    table = find_kinds(["a b"])
    alone = Tokens.read(["a b"], WordHashes(plain=False), table).slots()
    after = Tokens.read(["x y z", "a b"], WordHashes(plain=False), table).slots()
    assert np.array_equal(after[:, 4:], alone)


def test_texts_score_higher_than_their_words_shuffled(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(200)]
    # Made-up texts in which a word is mostly followed by the next two of the list.
    def text():
        at, out = rng.randrange(200), []
        for _ in range(60):
            out.append(words[at])
            at = (at + rng.choice([1, 1, 1, 2])) % 200 if rng.random() < 0.9 else rng.randrange(200)
        return out
    rows = [(i, " ".join(text()), False) for i in range(600)]
    for i in range(1000, 1050):
        kept = text()
        rows += [(i, " ".join(kept), True), (i + 1000, " ".join(rng.sample(kept, len(kept))), True)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, DOCS + ", held_out boolean")).collect()}
    for i in range(1000, 1050):
        assert found[i].base_score == pytest.approx(found[i + 1000].base_score)
        assert found[i].score > found[i + 1000].score + 10


def test_mix_reaches_reachable_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join("w" * rng.randint(1, 9) for _ in range(rng.randint(1, 60))), rng.choice(["en", "en", "fr", None]),
             rng.choice(["a", "a", "a", "b"])) for i in range(3000)] + [(None, None, None, None), (9000, "", "en", "a")]
    docs = spark.createDataFrame(rows, DOCS + ", lang string, source string")
    shares = {"a": 0.5, "b": 0.5}
    targets = {"source": spark.createDataFrame(list({**shares, "": 0.0}.items()), "source string, share double")}
    mixed = mix_sources(docs, targets, keep=0.3).toPandas()
    assert len(mixed) == len(rows)
    expected = (mixed.n_tokens * mixed.probability).groupby(mixed.source).sum()
    assert np.allclose(expected / expected.sum(), [0.5, 0.5], atol=1e-6)
    kept = mixed[mixed.kept.astype(bool)].groupby("source").n_tokens.sum()
    assert abs(kept["a"] / kept.sum() - 0.5) < 0.05
    counts = spark.createDataFrame([("a b\nc",), ("",), (None,), ("a",)], "text string").select(word_count("text")).collect()
    assert [r[0] for r in counts] == [3, 0, 0, 1]


def test_word_hashes_tell_nul_characters_and_survive_long_words():
    hashes = WordHashes(plain=False)
    words, sizes = hashes(["x x\0 \0x X", None, "y" * 1_300_000 + " x", " x " * 400_000])
    assert sizes.tolist() == [4, 0, 2, 400_000]
    assert len(set(words[:3].tolist())) == 3 and words[3] == words[0]
    assert words[4] != words[0] and set(words[5:].tolist()) == {int(words[0])}
    assert hashes(["y" * 1_300_000])[0][0] == words[4]


def test_gaps_of_any_length_and_cut_windows(spark):
    name, indent = "licensed under the mit license", "\n//" + " " * 700
    texts = {1: indent.join(name.split()), 2: " ".join(name.split()), 3: f"x{indent * 3}(apache{indent}license{indent}version 2.0)"}
    # "cc byte" is no licence wherever a stretch of the text ends.
    texts |= {100 + k: "w " * (700 + k // 2) + "x" * (k % 2) + " cc byte " + "w " * 900 for k in range(0, 240)}
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)).collect()}
    assert found[1].labels == found[2].labels and "mit" in found[1].labels and "apache-2.0" in found[3].labels
    for k in (1, 2, 3):
        assert found[k].detections
        for d in found[k].detections:
            part = texts[k][d.start:d.end]
            assert part[0].isalnum() and part[-1].isalnum() and not texts[k][max(0, d.start - 1):d.start].isalnum()
    assert {found[k].labels for k in found if k >= 100} == {""}
