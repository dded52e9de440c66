"""Trained models on held-out texts, and the pipeline over odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

import corpus_pipeline
from stratus.llm.common import plain_words
from stratus.llm.language_id import fit_languages, identify_languages
from stratus.llm.toxicity import fit_toxicity, marginals, scan_odds, score_toxicity, toxic_spans, train

DOCS = "doc_id long, text string"
SYLLABLES = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "ent", "ung"], "cc": ["eau", "oix", "que"]}


def made_up_text(rng, lang, count):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(count))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(3, 80)), lang) for i in range(600)]
    model = fit_languages(spark.createDataFrame(rows[:400], DOCS + ", lang string"))
    odd = [(1000, None, None), (1001, "", None), (1002, "123 | 4!", None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows[400:] + odd, DOCS + ", score string"), model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[400:]]) > 0.98
    assert all(found[i].lang_pred == "und" and not found[i].accepted and found[i].score == 0 for i, _, _ in odd)
    unlabelled = spark.createDataFrame([(1, "text", None)], DOCS + ", lang string")
    assert fit_languages(unlabelled) is None
    assert identify_languages(unlabelled, None).first().lang_pred == "und"


def test_chained_odds_equal_a_plain_loop():
    rng = np.random.default_rng(0)
    parts = rng.random((4, 777))
    value, expected = 1.0, []
    for a, b, c, d in parts.T:
        value = (a + b * value) / (c + d * value)
        expected.append(value)
    assert np.allclose(scan_odds(*parts, width=16), expected)


def test_marginals_equal_a_sum_over_all_tag_sequences():
    odds, first = np.array([0.3, 4.0, 0.5, 2.0]), np.array([True, False, False, True])
    moves = np.array([[0.8, 0.2], [0.4, 0.6]])
    totals = np.zeros((2, 4))
    for tags in np.ndindex(2, 2, 2, 2):
        weight = np.prod([odds[i] ** tags[i] * moves[0 if first[i] else tags[i - 1], tags[i]] for i in range(4)])
        for i, tag in enumerate(tags):
            totals[tag, i] += weight
    assert np.allclose(marginals(odds, first, moves)[0], totals[1] / totals.sum(axis=0))


def test_toxic_texts_are_found_with_their_spans(spark):
    rng = random.Random(2)
    bad = ["grobnik", "vlatter", "zugmor"]

    def text(toxic):
        words = made_up_text(rng, rng.choice(list(SYLLABLES)), rng.randint(20, 200)).split()
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        return " ".join(words)

    rows = [(i, text(i % 6 == 0)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i, _ in rows] + [(0, None)], "doc_id long, toxic int")
    model = fit_toxicity(spark.createDataFrame(rows[:600], DOCS), labels)
    odd = [(2000, None), (2001, ""), (2002, "!!! ...")]
    found = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(rows[600:] + odd, DOCS), model).collect()}
    assert np.mean([found[i].predicted == (i % 6 == 0) for i, _ in rows[600:]]) > 0.98
    assert all(found[i].predicted == 0 and found[i].spans == [] for i, _ in odd)
    spans = {rows[i][1][s.start:s.end] for i in range(600, 900) for s in found[i].spans}
    assert {w for s in spans for w in s.split()} == set(bad)
    assert toxic_spans("ab, cd ef", np.array([0.9, 0.8, 0.1])) == [{"start": 0, "end": 6}]


def test_rare_insults_are_learned_and_scores_fit_the_share_of_toxic_texts():
    rng = random.Random(5)
    # Made-up insults: each is in about 15 of the toxic texts that the words are learned from.
    bad = [a + b + "rk" for a in ("grob", "vlat", "zugm", "plix", "dwen") for b in ("ni", "o")]

    def text(toxic):
        return made_up_text(rng, "aa", 60) + (" " + rng.choice(bad) if toxic else "")

    rows = [(text(i % 2), i % 2) for i in range(450)]
    model = train(*map(list, zip(*rows, strict=True)), share=0.1)
    found = model.scores(*model.tag([plain_words(text(i % 2)) for i in range(200)])) >= 0.3
    assert np.mean(found == np.arange(200) % 2) > 0.95
    # Labels that no word explains: every text is as likely toxic as any other.
    model = train([text(0) for _ in range(450)], [i % 2 for i in range(450)], share=0.1)
    assert model.scores(*model.tag([plain_words(text(0)) for _ in range(100)])).max() < 0.3


def test_training_takes_little_more_memory_than_its_words():
    rng = random.Random(6)
    # Made-up texts: 1.2 million words of a small vocabulary, with one made-up insult in every other text.
    words = made_up_text(rng, "aa", 3000).split()
    texts = [" ".join(rng.choices(words, k=6000)) + (" grobnik" if i % 2 else "") for i in range(200)]
    tracemalloc.start()
    train(texts, [i % 2 for i in range(200)], steps=1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 80 * 1_200_000, peak


def test_pipeline_handles_odd_rows_and_keeps_columns(spark, scratch):
    rng = random.Random(3)
    passage = made_up_text(rng, "aa", 80)
    rows = [(i, made_up_text(rng, "aa", 60), "aa", f"s{i % 3}", i, "x") for i in range(80)]
    item = made_up_text(rng, "bb", 30)
    rows += [(100, f"first\n{passage}", "aa", "s0", 0, "x"), (101, f"second\n{passage}", "aa", "s0", 0, "x"),
             (102, rows[5][1] + " more", "aa", "s1", 0, "x"), (103, f"{rows[7][1][::-1]} {item}", None, None, None, None),
             (104, None, None, None, None, None), (105, "", "aa", "s0", 0, "x"), (None, "text", "aa", "s0", 0, "x")]
    docs = spark.createDataFrame(rows, DOCS + ", lang string, source string, n_chars long, score string")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in result.collect()}
    everything = {r[0] for r in rows}
    assert set(kept["toxicity"]) == everything
    assert set(kept["line dedup"]) == everything
    assert kept["line dedup"][101] == "second"
    # The two texts around the passage differ by one word in 81.
    assert set(kept["near-duplicates"]) == everything - {101, 102}
    assert set(kept["benchmark decontamination"]) == everything - {103}
    empty = docs.limit(0)
    assert all(stage(spark, empty, scratch).count() == 0 for _, stage in corpus_pipeline.STAGES)
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert 0 < corpus_pipeline.run(spark, scratch).count() < len(rows)
