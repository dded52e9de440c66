import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratus.llm.bpe_codec import WordCodec, decode_ids, encode_texts
from stratus.llm.token_counts import default_vocabulary

ODD = ["", " \n\t ", "x", "aaaa" * 50, "abab" * 900, "a<|endoftext|>B <|startoftext|>c", "\0a\0", "ΑΣ Σ", "é é", "İstanbul",
       "x y z", "1234 it's they'LL", "日本語テキスト", "🙂👍🏽", "﻿x", "ſ ﬁ K ǅ", "\x85a\x1cb", "ab\n\nab", " lead and trail "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def _unpacked(ids):
    return np.frombuffer(ids, dtype="<u4").tolist()


def test_round_trip_equals_the_library(spark, data_root, library):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    rows = list(enumerate([*ODD, None, *texts, texts[0]])) + [(None, "no id"), (3, "x")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(docs, default_vocabulary()), default_vocabulary()).collect()
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), ids, library.decode(ids, skip_special_tokens=False)))
    order = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(((r.doc_id, r.n_tokens, _unpacked(r.ids), r.text) for r in found), key=order) == sorted(want, key=order)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, default_vocabulary()), default_vocabulary()).count() == 0


def test_proposals_that_pass_are_what_merging_gives():
    codec, draw = WordCodec(default_vocabulary()), random.Random(7)
    words = ["".join(draw.choices("aabcdeinorst", k=draw.randint(1, 14))) for _ in range(20_000)]
    by_proposal = [_unpacked(i) for i in codec.encode_words(words)]
    assert by_proposal == codec.merged(words)
    long = ["".join(draw.choices("aeinst", k=n)) for n in (65, 100, 700)]
    assert [codec._merged_long(w) for w in words[:3000]] == by_proposal[:3000]
    assert codec.merged(long) == [_unpacked(i) for i in codec.encode_words(long)]
