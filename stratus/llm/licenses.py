"""Licence detection with ordered signature rules.

Everything is plain SQL functions. A few single words pick the texts that may speak of a licence. Rules
see only those, and each applies only where its keyword occurs. Detections are intervals of the text: one that lies
inside another of equal or higher priority is dropped, and so is one that
holds a detection of higher priority. Texts never leave their row, so the scan
needs no shuffle.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.license_rules import GAP, rules

#: Phrases whose places are counted word by word, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Characters in a stretch, and those added from its neighbours.
STRETCH, BEFORE, AFTER = 1000, 20, 600
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Every text that a rule or phrase matches holds one of these. They are single words, as lines may break between words.
GATE = ("licen", "gpl", "cc", "creative", "apache", "mpl", "bsd", "cecill", "openrail", "domain", "reserved",
        "confidential", "permission", "redistribution", "endorse", "advertising", "warranty", "liable")


def _phrase(phrase: str) -> str:
    return phrase.replace(" ", _BETWEEN)


_ANY_PHRASE = rf"(?<!{_WORD})(?:{'|'.join(map(_phrase, PHRASES))})(?!{_WORD})"
#: Whatever parts two words for longer than rules allow, such as deep indents and rows of comment marks.
_LONG_GAP = rf"([^a-z0-9]{{{GAP // 2}}})[^a-z0-9]+([^a-z0-9]{{{GAP // 2}}})"
_SPAN = "struct<start:int,end:int,priority:int,label:string>"


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_WORD}+")).cast("long")


def screened(docs: DataFrame) -> DataFrame:
    """Each row's doc_id, number of words, and text, which is null where no rule or phrase can match."""
    text = F.coalesce("text", F.lit(""))
    lowered = docs.select("doc_id", text.alias("text"), F.lower(text).alias("lowered"))
    return lowered.select("doc_id", _word_count(F.col("text")).alias("n_words"),
                          F.when(_suspect(F.col("lowered")), F.col("text")).alias("text"))


def _rule_table() -> Column:
    """All rules by keyword, as one constant."""
    by_keyword: dict[str, list[dict]] = {}
    for rule in rules():
        by_keyword.setdefault(rule.keyword, []).append(rule._asdict())
    table = [{"keyword": keyword, "rules": own} for keyword, own in by_keyword.items()]
    return F.from_json(F.lit(json.dumps(table)),
                       "array<struct<keyword:string,rules:array<struct<label:string,priority:int,pattern:string,number:string>>>>")


def _has_place(places: str, phrase: str) -> Column:
    return F.exists(places, lambda place: place.rlike(f"^{_phrase(phrase)}$"))


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))


def _windows(pieces: Column) -> Column:
    """Stretches of a text that hold a gate stem, with their offsets.

    Rules look at these alone. Each stretch also has the start of the next one, longer
    than any match, and the end of the one before, so that no word is cut; ``end`` is where a window
    stops inside the text. In ``plain``, one
    blank stands for whatever parts two words, such as line ends and comment marks, and one comes first.
    """
    none = F.lit("")

    def widened(piece: Column, i: Column) -> Column:
        before = F.right(F.coalesce(F.get(pieces, i - 1), none), F.lit(BEFORE))
        after = F.left(F.coalesce(F.get(pieces, i + 1), none), F.lit(AFTER))
        offset = i * STRETCH - F.length(before)
        cut = F.length(F.get(pieces, i + 1)) > AFTER
        return F.struct(offset.alias("offset"), F.concat(before, piece, after).alias("text"),
                        F.when(cut, i * STRETCH + F.length(piece) + AFTER).alias("end"))

    return F.transform(
        F.filter(F.transform(pieces, widened), lambda window: _suspect(window["text"])),
        lambda window: F.struct(window["offset"].alias("offset"), window["end"].alias("end"), window["text"].alias("text"),
                                F.concat(F.lit(" "), F.regexp_replace(window["text"], F.lit("[^a-z0-9]+"), F.lit(" "))).alias("plain")))


def _suspect(text: Column) -> Column:
    return reduce(or_, [F.contains(text, F.lit(stem)) for stem in GATE])


def _spans(window: Column, rule: Column) -> Column:
    """Where a rule's pattern matches, from the pieces that it parts a window into."""
    text = window["text"]
    hits = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    between = F.transform(F.split(text, rule["pattern"], -1), F.length)
    empty = F.struct(window["offset"].alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["skipped"]
        end = start + pair["size"]
        span = F.struct(start.alias("start"), end.alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(F.slice(between, 1, F.size(hits)), F.transform(hits, F.length),
                       lambda a, b: F.struct(a.alias("skipped"), b.alias("size")))
    # A match at a cut may be part of a longer word; the window before or after has the whole word.
    return F.filter(F.aggregate(pairs, empty, add, lambda state: state["found"]),
                    lambda span: ((span["start"] > window["offset"]) | (window["offset"] == 0))
                    & F.coalesce(span["end"] < window["end"], F.lit(True)))


def _in_full_text(spans: Column, text: Column) -> Column:
    """Spans of a text with shortened gaps as spans of the text itself."""
    gaps = F.transform(F.regexp_extract_all(text, F.lit(_LONG_GAP), F.lit(0)), F.length)
    skipped = F.transform(F.split(text, _LONG_GAP, -1), F.length)
    pairs = F.zip_with(F.slice(skipped, 1, F.size(gaps)), gaps, lambda a, b: F.struct(a.alias("skipped"), b.alias("size")))

    def moved(place: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("lost"))

        def step(state: Column, gap: Column) -> Column:
            at = state["at"] + gap["skipped"]
            return F.struct((at + GAP).alias("at"), (state["lost"] + F.when(at < place, gap["size"] - GAP).otherwise(0)).alias("lost"))

        return place + F.aggregate(pairs, start, step, lambda state: state["lost"])

    return F.transform(spans, lambda s: F.struct(moved(s["start"]).alias("start"), (moved(s["end"] - 1) + 1).alias("end"),
                                                 s["priority"].alias("priority"), s["label"].alias("label")))


def _resolved(spans: Column) -> Column:
    """Spans left after suppression, in text order.

    In order of start, longest and surest first, whatever holds a span comes before it,
    so the furthest end so far of each priority decides; the same in reverse for what a span holds.
    """
    def swept(ordered: Column, covers: str) -> Column:
        far = F.array(*[F.lit(-1) if covers == "outer" else F.lit(2 ** 31 - 1)] * 4)
        start = F.struct(far.alias("far"), F.array().cast(f"array<{_SPAN}>").alias("kept"))

        def step(state: Column, span: Column) -> Column:
            if covers == "outer":
                best = F.array_max(F.slice(state["far"], 1, span["priority"]))
                hidden = best >= span["end"]
            else:
                best = F.array_min(F.slice(state["far"], 1, span["priority"] - 1))
                hidden = F.coalesce(best <= span["end"], F.lit(False))
            pick = F.greatest if covers == "outer" else F.least
            far = F.transform(state["far"], lambda x, i: F.when(i + 1 == span["priority"], pick(x, span["end"])).otherwise(x))
            return F.struct(far.alias("far"),
                            F.when(hidden, state["kept"]).otherwise(F.concat(state["kept"], F.array(span))).alias("kept"))

        return F.aggregate(ordered, start, step, lambda state: state["kept"])

    key = lambda s: F.struct(s["start"].alias("a"), (-s["end"]).alias("b"), s["priority"].alias("c"), s["label"].alias("d"), s.alias("span"))
    ordered = F.transform(F.array_sort(F.transform(spans, key)), lambda s: s["span"])
    return F.reverse(swept(F.reverse(swept(ordered, "outer")), "inner"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Words, phrase places, detections and labels of every text.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and ``last_word`` are the word
    numbers of the first and last of them (null without any). ``detections`` are the
    rules' spans that remain, ``labels`` all labels in order, and ``score`` the confidence of the
    surest one, 0 without any. Null and empty texts have no words and no labels. Each input row gives
    one row; columns other than doc_id and text are not read.
    """
    table = _rule_table()
    seen = screened(docs).withColumn("text", F.lower("text"))
    text = F.col("text")
    applied = lambda window: F.flatten(F.transform(
        F.filter(table, lambda entry: F.contains(window["plain"], entry["keyword"])),
        lambda entry: F.filter(entry["rules"], lambda rule: F.contains(window["text"], rule["number"]))))
    places = lambda window: F.flatten(F.transform(applied(window), lambda rule: _spans(window, rule)))
    seen = (seen.withColumn("short", F.regexp_replace(text, F.lit(_LONG_GAP), F.lit("$1$2")))
            .withColumn("pieces", _pieces(F.col("short")))
            .withColumn("windows", _windows(F.col("pieces"))))
    places = seen.withColumns({
        "spans": F.flatten(F.transform("windows", places)),
        "around": F.when(text.rlike(_ANY_PHRASE), F.split(text, _ANY_PHRASE, -1)),
        "phrases": F.regexp_extract_all(text, F.lit(_ANY_PHRASE), F.lit(0))})
    last_words = _word_count(F.element_at("phrases", -1)) + _word_count(F.element_at("around", -1))
    phrase_labels = F.array_compact(F.array(*[
        F.when(_has_place("phrases", phrase), F.lit(label))
        for phrase, label in PHRASES.items()]))
    found = places.select(
        "doc_id", "n_words", F.when(F.col("around").isNull(), 0).otherwise(F.size("around") - 1).cast("long").alias("n_base"),
        _word_count(F.get("around", F.lit(0))).alias("first_word"),
        F.when(F.col("around").isNotNull(), F.col("n_words") - last_words).alias("last_word"),
        F.when(F.col("around").isNull(), F.array().cast("array<string>")).otherwise(phrase_labels).alias("base"),
        F.when(F.size("spans") > 0, _resolved(F.col("spans")))
        .otherwise(F.array().cast(f"array<{_SPAN}>")).alias("detections"), "text", (F.length("short") < F.length("text")).alias("moved"))
    found = found.withColumn("detections", F.when(F.col("moved") & (F.size("detections") > 0), _in_full_text(
        F.col("detections"), F.col("text"))).otherwise(F.col("detections")))
    surest = F.array_min(F.transform("detections", lambda d: d["priority"]))
    # Mere mentions count only where nothing surer was found.
    found = (found.withColumn("surest", surest)
             .withColumn("detections", F.filter("detections", lambda d: (d["priority"] < 4) | (F.col("surest") == 4))))
    score = F.when(F.col("surest").isNull(), 0.0)
    for priority, confidence in ((1, 1.0), (2, 0.9), (3, 0.7), (4, 0.3)):
        score = score.when(F.col("surest") == priority, confidence)
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", join(F.col("base")).alias("base_labels"),
        join(F.concat("base", F.transform("detections", lambda d: d["label"]))).alias("labels"),
        F.when(F.size("base") > 0, F.greatest(score, F.lit(0.7))).otherwise(score).alias("score"), "detections")
