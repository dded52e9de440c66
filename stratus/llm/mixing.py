"""Mixing of documents to target token shares, in DataFrame functions only.

Tokens are summed per cell of source, language and topic. Iterative proportional
fitting scales the cells' weights to each target in turn until all of
them hold as far as the stock allows, since no cell can give more tokens than it has. A document
is then drawn with its cell's share of tokens to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.common import stored

MARGINS = ("source", "lang", "topic")
#: Most cells that are sent to every task; more are joined by a shuffle.
BROADCAST_CELLS = 200_000


def word_count(text: Column) -> Column:
    """Words of a text, by its blanks and line ends; 0 for null and empty texts."""
    blanks = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(mark), F.lit(""))) for mark in (" ", "\n")]
    return F.when(F.octet_length(text) > 0, blanks[0] + blanks[1] + 1).otherwise(0).cast("long")


def form_topic(text: Column) -> Column:
    """A topic by form, for corpora without topic labels."""
    return (F.when(F.contains(text, F.lit(" | ")), "table").when(F.contains(text, F.lit("http")), "linked")
            .when(F.octet_length(text) > 20_000, "long").when(F.octet_length(text) < 300, "note").otherwise("prose"))


def tempered_targets(cells: DataFrame, margin: str, temper: float) -> DataFrame:
    """Target shares that flatten the present ones: share to the power of ``temper``, scaled to sum to one."""
    sizes = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).withColumn("share", F.pow("tokens", F.lit(temper)))
    total = sizes.agg(F.sum("share").alias("total"))
    return sizes.join(F.broadcast(total)).select(margin, (F.col("share") / F.col("total")).alias("share"))


def reachable(cells: DataFrame, targets: DataFrame, margin: str, keep: float) -> DataFrame:
    """Tokens wanted of each value of a margin: its target share of the tokens kept, or all it has where that is less.

    What such values lack goes to the others in proportion. Values without a target are left out.
    """
    everything = Window.partitionBy(F.lit(0))
    budget = F.broadcast(cells.agg((F.sum("tokens") * keep).alias("budget")))
    found = (cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("have")).join(targets, margin).join(budget)
             .withColumn("wanted", F.least("have", F.col("share") * F.col("budget"))))
    for _ in range(6):
        is_open = F.col("wanted") < F.col("have")
        room = F.sum(F.when(is_open, F.col("wanted"))).over(everything)
        more = F.when(is_open & (room > 0), (F.col("budget") * F.sum("share").over(everything) - F.sum("wanted").over(everything)) / room)
        found = found.withColumn("wanted", F.least("have", F.col("wanted") * (1 + F.coalesce(more, F.lit(0.0)))))
    return found.select(margin, F.col("wanted").alias(f"wanted_{margin}"))


#: Rounds between two looks at whether the weights still move, and the share of all tokens that counts as standing still.
ROUNDS_AT_ONCE, STILL = 5, 1e-4


def raked(cells: DataFrame, targets: dict[str, DataFrame], keep: float, rounds: int) -> DataFrame:
    """Cells with the weight, in tokens, that brings each margin to its target share of the tokens kept.

    ``targets`` has per margin a table of its values and their shares; values without a target are given up.
    Fitting ends when the weights stand still, after ``rounds`` rounds at most.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, table in targets.items():
        fitted = fitted.join(stored(reachable(cells, table, margin, keep), "targets"), margin, "left")
    cells = stored(fitted, "cells")
    for _ in range(0, rounds, ROUNDS_AT_ONCE):
        cells = cells.withColumn("before", F.col("weight"))
        for _ in range(ROUNDS_AT_ONCE):
            for margin in targets:
                now = F.sum("weight").over(Window.partitionBy(margin))
                factor = F.when(now > 0, F.coalesce(f"wanted_{margin}", F.lit(0.0)) / now).otherwise(0.0)
                cells = cells.withColumn("weight", F.least("tokens", F.col("weight") * factor))
        # Cells are few next to documents; storing them keeps every plan short.
        cells = stored(cells, "cells").withColumn("moved", F.abs(F.col("weight") - F.col("before")))
        if (cells.agg(F.sum("moved") <= STILL * F.sum("tokens")).first()[0]) is not False:
            break
    return cells


def mix_sources(docs: DataFrame, targets: dict[str, DataFrame] | None = None, topic: Column | None = None,
                temper: float = 0.7, keep: float = 0.7, rounds: int = 40, seed: int = 17) -> DataFrame:
    """Every document with its cell, chance of being drawn, and whether it is.

    ``keep`` is the share of all tokens to keep. Without ``targets`` each margin's present shares are
    flattened by ``temper``. Null sources, languages and topics count as the empty name.
    Draws depend on doc_id and ``seed`` alone, so they can be repeated, and repeated rows
    stay together. Texts without words are in no target's way and are drawn like their cell,
    or kept where the whole cell has no words. The result has all columns of ``docs``, with ``topic``,
    ``n_tokens``, ``probability`` and ``kept`` replaced or added.
    """
    rows = docs.withColumns({
        "topic": topic if topic is not None else form_topic(F.col("text")), "n_tokens": word_count(F.col("text"))})
    named = {margin: F.coalesce(F.col(margin).cast("string"), F.lit("")) for margin in MARGINS}
    cells = stored(rows.select(*[c.alias(m) for m, c in named.items()], "n_tokens")
                   .groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    targets = targets or {m: tempered_targets(cells, m, temper) for m in MARGINS}
    chances = raked(cells, targets, keep, rounds).select(
        *[F.col(m).alias(f"__{m}") for m in MARGINS],
        F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0).alias("__chance"))
    if chances.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    same = [named[m] == F.col(f"__{m}") for m in MARGINS]
    return (rows.join(chances, same, "left")
            .withColumns({"probability": F.col("__chance"), "kept": draw < F.col("__chance")})
            .drop("__chance", *[f"__{m}" for m in MARGINS]))
