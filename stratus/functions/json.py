"""Strict reading of JSON objects from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
# A key that follows the text when it is read; it is found only if the text ended where it should.
_END = "stratus-end-of-text"


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated exactly once per row.

    Filters on fields of a parsed struct are otherwise pushed below the
    projection that parses it, with the parse inlined into every predicate.
    Producing the struct through a one-element ``inline`` (a generator) keeps
    later filters above it, so each text is parsed a single time.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def with_json_object(df: DataFrame, text: Column, schema: T.StructType, name: str) -> DataFrame:
    """Add ``text`` parsed against ``schema`` as the struct ``name``.

    The struct is null unless the whole text is exactly one JSON object: nothing
    before or after it, quotes as the standard has them. A field that is absent or of
    another type is null on its own; unknown fields are ignored. Each text is parsed once: it is read
    as the only entry of a list that another key follows, so whatever does not belong to the object shows.
    """
    outer = T.StructType([T.StructField("entries", T.ArrayType(schema)), T.StructField(_END, T.BooleanType())])
    framed = F.concat(F.lit('{"entries":['), text, F.lit(f'],"{_END}":true}}'))
    read = parse_once(df, F.from_json(framed, outer, _OPTIONS), "_read")
    entries = F.col("_read.entries")
    is_whole = F.coalesce(F.col(f"_read.{_END}"), F.lit(False)) & (F.size(entries) == 1) & ~F.contains(text, F.lit(_END))
    return parse_once(read, F.when(is_whole, F.get(entries, F.lit(0))), name).drop("_read")


def text_of(value: Column) -> Column:
    """A variant's text; null if it holds anything but a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_of(value: Column) -> Column:
    """A variant's integer; null if it holds anything but a JSON integer of 64 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "long"))
