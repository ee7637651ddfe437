"""Read rejected payloads again, allowing for known faults of their producers.

Three forms are allowed beyond strict JSON: names and strings in single
quotes, the bare value NaN (read as null), and a top-level array of objects,
each of which is an item.  Payloads are rewritten as strict JSON objects, so
the usual decoder judges them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotfeed.operators.decode import ITEM_FIELDS, decode

# Escapes of two characters stand as one control character meanwhile, so that every quote left ends a string.
# JSON allows none of these characters in strings; those a payload holds become another that it forbids too.
MARKS = {"\\\\": "\x01", '\\"': "\x02", "\\'": "\x03"}
STRINGS_AND_REST = r""""[^"]*+"|'[^']*+'|[^"']++|["']"""
STRINGS_AND_BRACKETS = r'"[^"]*+"|[{}\[\]]|[^"{}\[\]]++|"'
BARE_NAN = r"(?<![\w.+-])NaN(?![\w.+-])"


def _marked(text: Column) -> Column:
    text = F.translate(text, "".join(MARKS.values()), "\x04" * len(MARKS))
    for escape, mark in MARKS.items():
        text = F.replace(text, F.lit(escape), F.lit(mark))
    return text


def _unmarked(text: Column) -> Column:
    for escape, mark in MARKS.items():
        text = F.replace(text, F.lit(mark), F.lit(escape))
    return text


def _strict(text: Column) -> Column:
    """Marked text with single-quoted strings in double quotes and NaN as null."""
    def rewritten(part: Column) -> Column:
        inner = F.replace(F.replace(F.substring(part, F.lit(2), F.length(part) - 2), F.lit('"'), F.lit(MARKS['\\"'])),
                          F.lit(MARKS["\\'"]), F.lit("'"))
        return F.when(part.startswith('"'), part) \
                .when(part.startswith("'") & (F.length(part) > 1), F.concat(F.lit('"'), inner, F.lit('"'))) \
                .otherwise(F.regexp_replace(part, BARE_NAN, "null"))

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(STRINGS_AND_REST), 0), rewritten), "")


def _members(text: Column) -> Column:
    """Texts of the objects directly inside the array that a marked text starts with."""
    start = F.struct(F.lit(0).alias("depth"), F.lit(1).alias("at"), F.lit(0).alias("begin"),
                     F.array().cast("array<struct<begin:int,length:int>>").alias("found"))

    def step(s: Column, part: Column) -> Column:
        opens, closes = part.isin("{", "["), part.isin("}", "]")
        ended = closes & (s["depth"] == 1)  # what follows the array is ignored
        depth = F.when(ended, F.lit(-2**30)).otherwise(s["depth"] + opens.cast("int") - closes.cast("int"))
        member = F.struct(s["begin"].alias("begin"), (s["at"] + 1 - s["begin"]).alias("length"))
        return F.struct(depth.alias("depth"), (s["at"] + F.length(part)).alias("at"),
                        F.when(opens & (s["depth"] == 1), s["at"]).otherwise(s["begin"]).alias("begin"),
                        F.when(closes & (s["depth"] == 2), F.concat(s["found"], F.array(member))).otherwise(s["found"]).alias("found"))

    places = F.aggregate(F.regexp_extract_all(text, F.lit(STRINGS_AND_BRACKETS), 0), start, step)["found"]
    return F.transform(places, lambda p: F.substring(text, p["begin"], p["length"]))


def recovered_items(rejected: DataFrame) -> DataFrame:
    """Items of the rejected messages that can be read after all.

    Takes partition, offset and value_text; returns partition, offset, place
    (of the item in its message, from 0) and the item fields.  A message
    counts only if it has an item and all its items decode.
    """
    text = rejected.select("partition", "offset", _strict(_marked(F.col("value_text"))).alias("text"))
    objects = F.from_json(_unmarked(F.col("text")), "array<struct<_none:string>>")
    of_objects = objects.isNotNull() & F.forall(objects, lambda o: o.isNotNull())
    is_array = F.ltrim("text", F.lit(" \t\r\n")).startswith("[")
    items = F.when(~is_array, F.array("text")).when(of_objects, _members(F.col("text")))
    split = text.select("partition", "offset", F.posexplode(items).alias("place", "item")) \
                .select("partition", "offset", "place", _unmarked(F.col("item")).cast("binary").alias("value"))
    found = decode(split, keep=("partition", "offset", "place"))
    together = found.groupBy("partition", "offset").agg(
        F.min("is_valid").alias("all_valid"), F.collect_list(F.struct("place", *ITEM_FIELDS)).alias("items"))
    return together.where("all_valid").select("partition", "offset", F.inline("items"))
