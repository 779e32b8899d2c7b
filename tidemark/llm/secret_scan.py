"""Secrets in texts: assignments, access keys, hex strings and random-looking strings.

Fixed patterns find the first three kinds.  For the fourth, a window slides
over every long string of key characters; the character counts inside it are
updated by the one that enters and the one that leaves, and a window whose
Shannon entropy is too high for its character class marks the string.  Well-
known harmless strings are let through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.inputs import read_input

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Strings long enough for the window, with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
WINDOW = 20
# Bits per character that a window of random characters reaches and other strings rarely do.
HEX_BITS, KEY_BITS = 3.2, 3.9
# Ids, paths, ordered alphabets and strings that call themselves examples.
HARMLESS = (r"(?i)example|sample|dummy|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|abcdefgh|01234567"
            r"|^[a-z0-9]*(/[a-z0-9]*){3,}$|^[a-z]+([-_][a-z]+)+[-_]?[0-9]*$")


def _spans(kind: int, pattern: str, keep: Column | None = None) -> Column:
    """Matches of a pattern in ``text`` as (start, kind, end), from the lengths of
    the matches and of what lies between them."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern, -1)
    pairs = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(found, F.length).alias("size"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    walked = F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + F.coalesce(p["size"], F.lit(0))).alias("at"),
            F.when(p["size"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + p["gap"]).alias("start"), F.lit(kind).alias("kind"),
                (acc["at"] + p["gap"] + p["size"]).alias("end"))))).alias("spans")),
        lambda acc: acc["spans"])
    if keep is not None:
        walked = F.filter(walked, lambda _, i: keep[i])
    return F.when(F.col("text").rlike(pattern), walked).otherwise(none)


def window_entropy(text: Column) -> Column:
    """Highest entropy, in bits per character, of ``WINDOW`` ASCII characters in a row."""
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(acc: Column, i: Column) -> Column:
        enters = F.ascii(F.substr(text, i, F.lit(1)))
        leaves = F.when(i > WINDOW, F.ascii(F.substr(text, i - WINDOW, F.lit(1)))).otherwise(-1)
        more, less = acc["counts"][enters], F.when(leaves >= 0, acc["counts"][leaves]).otherwise(0)
        total = F.when(enters == leaves, acc["total"]).otherwise(
            acc["total"] + weight(more + 1) - weight(more) + weight(less - 1) - weight(less))
        counts = F.transform(acc["counts"], lambda c, j: c + (j == enters).cast("int") - (j == leaves).cast("int"))
        bits = F.log2(F.lit(float(WINDOW))) - total / WINDOW
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.when(i >= WINDOW, F.greatest(acc["best"], bits)).otherwise(acc["best"]).alias("best"))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step, lambda acc: acc["best"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row: ``doc_id``, ``rules`` and ``spans``, arrays of ``start``,
    ``kind`` (a position in ``KINDS``) and ``end`` in code points, in that
    order.  ``spans`` adds random-looking strings that touch none of the
    rules' spans.  Null and empty texts have none.
    """
    long_enough = F.transform(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1)), lambda v: F.length(v) >= 6)
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("values", F.when(F.col("text").rlike(ASSIGN), long_enough))
             .withColumn("rules", F.array_sort(F.concat(_spans(0, ASSIGN, F.col("values")), _spans(1, ACCESS),
                                                        _spans(2, HEX))))
             .withColumn("strings", _spans(3, CANDIDATE)))
    free = F.filter("strings", lambda s: ~F.exists("rules", lambda r: (r["start"] < s["end"]) & (r["end"] > s["start"])))

    def is_random(s: Column) -> Column:
        text = F.substr(F.col("text"), s["start"] + 1, s["end"] - s["start"])
        return ~text.rlike(HARMLESS) & (window_entropy(text) >= F.when(
            text.rlike("^[0-9a-fA-F-]+$"), HEX_BITS).otherwise(KEY_BITS))
    return found.withColumn("free", free).select(
        "doc_id", "rules", F.array_sort(F.concat("rules", F.filter("free", is_random))).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of secrets in every row of ``documents``."""
    names = F.array(*map(F.lit, KINDS))

    def joined(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    counts = [count(kind) for kind in range(3)]
    return find_secrets(read_input(spark, sf_dir, "documents")).select(
        "doc_id", *counts, F.sha2(joined("rules"), 256).alias("base_sha256"), joined("spans").alias("spans"))
