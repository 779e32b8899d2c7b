"""Chat formatting: conversations as training windows of bounded length.

Prefix sums of turn tokens place each turn in a window.  Every window starts
with the conversation's system turn, repeats the latest turns before it up to
a limit, and goes on with its own.  Only assistant texts that a window holds
for the first time count for the loss.  Template marks start with ``<|``; a
text's own ``<|`` gets a backslash inside, so texts are read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens of a window, and how many of them may repeat earlier turns.
BUDGET, HISTORY = 1024, 128
# Tokens of a turn are its words and signs, and these for the template.
TURN_TOKENS = 4
TOKEN = r"\w+|[^\w\s]"
START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Break up template marks inside a text; ``unescape`` undoes it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    """A role on one line: a newline or backslash in it is written as a pair of characters."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations as windows of at most ``budget`` tokens.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns go by ``turn`` (null first), then role and text;
    repeated rows stay; null roles and texts count as empty.  Returns per
    window ``conv_id``, ``window`` (from 1), ``text``, ``repeated`` (leading
    turns that other windows hold as their own) and ``loss`` (spans of ``text``
    in characters, end exclusive).  A turn is never cut: one that is longer
    than the budget leaves stands in a window of its own.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    up_to = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = (rows.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + TURN_TOKENS)
            .withColumn("n", F.row_number().over(by_turn))
            .withColumn("lead", (F.col("n") == 1) & (F.col("role") == "system"))
            .withColumn("room", F.greatest(F.lit(2), budget - history - F.max(
                F.when(F.col("lead"), F.col("tokens")).otherwise(0)).over(whole)))
            .withColumn("start", F.sum(F.when(F.col("lead"), 0).otherwise(F.col("tokens"))).over(up_to)
                        - F.when(F.col("lead"), 0).otherwise(F.col("tokens")))
            # Turns that start in the same half room fit together, as none is longer than the other half.
            .withColumn("long", ~F.col("lead") & (F.col("tokens") > F.floor(F.col("room") / 2)))
            .withColumn("slice", F.floor(F.col("start") / F.floor(F.col("room") / 2))))
    before = F.lag(F.struct("slice", "long", "lead")).over(by_turn)
    opens = (F.col("n") == 1) | ~before["lead"] & (
        F.col("long") | before["long"] | (F.col("slice") != before["slice"]))
    rows = rows.withColumn("opens", opens.cast("int")).withColumn("window", F.sum("opens").over(up_to))

    body = F.concat(F.lit(START), _role(F.col("role")), F.lit("\n"), escape(F.col("text")), F.lit(END))
    own = (rows.withColumn("body", body).groupBy("conv_id", "window").agg(
        F.min("start").alias("start"),
        F.sort_array(F.collect_list(F.struct("n", "start", "lead", "role", "body"))).alias("turns")))
    in_order = Window.partitionBy("conv_id").orderBy("window")
    own = (own.withColumn("system", F.first(F.filter("turns", lambda t: t["lead"])).over(in_order))
           .withColumn("past", F.lag(F.col("turns")).over(in_order)))
    past = F.filter(F.coalesce("past", F.array().cast("array<struct<n:int,start:bigint,lead:boolean,"
                                                      "role:string,body:string>>")),
                    lambda t: ~t["lead"] & (F.col("start") - t["start"] <= history))
    again = F.concat(F.when(F.col("window") > 1, F.col("system")).otherwise(F.slice("system", 1, 0)), past)
    own = (own.withColumn("again", again).withColumn("all", F.concat("again", "turns"))
           .withColumn("text", F.array_join(F.transform("all", lambda t: t["body"]), ""))
           # Where each turn ends in the text.
           .withColumn("ends", F.transform("all", lambda t, i: F.aggregate(
               F.slice("all", 1, i + 1), F.lit(0), lambda total, u: total + F.length(u["body"])))))
    spans = F.transform("all", lambda t, i: F.struct(
        (F.col("ends")[i] - F.length(t["body"]) + len(START) + F.length(_role(t["role"])) + 1).alias("start"),
        (F.col("ends")[i] - len(END)).alias("end"), t["role"].alias("role"), i.alias("i")))
    return own.select(
        "conv_id", "window", "text", F.size("again").alias("repeated"),
        F.transform(F.filter(spans, lambda s: (s["role"] == "assistant") & (s["i"] >= F.size("again"))),
                    lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("loss"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows: turn and loss digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline,
    text, newline per turn), ``loss_chars`` and ``loss_sha256`` (all text under
    the loss mask) and ``formatted_chars``.
    """
    parts = F.split("text", r"<\|im_end\|>\n")
    turns = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))

    def read(turn: Column) -> Column:
        role = F.substring_index(F.substr(turn, F.lit(len(START) + 1)), "\n", 1)
        text = F.substr(turn, F.length(role) + len(START) + 2)
        return F.concat(_plain_role(role), F.lit("\n"), unescape(text), F.lit("\n"))
    masked = F.transform("loss", lambda s: unescape(
        F.substr(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    read_back = windows.select(
        "conv_id", F.size(turns).alias("n"), F.length("text").alias("chars"),
        F.struct("window", F.array_join(F.transform(turns, read), "").alias("turns"),
                 F.array_join(masked, "").alias("loss")).alias("part"))
    joined = read_back.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"))
    loss = F.array_join("parts.loss", "")
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
                         F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                         "formatted_chars")
