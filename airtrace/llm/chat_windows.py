"""Chat formatting: conversations as training windows of bounded length.

Turn lengths are summed along the conversation, and the prefix sums choose windows that
start and end between turns. Each window repeats the conversation's system turn and, as
context, the last turns before it up to a limited number of tokens. What is left of the
window's budget is its room: seven eighths of it are the stride, and a turn belongs to the
window in whose stride it starts. The last turn may run into the other eighth; one that
would run beyond it gets a window of its own. So a window keeps to its budget unless a
single turn, with what is repeated before it, is longer. The loss covers each assistant turn
once, in the window that it belongs to; repeated turns are masked.

The template marks turns with control strings. Control strings inside a role or text get a
backslash after their first character, one more for each escape, so they never act as marks
and ``unescape`` gives back the exact text.

Prefix sums run in blocks of turn numbers, so a very long conversation spreads over many
tasks. NULL roles and texts are empty; rows that repeat a turn number are turns of their own,
ordered by role and text; a NULL turn number comes first. Rows without ``conv_id`` form one
conversation. A table without turns gives no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrace.sources.work_tables import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
# Control strings of this template and of common others, without their first character.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
TURNS_PER_BLOCK = 256


def escape(text: Column) -> Column:
    """Make every control string inside a text harmless."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def token_estimate(text: Column) -> Column:
    """Words and marks in a text; a turn's own marks count three."""
    return F.size(F.split(text, r"\b|\s+")) + 3


def placed_turns(conversations: DataFrame, room: int) -> DataFrame:
    """Turns with their place ``begin`` to ``end`` in tokens and the ``span`` they belong to.

    ``room`` is shared by a window's own turns and the repeated system turn.
    """
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        token_estimate(text).cast("long").alias("tokens"), F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("block"))
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turns = stored(turns.withColumn("end", F.sum("tokens").over(in_block)).withColumn("nth", F.count("*").over(in_block)), "turns")
    so_far = Window.partitionBy("conv").orderBy("of_block")
    opening = F.max(F.when((F.col("nth") == 1) & (F.col("role") == "system"), F.col("tokens")).otherwise(0))
    blocks = (turns.groupBy(F.col("conv_id").alias("conv"), F.col("block").alias("of_block")).agg(F.sum("tokens").alias("tokens"), opening.alias("opening"))
              .select("conv", "of_block", F.coalesce(F.sum("tokens").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                      F.first("opening").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("system")))
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & F.col("block").eqNullSafe(F.col("of_block"))
    own_room = F.greatest(room - F.col("system"), F.lit(1))
    spare = F.floor(own_room / 8)
    stride = own_room - spare
    # The system turn is in every window, so strides start after it.
    nth_stride = F.floor(F.greatest(F.col("begin") - F.col("system"), F.lit(0)) / stride)
    alone = F.col("end") - F.col("system") > (nth_stride + 1) * stride + spare
    return (turns.join(blocks, same).withColumn("end", F.col("end") + F.col("before"))
            .withColumn("begin", F.col("end") - F.col("tokens"))
            .select("conv_id", "role", "text", "begin", "end", (2 * nth_stride + alone.cast("int")).alias("span")))


def format_windows(conversations: DataFrame, window_tokens: int = 4096, history_tokens: int = 512) -> DataFrame:
    """One row per window: ``conv_id``, ``span``, ``tokens``, ``formatted``, ``repeated`` and ``loss``.

    ``tokens`` is the window's length as ``token_estimate`` counts it, ``repeated`` counts the
    leading turns that belong to other windows, and ``loss`` lists ``start`` and ``length`` in
    code points of the texts to learn. Windows of a conversation follow each other by ``span``.
    """
    turns = stored(placed_turns(conversations, window_tokens - history_tokens), "placed-turns")
    size = (F.col("end") - F.col("begin")).alias("tokens")
    spans = turns.groupBy(F.col("conv_id").alias("conv"), F.col("span").alias("of_span")).agg(F.min("begin").alias("span_begin"), F.max("end").alias("span_end"))
    own = turns.select("conv_id", "span", "begin", size, "role", "text", F.lit(False).alias("repeats"))
    # The next window starts where a span ends.
    following = spans.select(F.col("conv").alias("next_conv"), F.col("of_span").alias("next_span"), F.col("span_begin").alias("next_begin"))
    ends = spans.join(following, F.col("conv").eqNullSafe(F.col("next_conv")) & (F.col("span_end") == F.col("next_begin")))
    is_system = F.expr("begin = 0 AND role = 'system'")
    # The system turn is repeated anyway.
    history = (turns.where(~is_system).join(ends, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("span") == F.col("of_span")))
               .where(F.col("span_end") - F.col("begin") <= history_tokens)
               .select("conv_id", F.col("next_span").alias("span"), "begin", size, "role", "text", F.lit(True).alias("repeats")))
    system = turns.where(is_system).select(F.col("conv_id").alias("of"), size, "role", "text")
    leading = (spans.where("span_begin > 0").join(system, F.col("conv").eqNullSafe(F.col("of")))
               .select("conv", "of_span", F.lit(0).cast("long").alias("begin"), "tokens", "role", "text", F.lit(True).alias("repeats")))
    windows = (own.union(history).union(leading).groupBy("conv_id", "span")
               .agg(F.sum("tokens").alias("tokens"), F.array_sort(F.collect_list(F.struct("begin", "repeats", "role", "text"))).alias("turns")))
    heads = F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)))
    texts = F.transform("turns", lambda t: escape(t["text"]))
    windows = windows.select("*", heads.alias("heads"), texts.alias("texts"))
    sizes = F.zip_with("heads", "texts", lambda h, t: F.struct(F.length(h).alias("head"), F.length(t).alias("text")))
    nothing = F.array().cast("array<struct<start: int, length: int>>")
    placed = F.aggregate(
        F.arrays_zip(F.col("turns").alias("turn"), sizes.alias("size")),
        F.struct(F.lit(0).alias("at"), nothing.alias("loss")),
        lambda done, t: F.struct(
            (done["at"] + t["size"]["head"] + t["size"]["text"] + len(END)).alias("at"),
            F.when((t["turn"]["role"] == "assistant") & ~t["turn"]["repeats"],
                   F.concat(done["loss"], F.array(F.struct((done["at"] + t["size"]["head"]).alias("start"), t["size"]["text"].alias("length")))))
            .otherwise(done["loss"]).alias("loss")),
        lambda done: done["loss"])
    return windows.select(
        "conv_id", "span", "tokens",
        F.array_join(F.zip_with("heads", "texts", lambda h, t: F.concat(h, t, F.lit(END))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["repeats"])).alias("repeated"), placed.alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns in formatted windows: ``conv_id``, ``span``, ``at``, ``role`` and ``text``, each once."""
    parts = F.split("formatted", r"<\|end\|>\n")
    turns = windows.select("conv_id", "span", "repeated", F.posexplode(F.slice(parts, 1, F.size(parts) - 1)).alias("at", "turn"))
    return turns.where("at >= repeated").select(
        "conv_id", "span", "at", unescape(F.substring_index(F.substr("turn", F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substr("turn", F.locate(TEXT, F.col("turn")) + len(TEXT))).alias("text"))


def learned_text(windows: DataFrame) -> DataFrame:
    """The text under the loss mask of each window, unescaped."""
    pieces = F.transform("loss", lambda run: unescape(F.substr("formatted", run["start"] + 1, run["length"])))
    return windows.select("conv_id", "span", F.array_join(pieces, "").alias("learned"))
