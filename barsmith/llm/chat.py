"""Render a conversation once per participant, with that participant as the assistant to be learned.

The others appear as named users, context such as system prompts as it is, and
the mask marks the characters that training may learn from: the participant's
own words and the end marks behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _rendered(turn: Column, speaker: Column, context_roles: list[str]) -> Column:
    """Head, body and whether the body is learned, of one turn seen by ``speaker``."""
    own = turn["role"] == speaker
    title = (F.when(own, F.lit("assistant")).when(turn["role"].isin(context_roles), turn["role"])
             .otherwise(F.concat(F.lit("user name="), turn["role"])))
    # A mark inside a text must not end the turn: a space takes its meaning.
    text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "< |$1|>")
    return F.struct(F.concat(F.lit(START), title, F.lit("\n")).alias("head"), F.concat(text, F.lit(END)).alias("body"),
                    own.alias("learned"))


def _spans(pieces: Column) -> Column:
    """[start, end) in characters of each learned body."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(p["learned"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(pieces, begin, step, lambda acc: acc["spans"])


def perspectives(turns: DataFrame, context_roles: tuple[str, ...] = ("system",), part_turns: int = 256) -> DataFrame:
    """(conv_id, part, speaker, n_turns, text, mask) for every participant of every conversation.

    ``turns`` has conv_id, turn, role and text; others are ignored. Turns are read in
    order of turn, then role and text; repeated rows are rendered as often as they
    come. A conversation longer than ``part_turns`` goes on in further parts, cut by
    turn number, so a long one never meets in one task. Every part is rendered for all
    who speak anywhere in the conversation, and opens with the context turns of the
    parts before it; ``n_turns`` counts those too. A null turn counts as 0, a null role as the participant
    ``unknown``, a null text as empty; turns without conv_id count as one
    conversation. Context alone gives no row.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    line = F.struct(number.alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = (turns.select("conv_id", F.floor(number / part_turns).alias("part"), line.alias("line"))
             .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("line")).alias("lines")))
    context = F.col("line.role").isin(*context_roles)
    whole = turns.select("conv_id", line.alias("line")).groupBy("conv_id").agg(
        F.collect_set(F.when(~context, F.col("line.role"))).alias("speakers"),
        F.sort_array(F.collect_list(F.when(context, F.col("line")))).alias("context"))
    earlier = F.filter("context", lambda x: F.floor(x["turn"] / part_turns) < F.col("part"))
    seen = (talks.alias("t").join(whole.alias("w"), F.col("t.conv_id").eqNullSafe(F.col("w.conv_id")))
            .select("t.conv_id", "part", F.concat(earlier, "lines").alias("lines"), F.explode("speakers").alias("speaker")))
    pieces = seen.select("conv_id", "part", "speaker", F.transform(
        "lines", lambda x: _rendered(x, F.col("speaker"), list(context_roles))).alias("pieces"))
    return pieces.select("conv_id", "part", "speaker", F.size("pieces").alias("n_turns"),
                         F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "\n"), F.lit("\n")).alias("text"),
                         _spans(F.col("pieces")).alias("mask"))
