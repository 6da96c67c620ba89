"""Rendering a dialogue once per participant, with that participant as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesight.llm.tables import Workspace, running_start

#: How a message begins and ends in a rendered dialogue.
BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def _spans(messages: Column) -> Column:
    """Character ranges of the rendered text that the assistant wrote, each with its end mark."""
    state = lambda at, spans: F.struct(at.alias("at"), spans.alias("spans"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(s: Column, m: Column) -> Column:
        end = s["at"] + F.length(m["head"]) + F.length(m["content"]) + len(END)
        span = F.struct((s["at"] + F.length(m["head"])).alias("start"), end.alias("end"))
        return state(end, F.when(m["trained"], F.concat(s["spans"], F.array(span))).otherwise(s["spans"]))

    return F.aggregate(messages, state(F.lit(0), none), step, lambda s: s["spans"])


def rotate_perspectives(work: Workspace, turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """One row per dialogue, participant and part: ``conv_id, speaker, part, messages, text, trained``.

    The turns ``(conv_id, turn, role, text)`` name their speaker in ``role``.
    For each speaker but ``system``, that speaker's turns become the
    assistant's and are trained on; everyone else is a user under their own
    name; system turns stay as they are. ``trained`` holds the character ranges
    of ``text`` that count in the loss. Dialogues longer than ``turns_per_part``
    continue in further parts, so one of any length is spread over many tasks.

    Turns with equal numbers follow in order of role and text, null numbers come
    first, a null role is the speaker ``unknown``, a null text is empty. Markers
    inside a text or a name lose their first bar, and line breaks in a name become
    spaces, so that neither can forge a message.
    """
    plain_marks = lambda c: F.replace(c, F.lit("<|im_"), F.lit("<im_"))
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        plain_marks(F.coalesce("text", F.lit(""))).alias("content"),
    )
    placed = running_start(work, rows, "turns", ["conv_id"], ["turn", "role", "content"], F.lit(1))
    placed = placed.withColumn("part", F.floor(F.col("start") / turns_per_part).cast("long"))
    said = F.sort_array(F.collect_list(F.struct("start", "role", "content"))).alias("said")
    parts = placed.groupBy("conv_id", "part").agg(said)
    speakers = rows.where("role <> 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    def message(m: Column) -> Column:
        own = m["role"] == F.col("speaker")
        system = m["role"] == "system"
        role = F.when(own, "assistant").when(system, "system").otherwise("user")
        name = F.when(~own & ~system, F.regexp_replace(plain_marks(m["role"]), r"\R", " "))
        head = F.concat(F.lit(BEGIN), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
        return F.struct(role.alias("role"), name.alias("name"), m["content"].alias("content"), own.alias("trained"), head.alias("head"))

    views = views.withColumn("messages", F.transform("said", message))
    text = F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["content"], F.lit(END))), "")
    plain = F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["name"].alias("name"), m["content"].alias("content"), m["trained"].alias("trained")))
    return views.select("conv_id", "speaker", "part", plain.alias("messages"), text.alias("text"), _spans(F.col("messages")).alias("trained"))
