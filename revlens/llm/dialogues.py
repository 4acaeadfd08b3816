"""Training texts from dialogues of several speakers, from each speaker's perspective."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _heading(message: Column, speaker: Column, directing: Sequence[str]) -> Column:
    """The assistant is the speaker whose perspective it is; the others are users with a name."""
    who = message["speaker"]
    role = F.when(who == speaker, "assistant").when(who.isin(*directing), who).otherwise(F.concat(F.lit("user name="), who))
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def perspectives(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    directing: Sequence[str] = ("system",),
    part_turns: int = 64,
) -> DataFrame:
    """Every dialogue once for each of its speakers, who is the assistant in it.

    Returns (conversation, part, perspective, messages, repeated, rendered, masks). ``masks`` holds the (start, end) code
    points of what the assistant says, end mark included: the part of ``rendered`` to learn. ``directing`` speakers give
    instructions and have no perspective.

    Dialogues are cut into parts of ``part_turns`` turn numbers, so that rows stay small however long a dialogue is. Every
    part has the perspectives of all who speak in the dialogue and begins with the instructions given in earlier parts.
    ``repeated`` is how many code points of ``rendered`` these take: without them, the parts of a perspective in order are
    the whole dialogue. ``messages`` doesn't count them. Messages are ordered by turn, then speaker, then
    text. Where a text has the beginning of a mark, a blank parts it, so that nobody can speak for another. A message that was delivered twice counts once. A NULL conversation is left out, a NULL turn comes last in a part
    of its own, a NULL speaker is called ``unknown`` and a NULL text is empty."""
    columns = [
        F.col(conversation).alias("conversation"),
        F.floor(F.col(turn) / part_turns).cast("long").alias("part"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
            F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
        ).alias("message"),
    ]
    given = messages.select(*columns).where(F.col("conversation").isNotNull())
    parts = given.groupBy("conversation", "part").agg(F.array_sort(F.collect_set("message")).alias("said"))
    directs = F.col("message.speaker").isin(*directing)
    wholes = given.groupBy("conversation").agg(
        F.collect_set(F.when(~directs, F.col("message.speaker"))).alias("speakers"),
        F.array_sort(F.collect_set(F.when(directs, F.struct("part", "message")))).alias("directions"),
    )

    def earlier(direction: Column) -> Column:
        """The part without turn numbers comes after all others."""
        return F.coalesce(direction["part"] < F.col("part"), F.col("part").isNull() & direction["part"].isNotNull())

    def shown(message: Column, speaker: Column) -> Column:
        return F.concat(_heading(message, speaker, directing), message["text"], F.lit(CLOSE + "\n"))

    me = F.col("perspective")
    before = F.transform(F.filter("directions", earlier), lambda d: shown(d["message"], F.lit(None)))
    rotated = parts.join(wholes, "conversation").select(
        "conversation", "part", "said", F.array_join(before, "").alias("before"), F.explode("speakers").alias("perspective")
    )
    pieces = F.transform("said", lambda m: shown(m, me))
    begun = F.struct(F.length("before").alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))

    def passed(so_far: Column, message: Column) -> Column:
        start = so_far["at"] + F.length(_heading(message, me, directing))
        end = start + F.length(message["text"]) + len(CLOSE)
        mask = F.array(F.struct(start.alias("start"), end.alias("end")))
        masks = F.when(message["speaker"] == me, F.concat(so_far["masks"], mask)).otherwise(so_far["masks"])
        return F.struct((end + 1).alias("at"), masks.alias("masks"))

    return rotated.select(
        F.col("conversation").alias(conversation),
        "part",
        "perspective",
        F.size("said").alias("messages"),
        F.length("before").alias("repeated"),
        F.concat("before", F.array_join(pieces, "")).alias("rendered"),
        F.aggregate("said", begun, passed, lambda done: done["masks"]).alias("masks"),
    )
