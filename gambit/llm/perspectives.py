"""Chat samples of a dialogue from the perspective of every participant.

For each participant, the dialogue is rendered with that speaker as the
assistant and all others as named users. The mask says which characters the
model is trained on: those that the assistant of the sample wrote.

A long dialogue becomes several samples of consecutive turns. A part covers a
fixed range of turn numbers, so no task ever holds a whole dialogue. In front of
each later part stand the dialogue's first instructions and the turns just before
the part, so that its first replies have something to answer; nobody is trained
on them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS_PER_SAMPLE = 64
#: Turn numbers before a part that are shown as context.
CONTEXT_TURNS = 8


def rotate_perspectives(turns: DataFrame, turns_per_sample: int = TURNS_PER_SAMPLE, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """One row per dialogue, part and participant who speaks in it: text and trained spans.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returned are ``conv_id``, ``perspective`` (the participant), ``part``,
    ``n_turns`` (context included), ``text`` and ``trained``, an array of
    ``(start, end)`` character positions from 0. Role ``system`` gives instructions:
    they stand in every perspective and have none of their own. The first ones are
    those of the first part that has any.

    A turn without a number has no neighbours, so it is a sample of its own (``part``
    is null) behind the first instructions; one without ``conv_id`` stands alone.
    Equal turn numbers are ordered by role and text. A repeated row counts once, a
    null text is empty, a null role is the speaker ``unknown``.
    """
    context = min(context_turns, turns_per_sample)
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    said = said.withColumns({
        "at": F.when(placed, F.floor(F.col("turn") / turns_per_sample)),
        "alone": F.when(~placed, F.xxhash64("turn", "role", "text")),
    })
    late = F.col("turn") - F.col("at") * turns_per_sample >= turns_per_sample - context
    shown = said.withColumn("part", F.explode(F.when(late, F.array("at", F.col("at") + 1)).otherwise(F.array("at"))))
    in_order = lambda own: F.array_sort(F.collect_list(F.struct("turn", "role", "text", own.alias("own"))))
    parts = shown.groupBy("conv_id", "part", "alone").agg(in_order(F.col("at").eqNullSafe(F.col("part"))).alias("turns"))

    instructions = said.where("role = 'system' AND at IS NOT NULL").groupBy("conv_id", "at").agg(in_order(F.lit(False)).alias("turns"))
    first = instructions.groupBy("conv_id").agg(F.min_by("turns", "at").alias("first"))
    # Those within the part or its context are there already.
    before = F.expr(f"filter(first, t -> coalesce(t.turn < part * {turns_per_sample} - {context}, true))")
    whole = parts.join(first, "conv_id", "left").withColumn("turns", F.concat(F.coalesce(before, F.slice("turns", 1, 0)), "turns"))
    speakers = F.expr("array_distinct(transform(filter(turns, t -> t.own and t.role <> 'system'), t -> t.role))")
    views = whole.select("conv_id", "part", "turns", F.explode(speakers).alias("perspective"))

    start = "case when t.role = 'system' then '<|system|>\\n' when t.role = perspective then '<|assistant|>\\n' else concat('<|user name=', t.role, '|>\\n') end"
    views = views.withColumn(
        "pieces",
        F.expr(f"transform(turns, t -> named_struct('head', {start}, 'body', concat(t.text, '<|end|>\\n'), 'own', t.own and t.role = perspective))"),
    )
    ends = F.expr(
        "aggregate(pieces, named_struct('at', 0L, 'spans', cast(array() as array<struct<start:bigint,end:bigint>>)), (s, p) -> named_struct("
        "'at', s.at + length(p.head) + length(p.body), 'spans', if(p.own, array_append(s.spans, named_struct("
        "'start', s.at + length(p.head), 'end', s.at + length(p.head) + length(p.body))), s.spans)), s -> s.spans)"
    )
    return views.select(
        "conv_id",
        "perspective",
        "part",
        F.size("turns").alias("n_turns"),
        F.expr("concat_ws('', transform(pieces, p -> concat(p.head, p.body)))").alias("text"),
        ends.alias("trained"),
    )
