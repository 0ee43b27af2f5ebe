"""Preference pairs for training: one shared prompt and two masked completions.

A pair compares a chosen and a rejected conversation.  The turns that both
begin with are rendered once, as the prompt.  The rest of each is its
completion, in which only what the assistant says is trained on.

The result has one row per rendered turn, so a conversation of any length is
spread over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A rendered turn: its role between marks, its text, and an end mark.
TEMPLATE = "<|{role}|>\n{text}<|end|>\n"
TRAINED_ROLE = "assistant"


def format_preferences(turns: DataFrame) -> DataFrame:
    """(pair_id, part, turn, content, header, trained) of every turn of every pair.

    ``turns`` has pair_id, side ('chosen' or 'rejected'), turn, role and text.
    ``part`` is 'prompt', 'chosen' or 'rejected'; joining the contents of a part
    by turn gives its text.  Of a trained turn, the loss skips the first
    ``header`` characters, which name the role; other turns are masked whole.

    Turns are compared by number, role and text; a null role or text counts as
    empty.  The prompt ends before the first number at which the sides differ or
    one of them has no turn, so equal conversations are all prompt.  A turn that
    one side has several times is one turn if all are equal, and otherwise they
    follow each other by role and text and end the prompt.  Rows with a null
    pair_id, turn or another side belong to no pair and are left out.
    """
    turns = (
        turns.where("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
        .select("pair_id", "side", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
        .distinct()
    )
    said = F.xxhash64("role", "text")
    chosen = F.col("side") == "chosen"
    # Two rows per turn number, or more where a side repeats it.
    at_turn = turns.groupBy("pair_id", "turn").agg(
        F.count_if(chosen).alias("n_chosen"),
        F.count_if(~chosen).alias("n_rejected"),
        (F.min(said) == F.max(said)).alias("same"),
    )
    differs = ~(F.col("same") & (F.col("n_chosen") == 1) & (F.col("n_rejected") == 1))
    splits = at_turn.groupBy("pair_id").agg(F.min(F.when(differs, F.col("turn"))).alias("split"))

    prompt = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    before, after = TEMPLATE.split("{text}")
    start, end = before.split("{role}")
    header = F.concat(F.lit(start), "role", F.lit(end))
    trained = ~prompt & (F.col("role") == TRAINED_ROLE)
    return (
        turns.join(splits, "pair_id")
        .where(~prompt | chosen)
        .select(
            "pair_id",
            F.when(prompt, "prompt").otherwise(F.col("side")).alias("part"),
            "turn",
            F.concat(header, "text", F.lit(after)).alias("content"),
            F.length(header).alias("header"),
            trained.alias("trained"),
        )
    )
