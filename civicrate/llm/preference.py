"""Format pairs of chosen and rejected conversations for preference training.

The turns that both conversations of a pair begin with are rendered once, as the
prompt. What follows is rendered for each side as a completion, with the
character ranges to train on: the texts of its assistant turns. Turns are equal
if their roles and texts are.

Turns count in the order of their numbers; of rows that repeat a turn's number
the one that sorts first counts. Null texts and roles render as empty. A pair
whose sides are equal has two empty completions, a side that is missing gives an
empty completion and an empty prompt. Rows without a pair's id are left out. A
conversation is rendered into one row, so it must fit into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
OPENING, CLOSING = ("<|", "|>\n"), "<|end|>\n"
RENDERED = "struct<text:string, trained:array<struct<start:int, after:int>>>"


def turns_of(conversations: DataFrame, side: str) -> DataFrame:
    """``pair_id``, ``turn`` and the turn's role and text under the side's name."""
    content = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.where("pair_id is not null and turn is not null") \
        .groupBy("pair_id", "turn").agg(F.min(content).alias(side))


def render(turns: Column) -> Column:
    """A struct of the turns' text with role marks, and the ranges of it that assistant turns fill."""

    def add(done: Column, turn: Column) -> Column:
        opening = F.concat(F.lit(OPENING[0]), turn["role"], F.lit(OPENING[1]))
        start = F.length(done["text"]) + F.length(opening)
        own = F.array(F.struct(start.alias("start"), (start + F.length(turn["text"])).alias("after")))
        return F.struct(
            F.concat(done["text"], opening, turn["text"], F.lit(CLOSING)).alias("text"),
            F.when(turn["role"] == TRAINED_ROLE, F.concat(done["trained"], own)).otherwise(done["trained"])
            .alias("trained")).cast(RENDERED)

    return F.aggregate(turns, F.struct(F.lit("").alias("text"), F.array().alias("trained")).cast(RENDERED), add)


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``pair_id``, ``shared_turns``, ``prompt`` and the two completions of each pair.

    Both inputs have pair_id, turn, role and text.
    """
    paired = turns_of(chosen, "chosen").join(turns_of(rejected, "rejected"), ["pair_id", "turn"], "full")
    sides = paired.groupBy("pair_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns"),
        F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("parting"))
    is_shared = lambda t: F.coalesce(t["turn"] < F.col("parting"), F.lit(True))
    shared = F.filter("turns", is_shared)

    def completion(side: str) -> Column:
        own = F.filter("turns", lambda t: ~is_shared(t) & t[side].isNotNull())
        return render(F.transform(own, lambda t: t[side])).alias(side)

    return sides.select(
        "pair_id", F.size(shared).alias("shared_turns"),
        render(F.transform(shared, lambda t: t["chosen"]))["text"].alias("prompt"),
        completion("chosen"), completion("rejected"))
