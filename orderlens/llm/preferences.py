"""Preference pairs for training: one prompt, two completions.

A chosen and a rejected conversation usually share their first turns. The longest
common run of turns becomes the prompt, rendered once; what differs becomes two
completions with marks for the parts that a model should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(turn: Column) -> Column:
    """A turn as training text. Marks inside roles and texts get a blank, so that no turn can pass for two."""
    role, text = (F.replace(part, F.lit("<|"), F.lit("< |")) for part in (turn.role, turn.text))
    return F.concat(F.lit("<|"), F.replace(role, F.lit("|>"), F.lit("| >")), F.lit("|>\n"), text, F.lit("<|end|>\n"))


def format_pairs(turns: DataFrame) -> DataFrame:
    """``conv_id, n_common, prompt, chosen, rejected`` from turns ``conv_id, chosen, turn, role, text``.

    ``chosen`` tells which of the two conversations a turn belongs to. ``n_common`` counts the
    shared first turns and ``prompt`` is their text. The completions are arrays of ``text, learn``,
    one for each turn that follows; ``learn`` is true for assistant turns only, so other turns stay
    visible but masked.

    Turns are compared by role and text in their order, so gaps in numbering do not matter. A
    missing role reads as ``user``, a missing text as empty; turns without a number come last.
    Repeated rows count once. A pair with one side missing has an empty prompt and an empty
    completion on that side; equal conversations have two empty completions. Turns without
    ``conv_id`` or ``chosen`` belong to no pair and are left out.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
                    F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = (turns.where("conv_id IS NOT NULL AND chosen IS NOT NULL").groupBy("conv_id")
             .agg(*(F.sort_array(F.collect_set(F.when(side, turn))).alias(name)
                    for name, side in (("good", F.col("chosen")), ("bad", ~F.col("chosen"))))))
    differs = F.filter(F.sequence(F.lit(0), F.least(F.size("good"), F.size("bad"))), lambda i: ~F.coalesce(
        (F.get("good", i).role == F.get("bad", i).role) & (F.get("good", i).text == F.get("bad", i).text), F.lit(False)))
    split = sides.withColumn("n_common", F.array_min(differs))

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side), F.lit(1)))
        return F.transform(rest, lambda t: F.struct(render(t).alias("text"), (t.role == "assistant").alias("learn")))

    prompt = F.array_join(F.transform(F.slice("good", F.lit(1), F.col("n_common")), render), "")
    return split.select("conv_id", "n_common", prompt.alias("prompt"), completion("good").alias("chosen"),
                        completion("bad").alias("rejected"))
