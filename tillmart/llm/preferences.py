"""Format chosen and rejected conversations for preference training using only DataFrame operations.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns of each form its
completion, with a loss mask marking the spans to train on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillmart.frames import union_by_name
from tillmart.llm.documents import or_empty

TURNS_PER_PART = 1_000

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``before_role``, role, ``after_role``, text, ``end_of_turn`` and ``separator``.

    The loss mask covers the text and ``end_of_turn`` of turns from ``trained_roles``. Defaults to ChatML.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def heading(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def render(self, turn: Column) -> Column:
        return concat(
            self.heading(turn), turn["text"], lit(self.end_of_turn + self.separator)
        )


def combine_preference_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the chosen and rejected turns into the input schema of ``format_preferences``."""
    return union_by_name(
        turns.select(
            "conv_id", "turn", "role", "text", lit(is_chosen).alias("is_chosen")
        )
        for turns, is_chosen in ((chosen, True), (rejected, False))
    )


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build preference pairs from rows of ``conv_id``, ``turn``, ``role``, ``text`` and ``is_chosen``.

    A null ``is_chosen`` assigns the turn to both sides. The result has ``conv_id``, ``part``, ``prompt_turns``,
    ``prompt``, the ``chosen`` and ``rejected`` completions, ``chosen_mask``, ``rejected_mask`` and ``usable`` (both
    masks are non-empty). Masks list completion spans as zero-based, end-exclusive code point offsets.

    Turn numbers in ``[0, turns_per_part)`` form part 0, so a typical pair is one row. Longer pairs are split across
    rows to bound task memory; concatenating their prompts and completions reconstructs the full pair.

    A turn is shared if its number, role and text match. Rows are deduplicated, ties on turn number are broken by
    role and text, and null turn numbers sort first in part 0. A null role or text is treated as empty. Identical
    conversations have empty completions, and an unpaired conversation has an empty prompt. Rows with a null
    ``conv_id`` can't be paired and are dropped. Other columns are ignored, and empty input yields empty output.
    """
    turn = struct(
        "turn", or_empty("role").alias("role"), or_empty("text").alias("text")
    )
    part = coalesce(floor(col("turn") / turns_per_part), lit(0))
    side_columns = [
        when(~col("is_chosen").eqNullSafe(side != "chosen"), turn).alias(side)
        for side in _SIDES
    ]
    parts = (
        turns.select("conv_id", part.alias("part"), *side_columns)
        .filter(col("conv_id").isNotNull())
        .groupBy("conv_id", "part")
        .agg(*[sort_array(collect_set(side)).alias(side) for side in _SIDES])
    )
    turn_matches = zip_with(
        *_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    common_prefix_length = (
        array_position(array_append(turn_matches, False), False) - 1
    ).cast("int")
    with_prompt_turns = parts.join(
        _parts_after_divergence(parts), ["conv_id", "part"], "left"
    ).withColumn(
        "prompt_turns", when(col("diverged"), 0).otherwise(common_prefix_length)
    )
    prompt_turns = col("prompt_turns")
    completions = {side: F.slice(side, prompt_turns + 1, size(side)) for side in _SIDES}
    return with_prompt_turns.select(
        "conv_id",
        "part",
        "prompt_turns",
        _render_turns(F.slice("chosen", 1, prompt_turns), template).alias("prompt"),
        *[
            _render_turns(turns, template).alias(side)
            for side, turns in completions.items()
        ],
        *[
            _build_loss_mask(turns, template).alias(f"{side}_mask")
            for side, turns in completions.items()
        ],
    ).withColumn("usable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0))


def _parts_after_divergence(parts: DataFrame) -> DataFrame:
    """Return the parts after the first one whose sides differ. Matching turns in them don't belong to the prompt."""
    diff_flags = parts.select(
        "conv_id", "part", (col("chosen") != col("rejected")).alias("differs")
    )
    first_divergence = (
        diff_flags.filter("differs")
        .groupBy("conv_id")
        .agg(F.min("part").alias("first_different"))
    )
    later_parts = diff_flags.join(first_divergence, "conv_id").filter(
        col("part") > col("first_different")
    )
    return later_parts.select("conv_id", "part", lit(True).alias("diverged"))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return array_join(transform(turns, lambda turn: template.render(turn)), "")


def _build_loss_mask(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(template.render(turn))
        start = acc["length"] + F.length(template.heading(turn))
        end = length - len(template.separator)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            turn["role"].isin(list(template.trained_roles)), extended_spans
        ).otherwise(acc["spans"])
        return struct(length.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        turns, struct(lit(0).alias("length"), empty_spans.alias("spans")), add_turn
    )["spans"]
