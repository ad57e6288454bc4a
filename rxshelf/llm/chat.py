"""Format conversations as training text with a loss mask, using only Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.llm.chat_template import INSTRUCT_TEMPLATE, REJECTED, START, ChatTemplate
from rxshelf.operators.ordered import (
    has_hot_group,
    running_max,
    in_bounded_groups,
    in_order,
    total,
)


def chat_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Run the template's state machine over (`conv_id`, `turn`, `role`, `text`) rows.

    Each turn produces three segments: opening delimiter, escaped text and closing delimiter.
    Returns `conv_id`, `position` (zero-based), `role`, `text`, `loss` and the `state` after the
    turn. The state is REJECTED from the first invalid transition onward; those turns are still
    emitted, so the caller decides what to drop.

    A null role or text is treated as empty, and null IDs form one conversation. Null turn numbers
    sort last, ties are broken by role and then text, and duplicate rows count as separate turns.
    Texts are never truncated, very large conversations are sorted across multiple tasks, and other
    columns are ignored.
    """
    filled_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    normalized = turns.select("conv_id", "turn", *filled_cols)
    sort_key = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role")
    order_fn = in_order if has_hot_group(normalized, ["conv_id"]) else in_bounded_groups
    ordered = order_fn(normalized, ["conv_id"], [sort_key, "text"])
    ordered = ordered.before(n_earlier=total(F.lit(1)), previous=running_max(sort_key))

    role = F.col("role")
    is_invalid = ~template.allows(F.coalesce("previous.role", F.lit(START)), role)
    validated = ordered.before(n_wrong=total(is_invalid.cast("int"))).rows
    state = (
        F.when(is_invalid | (F.col("n_wrong") > 0), REJECTED)
        .otherwise(role)
        .alias("state")
    )
    parts = [
        (template.setting(role, "opening"), F.lit(False)),
        (template.escaped(F.col("text")), template.setting(role, "loss")),
        (template.setting(role, "closing"), template.setting(role, "closing_loss")),
    ]
    segments = [
        F.struct(
            (F.col("n_earlier") * len(parts) + index).alias("position"),
            role,
            text.alias("text"),
            loss.alias("loss"),
        )
        for index, (text, loss) in enumerate(parts)
    ]
    return validated.select("conv_id", F.inline(F.array(*segments)), state)


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Build one training example per conversation from its `chat_segments`.

    Returns `conv_id`, the full `text`, its `segments` as (`text`, `loss`), whether the turns are
    `in_order`, and whether the conversation is also `complete`. Each example is one row and must
    fit in a task's memory; use `chat_segments` directly for conversations that may not.
    """
    segment = F.struct("position", F.struct("text", "loss").alias("segment"))
    conversations = chat_segments(turns, template).groupBy("conv_id")
    conversations = conversations.agg(
        F.sort_array(F.collect_list(segment)).segment.alias("segments"),
        F.max_by("state", "position").alias("state"),
    )
    return conversations.select(
        "conv_id",
        F.array_join("segments.text", "").alias("text"),
        "segments",
        (F.col("state") != REJECTED).alias("in_order"),
        F.col("state").isin(*template.final_states).alias("complete"),
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse `format_chats` output and compute digests to compare with the original turns.

    `turns_sha256` covers the role and text of each turn, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the unescaped text that contributes to the loss.
    """
    loss_segments = F.filter("segments", lambda segment: segment.loss)
    parsed = formatted.withColumns(
        {
            "turns": template.read_turns(F.col("text")),
            "learned": template.unescaped(F.array_join(loss_segments.text, "")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "in_order",
        "complete",
    )
