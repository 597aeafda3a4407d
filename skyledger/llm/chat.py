"""Format conversations for supervised fine-tuning using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTED = "rejected"
# The state machine is evaluated over chunks of 2**8 consecutive turn numbers.
_TURN_CHUNK_BITS = 8


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format, loss mask settings and turn-order state machine for a conversation.

    A turn is rendered as `opening`, the role, a newline, the text and `closing`. The loss mask
    includes the text of `loss_roles`, plus their closing marker if `learn_closing` is set. Roles
    and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any control string in `controls`.

    `transitions` maps a state and a role to the next state. Any other role leads to the terminal
    `REJECTED` state. A conversation is valid if it leads from `start` to an `accepting` state.
    """

    opening: str
    closing: str
    controls: Sequence[str]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: Sequence[str]
    loss_roles: Sequence[str] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token or "\n" in token for token in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, and no backslash or new line"
            )
        for marker in (self.opening, self.closing):
            if not any(token in marker for token in self.controls):
                raise ValueError(
                    f"{marker!r} holds no control string, so a text could imitate it"
                )

    @property
    def states(self) -> list[str]:
        """All states of the state machine, including `REJECTED`."""
        targets = (
            state for allowed in self.transitions.values() for state in allowed.values()
        )
        return list(dict.fromkeys([self.start, *self.transitions, *targets, REJECTED]))

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by `role`."""
        cases = [
            F.when((state == from_state) & (role == allowed_role), to_state)
            for from_state, allowed in self.transitions.items()
            for allowed_role, to_state in allowed.items()
        ]
        return F.coalesce(*cases, F.lit(REJECTED))

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in `text`. The inverse is `unescape`."""
        pattern = "|".join(
            f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in self.controls
        )
        return F.regexp_replace(
            F.replace(text, F.lit("\\"), F.lit("\\\\")), pattern, r"\\"
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, text and closing as an array of (`text`, `loss`) structs."""
        name = F.replace(
            self.escape(F.coalesce(role, F.lit(""))), F.lit("\n"), F.lit("\\\n")
        )
        is_loss_role = F.coalesce(role.isin(list(self.loss_roles)), F.lit(False))
        parts = [
            (F.concat(F.lit(self.opening), name, F.lit("\n")), F.lit(False)),
            (self.escape(F.coalesce(text, F.lit(""))), is_loss_role),
            (F.lit(self.closing), is_loss_role & F.lit(self.learn_closing)),
        ]
        return F.array(
            *(F.struct(t.alias("text"), loss.alias("loss")) for t, loss in parts)
        )


CHATML = ChatTemplate(
    opening="<|im_start|>",
    closing="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    start="start",
    accepting=("answered",),
)


def validate_turn_order(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Validate each conversation's turn order, given rows of `conv_id`, `turn` and `role`.

    Returns `conv_id`, the final `state`, `rejected_turn` (the first out-of-order turn, if any) and
    `valid`. Null roles and null or duplicate turn numbers count as out of order.

    Each chunk of turns is reduced to its outcome from every possible start state, and the outcomes
    are then composed in order, so no task has to hold an entire long conversation.
    """
    turn = F.col("turn")
    states = F.lit(template.states)
    role = F.when((F.col("rows") == 1) & turn.isNotNull(), F.col("role"))
    steps = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"))))

    def make_outcome(state: Column, rejected_turn: Column | None = None) -> Column:
        return F.struct(
            state.alias("state"), F.lit(rejected_turn).cast("long").alias("turn")
        )

    def apply_turn(acc: Column, step: Column) -> Column:
        state = template.step(acc["state"], step["role"])
        return make_outcome(
            state, F.coalesce(acc["turn"], F.when(state == REJECTED, step["turn"]))
        )

    def apply_chunk(acc: Column, chunk: Column) -> Column:
        next_outcome = F.map_from_arrays(states, chunk["outcomes"])[acc["state"]]
        return F.when(acc["state"] == REJECTED, acc).otherwise(next_outcome)

    outcomes = F.transform(
        states, lambda s: F.aggregate("steps", make_outcome(s), apply_turn)
    )
    chunk_summary = F.struct(
        F.col("stretch").isNull(), "stretch", outcomes.alias("outcomes")
    )
    final_outcome = F.aggregate(
        "stretches", make_outcome(F.lit(template.start)), apply_chunk
    )
    return (
        turns.groupBy("conv_id", turn.cast("long").alias("turn"))
        .agg(F.count("*").alias("rows"), F.max("role").alias("role"))
        .groupBy("conv_id", F.shiftright(turn, _TURN_CHUNK_BITS).alias("stretch"))
        .agg(steps.alias("steps"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(chunk_summary)).alias("stretches"))
        .select(
            "conv_id", F.inline(F.array(final_outcome)).alias("state", "rejected_turn")
        )
        .withColumn("valid", F.col("state").isin(list(template.accepting)))
    )


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Add `segments` to each turn without a shuffle, for conversations too long for one row.

    A null `text` is treated as empty. A null `role` is rendered as empty and excluded from the loss.
    """
    return turns.withColumn("segments", template.segments(F.col("role"), F.col("text")))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Build one training example per conversation from `conv_id`, `turn`, `role` and `text`.

    Returns the columns of `validate_turn_order`, the `segments` of all turns, and their concatenated
    text as `formatted`. Invalid conversations are also formatted. Text is shuffled only once.

    Turns are sorted by turn, role and text, with null turns and roles last. Duplicate rows are kept.
    A null text or role is rendered as empty. Rows with a null `conv_id` form one conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    # Wrapping the join key in a struct makes the join null-safe without a second shuffle.
    join_key = F.struct("conv_id").alias("conversation")
    text = F.coalesce("text", F.lit("")).alias("text")
    sort_key = F.struct(
        F.col("turn").isNull(), "turn", F.col("role").isNull(), "role", text
    )
    segments = F.transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    validation = validate_turn_order(turns, template)
    return (
        turns.groupBy(join_key)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("turns"))
        .join(validation.select(join_key, "*"), "conversation")
        .select(*validation.columns, F.flatten(segments).alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def parse_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.regexp_extract(turn, r"(?s)^(?:\\.|[^\\\n])*+", 0)
        text_length = F.length(turn) - F.length(role) - len(f"\n{template.closing}")
        text = F.substr(turn, F.length(role) + 2, text_length)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, re.escape(template.opening))
    return F.transform(F.filter(parts, lambda _, index: index > 0), parse_turn)


def loss_text(segments: Column) -> Column:
    """Unescape and concatenate the segments included in the loss mask, with no separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(F.transform(loss_segments["text"], unescape), "")


def unescape(text: Column) -> Column:
    """Undo `ChatTemplate.escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
