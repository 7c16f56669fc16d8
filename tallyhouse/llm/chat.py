"""Chat formatting by prefix-target expansion: one training example per assistant reply."""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from tallyhouse.functions.text import quoted
from tallyhouse.plans.relations import aggregate, broadcast_if_small, skew_join
from tallyhouse.plans.workspace import counted

# Output size is quadratic in conversation length, so cap the number of turns each task expands.
TURNS_PER_TASK = 128


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats a turn as ``begin``, role, ``separator``, text, ``end``.

    The three markers and the ``reserved`` strings are *control strings*. Within a role or text,
    ``escape`` is inserted after the first character of each control string, and literal escape
    characters are doubled. This prevents turn injection and guarantees a lossless round trip.

    Methods accept and return SQL expressions.
    """

    begin: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        controls = self.controls
        if len(self.escape) != 1 or any(
            self.escape in control or len(control) < 2 for control in controls
        ):
            raise ValueError(
                "escape must be one character, and control strings two or more others"
            )
        if len(set(controls)) < len(controls) or any(
            _overlaps(left, right) for left, right in product(controls, controls)
        ):
            raise ValueError(
                "control strings must not overlap, or text beside one could form one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped."""
        return (self.begin, self.separator, self.end, *self.reserved)

    def escaped(self, text: str) -> str:
        """Return SQL that escapes the control strings in ``text``."""
        first_chars = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        escape = re.escape(self.escape)
        return f"regexp_replace({text}, {quoted(f'{escape}|{first_chars}')}, {quoted(f'$0{escape}')})"

    def unescaped(self, text: str) -> str:
        """Return SQL that reverses :meth:`escaped`."""
        return f"regexp_replace({text}, {quoted(f'(?s){re.escape(self.escape)}(.)')}, '$1')"

    def turns(self, formatted: str) -> str:
        """Return SQL that parses a formatted example into ``(role, text)`` turns."""
        begin, separator, end = map(re.escape, (self.begin, self.separator, self.end))
        pattern = quoted(f"(?s){begin}(.*?){separator}(.*?){end}")
        roles, texts = (
            f"regexp_extract_all({formatted}, {pattern}, {group})" for group in (1, 2)
        )
        fields = f"{self.unescaped('role')} AS role, {self.unescaped('body')} AS text"
        return f"zip_with({roles}, {texts}, (role, body) -> struct({fields}))"


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    trained_role: str = "assistant",
    train_end_marker: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into one example per ``trained_role`` turn.

    Each example has ``conv_id``, ``n_turns``, ``is_last`` and a ``text`` containing the reply and
    all earlier turns. The loss mask is the code point range ``[loss_start, loss_end)``, covering
    only the reply, plus its end marker if ``train_end_marker`` is set. With ``keep_unanswered``, a
    conversation that ends on another role gets a final example with an empty mask.

    Turns are shuffled once, and examples are sliced from the rendered conversation as they are
    written. Long conversations are sharded across tasks, with the shard index in ``share``. Each
    conversation must still fit in memory, because its last example contains all of it.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Null ids form a single conversation.
    Empty input produces no examples.
    """
    template = template or ChatTemplate()
    begin, separator, end = map(
        quoted, (template.begin, template.separator, template.end)
    )
    filled_df = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    escaped_df = _replicate_across_shards(filled_df).selectExpr(
        "*", f"{template.escaped('text')} AS body"
    )
    rendered_df = escaped_df.selectExpr(
        "*",
        f"concat({begin}, {template.escaped('role')}, {separator}, body, {end}) AS piece",
    )
    window_spec = "PARTITION BY conv_id, share ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING"
    offsets_df = rendered_df.selectExpr(
        "conv_id",
        "share",
        "piece",
        f"role = {quoted(trained_role)} AS trained",
        "length(body) AS body_chars",
        f"count(*) OVER ({window_spec}) AS n_turns",
        f"int(sum(length(piece)) OVER ({window_spec})) AS chars",
    )
    conversations_df = aggregate(
        offsets_df,
        ["conv_id", "share"],
        "array_join(sort_array(collect_list(struct(n_turns, piece))).piece, '') AS whole",
        "sort_array(collect_list(struct(n_turns, trained, body_chars, chars))) AS stops",
    )
    ends_example = "stop.trained" + (
        " OR stop.n_turns = size(stops)" if keep_unanswered else ""
    )
    in_shard = f"(stop.n_turns - 1) div {TURNS_PER_TASK} = share"
    examples_df = conversations_df.selectExpr(
        "*", f"array_max(filter(stops, stop -> {ends_example}).n_turns) AS last_turn"
    ).selectExpr(
        "*", f"explode(filter(stops, stop -> ({ends_example}) AND {in_shard})) AS stop"
    )
    body_end = f"stop.chars - {len(template.end)}"
    return examples_df.selectExpr(
        "conv_id",
        "share",
        "stop.n_turns",
        "stop.n_turns = last_turn AS is_last",
        "left(whole, stop.chars) AS text",
        f"IF(stop.trained, {body_end} - stop.body_chars, stop.chars) AS loss_start",
        f"IF(stop.trained AND {not train_end_marker}, {body_end}, stop.chars) AS loss_end",
    )


def _replicate_across_shards(turns: DataFrame) -> DataFrame:
    """Copy each turn to every shard of its conversation and repartition by conversation and shard."""
    keyed_df = turns.selectExpr("*", "struct(conv_id) AS key")
    last_shards_df = aggregate(
        keyed_df, ["key"], f"(count(*) - 1) div {TURNS_PER_TASK} AS last_share"
    )
    multi_shard_df = broadcast_if_small(
        *counted(last_shards_df.filter("last_share > 0"))
    )
    shard_expr = "explode(sequence(0L, coalesce(last_share, 0L))) AS share"
    replicated_df = skew_join(keyed_df, multi_shard_df, "key").selectExpr(
        *turns.columns, shard_expr
    )
    return replicated_df.repartition("conv_id", "share")


def _overlaps(left: str, right: str) -> bool:
    is_substring = left != right and right in left
    return is_substring or any(
        right.startswith(left[offset:]) for offset in range(1, len(left))
    )
