"""Test prefix-target examples against a pure-Python reference. All conversations are synthetic."""

import random

import pytest

from tallyhouse.llm import chat
from tallyhouse.llm.chat import ChatTemplate, expand_replies
from tests.llm.support import with_clashing_columns
from tests.support.tables import to_multiset, get_physical_plan, collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_examples(spark, rows, template=ChatTemplate(), **options):
    """Build training examples and parse the turns and loss-mask span back out of their text."""
    turns_df = with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    masked_expr = template.unescaped(
        "substring(text, loss_start + 1, loss_end - loss_start)"
    )
    return expand_replies(turns_df, template, **options).selectExpr(
        "*", f"{template.turns('text')} AS turns", f"{masked_expr} AS masked"
    )


def test_each_reply_includes_prior_turns_and_has_own_loss_mask(spark):
    rows = [(1, n, "assistant" if n % 2 else "user", "aBcD"[n]) for n in (3, 0, 1, 2)]
    examples_df = collect_examples(spark, rows)
    first_text = "<|im_start|>user<|im_sep|>a<|im_end|><|im_start|>assistant<|im_sep|>B<|im_end|>"
    second_text = first_text + first_text.replace(">a<", ">c<").replace("B", "D")
    assert get_physical_plan(examples_df).count("Exchange hashpartitioning") == 1
    assert to_multiset(examples_df, "n_turns", "is_last", "text", "masked") == {
        (2, False, first_text, "B"): 1,
        (4, True, second_text, "D"): 1,
    }
    end_marker_df = collect_examples(spark, rows[1:3], train_end_marker=True)
    assert to_multiset(end_marker_df, "masked") == {("B<|im_end|>",): 1}


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[[(", "$)", "^]", (), "\\")]
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_TASK", 7)
    rng = random.Random(1)
    fragments = [
        *template.controls,
        template.escape,
        "<",
        "|",
        "[",
        "$1",
        "\\",
        "\n",
        "😀",
        "im_end|>",
    ]
    conversations = {
        conv_id: [
            dict(
                role=rng.choice(["assistant", "assistant", "user", *fragments]),
                text="".join(rng.choices(fragments, k=rng.randint(0, 9))),
            )
            for _ in range(30)
        ]
        for conv_id in range(20)
    }
    rows = [
        (conv_id, turn_index, turn["role"], turn["text"])
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    examples = collect_records(collect_examples(spark, rows, template))
    assert len(examples) == sum(row[2] == "assistant" for row in rows)
    assert sum(example["is_last"] for example in examples) == len(
        to_multiset(examples, "conv_id")
    )
    for example in examples:
        turns = conversations[example["conv_id"]][: example["n_turns"]]
        assert (example["turns"], example["masked"]) == (turns, turns[-1]["text"])
        control_counts = [example["text"].count(token) for token in template.controls]
        assert control_counts == [len(turns)] * 3 + [0] * len(template.reserved)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 0, None, None),
        (1, 0, "assistant", "b"),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "a"),
        (1, 1, "user", "unanswered"),
        (2, 0, "user", "alone"),
    ]
    expected = {(None, 2, long_text): 1, (1, 1, "a"): 1, (1, 2, "a"): 1, (1, 3, "b"): 1}
    columns = ("conv_id", "n_turns", "masked")
    assert to_multiset(collect_examples(spark, rows), *columns) == expected
    with_unanswered_df = collect_examples(spark, rows, keep_unanswered=True)
    assert to_multiset(with_unanswered_df, *columns) == expected | {
        (1, 4, ""): 1,
        (2, 1, ""): 1,
    }
    assert collect_records(collect_examples(spark, [])) == []


@pytest.mark.parametrize(
    "fields", [dict(escape="<"), dict(end="aba"), dict(reserved=("im_",))]
)
def test_rejects_ambiguous_template(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
