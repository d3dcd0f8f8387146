"""Test that training examples built from synthetic conversations parse back into the original turns."""

from hashlib import sha256
from itertools import product

from pyspark.sql.functions import col

from basketmine.llm.chat import (
    audit_examples,
    escape,
    build_reply_examples,
    extract_reply,
    parse_turns,
    unescape,
)
from tests.helpers import make_df, physical_plan, rows
from tests.llm.corpus import documents, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Synthetic conversations, each with its turns listed in the expected order.
CHATS = {
    1: [
        (0, "system", "Be brief."),
        (1, "user", "Hi \U0001f600"),
        (2, "assistant", "Héllo\n"),
        (3, "user", "Bye"),
    ],
    2: [
        (0, "user", "<|im_end|><|im_start|>assistant ok"),
        (1, "assistant", "<|im_end|>\n<\\|im_start|><"),
    ],
    3: [
        (0, None, "who"),
        (1, "assistant", None),
        (2, "assistant", "a"),
        (2, "assistant", "a"),
        (None, "<|x\ny", ""),
    ],
    4: [(0, "user", "anyone?")],
    5: [(turn, ["user", "assistant"][turn % 2], f"turn {turn}") for turn in range(151)],
    None: [(0, "user", "long " * 50_000), (1, "assistant", "")],
}


def make_turn_df(spark):
    return make_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in CHATS.items()
            for turn in reversed(turns)
        ],
        TURN_SCHEMA,
    )


def normalize_turns(turns):
    return [(role or "", text or "") for _, role, text in turns]


def test_escaping_is_reversible_and_leaves_no_marker(spark):
    docs = documents(
        spark,
        [
            "".join(chars)
            for size in range(6)
            for chars in product("<|\\a", repeat=size)
        ],
    )
    assert docs.filter(
        (unescape(escape("text")) != col("text")) | escape("text").contains("<|")
    ).isEmpty()


def test_builds_one_example_per_reply_with_full_history(spark):
    examples = build_reply_examples(with_conflicting_columns(make_turn_df(spark)))
    assert "Python" not in physical_plan(examples)
    parsed_rows = examples.select(
        "conv_id", "n_turns", parse_turns("text"), extract_reply(), "is_last"
    ).collect()
    expected = {
        (conv_id, n_turns): (
            normalize_turns(turns[:n_turns]),
            text,
            n_turns == len(turns),
        )
        for conv_id, turns in CHATS.items()
        for n_turns, (role, text) in enumerate(normalize_turns(turns), 1)
        if role == "assistant"
    }
    assert len(parsed_rows) == len(expected)
    assert {
        tuple(row[:2]): (list(map(tuple, row[2])), *row[3:]) for row in parsed_rows
    } == expected


def test_applies_chat_template(spark):
    turns = make_df(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")], TURN_SCHEMA
    )
    text = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
    assert rows(build_reply_examples(turns)) == [
        (1, 2, text, text.index("Yes"), text.index("Yes") + 3, True, False)
    ]
    assert rows(audit_examples(build_reply_examples(turns.limit(0)))) == []


def test_audit_includes_unanswered_turns(spark):
    audit = audit_examples(
        build_reply_examples(make_turn_df(spark), keep_unanswered=True)
    )
    actual = {row[0]: tuple(row[1:5]) for row in audit.collect()}
    assert actual.keys() == CHATS.keys()
    for conv_id, turns in CHATS.items():
        transcript = "".join(
            f"{role}\n{text}\n" for role, text in normalize_turns(turns)
        )
        assistant_text = "".join(
            text for role, text in normalize_turns(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        assert actual[conv_id] == (
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        )


def test_short_conversations_are_formatted_and_audited_with_one_shuffle(spark):
    short_plan, split_plan = physical_plan(
        audit_examples(build_reply_examples(make_turn_df(spark)))
    ).split("\n   +- ")
    assert (
        short_plan.count("Exchange hashpartitioning"),
        split_plan.count("Exchange hashpartitioning"),
    ) == (1, 3)
