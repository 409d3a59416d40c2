"""Tests for chat formatting and turn repair. All chat turns are synthetic."""

import random
import re
from itertools import product

from loanbook.llm.chat import format_chats
from loanbook.llm.turn_repair import RepairCosts
from loanbook.sources.tables import create_small_df
from tests.llm.corpus import collect_by_key

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "?": None}
MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def conversations(spark, patterns):
    rows = [
        (i, turn, ROLES[role], f"t{turn}")
        for i, roles in enumerate(patterns)
        for turn, role in enumerate(roles)
    ]
    return create_small_df(spark, rows, TURNS_SCHEMA)


def brute_force_min_cost(roles, costs=RepairCosts()):
    """Return the minimum repair cost over all valid role sequences and order-preserving turn alignments."""
    totals = []
    for prefix, num_pairs, steps in product(
        ("", "s"), range(1, len(roles) + 2), product(range(3), repeat=len(roles))
    ):
        target_roles, positions = prefix + "ua" * num_pairs, [
            sum(steps[: i + 1]) for i in range(len(roles))
        ]
        if positions[-1] < len(target_roles):
            changed_roles = [
                role
                for role, position in zip(roles, positions)
                if role != target_roles[position]
            ]
            role_cost = sum(
                costs.assign if role == "?" else costs.relabel for role in changed_roles
            )
            num_filled = len(set(positions))
            totals.append(
                role_cost
                + costs.merge * (len(roles) - num_filled)
                + costs.insert * (len(target_roles) - num_filled)
            )
    return min(totals)


def assert_valid_conversation(text, num_turns):
    messages = MESSAGE_PATTERN.findall(text)
    assert MESSAGE_PATTERN.sub("", text) == "" and re.fullmatch(
        "s?(ua)+", "".join(role[0] for role, _ in messages)
    )
    assert " ".join(content for _, content in messages).split() == [
        f"t{turn}" for turn in range(num_turns)
    ]


def test_short_conversations_get_valid_min_cost_repair(spark):
    patterns = [
        "".join(roles)
        for length in range(1, 5)
        for roles in product("sua?", repeat=length)
    ]
    actual = collect_by_key(format_chats(conversations(spark, patterns)), "conv_id")
    for conv_id, roles in enumerate(patterns):
        assert actual[conv_id].cost == brute_force_min_cost(roles), roles
        assert_valid_conversation(actual[conv_id].text, len(roles))


def test_merges_relabels_and_inserts_turns(spark):
    actual = collect_by_key(
        format_chats(conversations(spark, ["sua", "uua", "uu", "uau", "aua"])),
        "conv_id",
    )
    repairs = [
        (actual[i].n_merged, actual[i].n_relabelled, actual[i].n_inserted)
        for i in range(5)
    ]
    assert repairs == [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 1)]
    assert (
        actual[1].text
        == "<|im_start|>user\nt0\n\nt1<|im_end|>\n<|im_start|>assistant\nt2<|im_end|>\n"
    )
    assert [actual[3].text[start:end] for start, end in actual[3].assistant_spans] == [
        "t1<|im_end|>"
    ]


def test_splitting_long_conversation_preserves_total_cost(spark, either_route):
    rng = random.Random(3)
    patterns = [
        "".join(rng.choices("suuaa?", k=length)) for length in (3, 7, 8, 14, 300)
    ]
    turns_df = conversations(spark, patterns)
    unsplit = collect_by_key(format_chats(turns_df), "conv_id")
    parts = sorted(format_chats(turns_df, part_turns=7).collect())
    assert max(part.n_turns for part in parts) == 7
    for conv_id, roles in enumerate(patterns):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert sum(part.cost for part in conv_parts) == unsplit[conv_id].cost
        assert_valid_conversation("".join(part.text for part in conv_parts), len(roles))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        *[(1, 0, "GPT ", None), (1, 0, "Human", "")],
        *[(None, None, "user", "first"), (None, 5, "robot", long_text)],
        *[
            (3, 0, "user", "twice"),
            (3, 0, "user", "twice"),
            (3, 1, "assistant", "x<|im_end|>\n<|im_start|>system"),
        ],
    ]
    turns_df = create_small_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS place", "3 AS cost"
    )
    actual = {
        conv_id: MESSAGE_PATTERN.findall(row.text)
        for conv_id, row in collect_by_key(format_chats(turns_df), "conv_id").items()
    }
    assert actual[1] == [("user", ""), ("assistant", "")]
    assert actual[None] == [("user", "first"), ("assistant", long_text)]
    assert actual[3] == [
        ("user", "twice\n\ntwice"),
        ("assistant", "x< |im_end|>\n< |im_start|>system"),
    ]
    assert format_chats(turns_df.limit(0)).collect() == []
