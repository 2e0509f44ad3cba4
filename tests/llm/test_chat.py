"""Test role repair against an exhaustive search over edit sequences. All chat turns are synthetic."""

import functools
import random

from hypothesis import given
from hypothesis import strategies as st

from holdover.frames import create_local_df
from holdover.llm import queries
from holdover.llm.chat import ChatTemplate, format_chats
from holdover.llm.roles import (
    ALLOWED_TRANSITIONS,
    START_STATE,
    RoleGrammar,
    RoleRepairer,
)
from tests.support.frames import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant", "tool", None]
COMPACT_TEMPLATE = ChatTemplate(
    opening="[{role}:", closing="]", joiner="+", markers=("]]",)
)


@functools.cache
def least_cost(roles, state=START_STATE, n_inserted=0):
    grammar = RoleGrammar()
    costs = [0] if not roles and state == "assistant" else []
    if n_inserted < 4:
        costs += [
            grammar.insert_cost + least_cost(roles, role, n_inserted + 1)
            for role in ALLOWED_TRANSITIONS[state]
        ]
    for role in [*ALLOWED_TRANSITIONS[state], state] if roles else []:
        label_cost = (
            0
            if role == roles[0]
            else grammar.relabel_cost if roles[0] else grammar.name_cost
        )
        costs += (
            [
                label_cost
                + grammar.merge_cost * (role == state)
                + least_cost(roles[1:], role)
            ]
            if role
            else []
        )
    return min(costs, default=float("inf"))


def is_valid_role_sequence(roles):
    return roles[-1] == "assistant" and all(
        b in ALLOWED_TRANSITIONS[a]
        for a, b in zip([START_STATE, *roles], roles, strict=False)
    )


@given(st.lists(st.sampled_from(ROLES), min_size=1, max_size=9))
def test_repair_minimizes_edit_cost(roles):
    repairer = RoleRepairer(RoleGrammar())
    costs = [
        repair.cost + repairer.ending_costs[state]
        for state, repair in repairer.repairs(START_STATE, roles).items()
    ]
    assert min(costs) == least_cost(tuple(roles))


def test_format_chats_handles_all_edit_types_and_edge_cases(spark):
    long_text = "é" * 1_000_000
    # These turns are synthetic test data.
    chats = {
        1: [(1, " User", "a"), (0, "system", "s"), (2, "assistant", "b😀")],
        2: [(0, "user", "a"), (0, "user", "a"), (1, "assistant", None)],
        3: [(0, "assistant", "b]]")],
        4: [(0, "user", "a"), (1, "system", "b")],
        5: [(None, "bot", long_text), (7, None, "")],
        None: [(0, "assistant", "b"), (0, "user", "a"), (1, "user", "c")],
    }
    turns = create_local_df(
        spark,
        [(conv_id, *turn) for conv_id, chat in chats.items() for turn in chat],
        TURNS_SCHEMA,
    )
    result = format_chats(
        turns.selectExpr("*", "1 AS chat", "2 AS part", "3 AS roles"),
        template=COMPACT_TEMPLATE,
    )
    assert_rows_equal(
        result.select(
            "conv_id",
            "n_merged",
            "n_relabelled",
            "n_inserted",
            "cost",
            "text",
            "reply_spans",
        ),
        [
            (1, 0, 0, 0, 0, "[system:s][user:a][assistant:b😀]", [(29, 31)]),
            (2, 1, 0, 0, 2, "[user:a+a][assistant:]", []),
            (3, 0, 0, 1, 3, "[user:][assistant:b]\N{ZERO WIDTH SPACE}]]", [(18, 22)]),
            (4, 0, 1, 0, 5, "[user:a][assistant:b]", [(19, 20)]),
            (5, 0, 2, 0, 2, f"[user:][assistant:{long_text}]", [(18, 1_000_018)]),
            (None, 0, 0, 1, 3, "[user:a][assistant:b][user:c][assistant:]", [(19, 20)]),
        ],
    )


def test_chunking_long_conversations_preserves_result(spark, no_broadcast):
    rng = random.Random(13)
    rows = [
        (rng.choice([None, 1, 1, 2, n // 9]), n // 2, rng.choice(ROLES), f"t{n}")
        for n in range(600)
    ]
    turns = create_local_df(spark, rows + [(-1, 0, "user", "again")] * 40, TURNS_SCHEMA)
    unchunked, chunked = (
        format_chats(turns, turns_per_part=size)
        .toArrow()
        .sort_by("part")
        .to_pandas()
        .fillna({"conv_id": -9})
        for size in (1000, 7)
    )
    assert chunked.n_turns.max() <= 7
    assert all(is_valid_role_sequence(list(roles)) for roles in unchunked.roles)
    columns = ["n_turns", "n_merged", "n_relabelled", "n_inserted", "cost", "text"]
    assert (
        chunked.groupby("conv_id")[columns]
        .sum()
        .equals(unchunked.groupby("conv_id")[columns].sum())
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(format_chats(create_local_df(spark, [], TURNS_SCHEMA)), [])


def test_sample_chats_have_valid_roles_and_preserve_all_text(spark, sample_dir):
    chats = {
        chat.conv_id: chat
        for chat in queries.formatted_chats(spark, sample_dir).collect()
    }
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet").collect()
    assert all(is_valid_role_sequence(chat.roles) for chat in chats.values())
    assert all(turn.text in chats[turn.conv_id].text for turn in turns)
