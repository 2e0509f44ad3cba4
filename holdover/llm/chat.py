"""Format rows of chat turns as training text with a valid role sequence.

A conversation of typical length is repaired in a single pass. A longer one is split into parts. Each part
yields a small table of minimum costs between every pair of states, these tables determine the boundary
states, and the parts are then repaired independently. The result is the same as that of a single pass.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from holdover.frames import as_schema
from holdover.llm.corpus import stored, text_or_empty
from holdover.llm.roles import START_STATE, RoleGrammar, TurnEdit, RoleRepairer
from holdover.operators.joins import duplicate_row_salt_expr, lookup

RESULT_SCHEMA = """conv_id long, part long, n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long,
    roles array<string>, text string, reply_spans array<struct<start: long, end: long>>"""

TURN_ORDER = ["unnumbered", "turn", "role_rank", "text_hash"]
PARTS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns. ``joiner`` separates merged turns, and ``reply_role`` is the role to train on.

    Any ``markers`` in a turn's text are escaped by inserting a zero-width space, so that the text cannot
    open or close a turn.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    reply_role: str = "assistant"

    def escape(self, text: str) -> str:
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    grammar: RoleGrammar = RoleGrammar(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 2048,
) -> DataFrame:
    """Repair and render rows of ``conv_id``, ``turn``, ``role`` and ``text``. No text is dropped.

    A conversation of up to ``turns_per_part`` turns produces one row, with ``part`` 0. A longer one produces
    several, whose texts should be concatenated in ``part`` order. Each row has counts of input turns and of
    each edit type, the edit ``cost``, the repaired ``roles``, the rendered ``text``, and its ``reply_spans``
    (code points, end exclusive) for loss masking. Inserted turns are empty and have no span.

    Roles are trimmed and lowercased; null or unknown roles get the lowest-cost role. Null text is treated as
    empty. Null turn numbers sort last, and ties are broken by the grammar's role order, then by a hash of
    the text. Duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and an empty input produces an empty result.
    """
    repairer = RoleRepairer(grammar)
    role = F.lower(F.trim(F.col("role").cast("string")))
    turns = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("long"),
        F.array_position(F.lit(repairer.states), role).alias("role_rank"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        role.alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    turn_counts = turns.groupBy("chat").count()
    long_chats = stored(
        turn_counts.where(F.col("count") > turns_per_part).select("chat"), "long-chats"
    )
    has_long_chats = not long_chats.isEmpty()
    join_long_chats = partial(
        lookup,
        turns,
        long_chats,
        ["chat"],
        spread_by=duplicate_row_salt_expr("turn, text_hash"),
    )
    parts = _collect_turns(
        join_long_chats("left_anti") if has_long_chats else turns
    ).select(
        "*",
        F.lit(0).alias("part"),
        F.lit(START_STATE).alias("entry"),
        F.lit(None).cast("string").alias("exit"),
    )
    if has_long_chats:
        parts = parts.unionByName(
            _split_long_chats(join_long_chats("inner"), repairer, turns_per_part)
        )
    return parts.mapInArrow(
        partial(
            _render_parts, repairer, template, to_arrow_schema(as_schema(RESULT_SCHEMA))
        ),
        RESULT_SCHEMA,
    )


def _collect_turns(turns: DataFrame, *keys: str) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*TURN_ORDER, "role", "text"))
    ).alias("turns")
    grouped = turns.groupBy("chat", *keys).agg(sorted_turns)
    return grouped.selectExpr(
        "chat.conv_id", *keys, "turns.role AS roles", "turns.text AS texts"
    )


def _split_long_chats(
    turns: DataFrame, repairer: RoleRepairer, turns_per_part: int
) -> DataFrame:
    """Split chats into numbered parts with entry and exit states. The last part's exit state is null."""
    sort_keys = ["chat", *TURN_ORDER, "serial"]
    # The first id lets range partitioning split duplicate rows; the second numbers rows within each sorted partition.
    turns = stored(turns, "long-turns").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    turns = turns.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    turns = turns.withColumn(
        "run", F.expr(f"monotonically_increasing_id() div {turns_per_part:d}")
    )
    parts = stored(_collect_turns(turns, "run"), "chat-parts")

    @F.udf("array<struct<entry: string, exit: string, cost: long>>", useArrow=True)
    def compute_transition_costs(roles: list[str | None]) -> list[tuple[str, str, int]]:
        by_entry = {entry: repairer.repairs(entry, roles) for entry in repairer.states}
        return [
            (entry, state, repair.cost)
            for entry, repairs in by_entry.items()
            for state, repair in repairs.items()
        ]

    states = parts.select(
        "conv_id", "run", compute_transition_costs("roles").alias("crossings")
    ).groupBy("conv_id")
    states = states.applyInArrow(
        lambda table: _choose_boundary_states(repairer, table),
        "id long, number long, part long, entry string, exit string",
    )
    return parts.join(states, F.expr("conv_id <=> id AND run = number")).drop(
        "run", "id", "number"
    )


def _choose_boundary_states(repairer: RoleRepairer, table: pa.Table) -> pa.Table:
    table, part_costs = table.sort_by("run"), []
    for transitions in table["crossings"]:
        part_costs.append(costs := defaultdict(dict))
        for transition in transitions.as_py():
            costs[transition["entry"]][transition["exit"]] = transition["cost"]
    states = repairer.junctions(part_costs)
    exits = pa.array([*states[1:-1], None], pa.string())
    return pa.table(
        {
            "id": table["conv_id"],
            "number": table["run"],
            "part": range(len(part_costs)),
            "entry": states[:-1],
            "exit": exits,
        }
    )


def _render_parts(
    repairer: RoleRepairer,
    template: ChatTemplate,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), PARTS_PER_BATCH):
            parts = batch.slice(offset, PARTS_PER_BATCH).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [_render_part(repairer, template, part) for part in parts], schema
            )


def _render_part(repairer: RoleRepairer, template: ChatTemplate, part: dict) -> dict:
    repairs = repairer.repairs(part["entry"], part["roles"])
    is_last = part["exit"] is None
    if is_last:
        exit_state = min(
            repairs,
            key=lambda state: repairs[state].cost + repairer.ending_costs[state],
        )
        ending_roles, ending_cost = (
            repairer.endings[exit_state],
            repairer.ending_costs[exit_state],
        )
    else:
        exit_state, ending_roles, ending_cost = part["exit"], (), 0
    cost, edits = repairs[exit_state]

    output_turns = []
    for edit, text in zip(edits, part["texts"], strict=True):
        output_turns += [
            *((TurnEdit(0, role), "") for role in edit.inserted),
            (edit, template.escape(text)),
        ]
    output_turns += [(TurnEdit(0, role), "") for role in ending_roles]
    fragments, spans, length = [], [], 0
    for edit, text in output_turns:
        closing = template.closing if fragments or part["entry"] != START_STATE else ""
        prefix = (
            template.joiner
            if edit.merged
            else closing + template.opening.format(role=edit.role)
        )
        fragments += [prefix, text]
        length += len(prefix) + len(text)
        if edit.role == template.reply_role and text:
            spans.append((length - len(text), length))
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "n_turns": len(edits),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(
            edit.role != role for edit, role in zip(edits, part["roles"], strict=True)
        ),
        "n_inserted": len(output_turns) - len(edits),
        "cost": cost + ending_cost,
        "roles": [edit.role for edit, _ in output_turns if not edit.merged],
        "text": "".join(fragments) + (template.closing if is_last else ""),
        "reply_spans": spans,
    }
