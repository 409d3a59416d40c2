"""Format conversations as ChatML training text, repairing role sequences at minimum cost.

No text is dropped: `turn_repair` merges turns, relabels them or inserts empty messages. Conversations
of any length are split into parts of bounded size. For a long conversation, each part gets a small cost
table covering every pair of entry and exit states. These tables determine the optimal boundary states,
so the parts can be rendered independently at the same total cost as repairing the whole conversation.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanbook.functions.sql import case_when, literal, named, is_in
from loanbook.llm.tasks import sanitize_text
from loanbook.llm.turn_repair import (
    ASSISTANT,
    CLOSING_ROLES,
    START,
    SYSTEM,
    USER,
    RepairCosts,
    find_optimal_boundary_states,
    cheapest_repairs,
    compute_cost_table,
)
from loanbook.operators.joins import join_null_safe
from loanbook.operators.ordered import number_rows
from loanbook.shipping import map_batches

# Role aliases used by common datasets.
ROLE_NAMES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
}
OPEN = "<|im_start|>"
CLOSE = "<|im_end|>"
MERGED_BY = "\n\n"
MAX_TURNS_PER_PART = 1_000

_CHATML_MARKER = re.compile(r"<(?=\|im_(?:start|end)\|>)")
_RENDERED_SCHEMA = (
    "n_turns int, cost bigint, n_merged int, n_relabelled int, n_inserted int, roles array<string>,"
    " text string, assistant_spans array<struct<start: int, end: int>>"
)


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render `turns` (`conv_id`, `turn`, `role`, `text`) as one row per `conv_id` and `part`.

    Conversations longer than `part_turns` turns are split into parts numbered from 0; concatenate them in
    order to get the full text. Each row has the repair `cost` and counts, the `roles` of the messages it
    opens, the `text`, and the `assistant_spans` to train on. Spans are end-exclusive code point offsets
    that include the closing marker. Inserted empty assistant messages have no span.

    Null text is treated as empty, and null or unknown roles are inferred. Turns are sorted by `turn` (nulls
    first), then role (system, user, assistant), then text. Duplicate rows are kept as separate turns. Rows
    with a null `conv_id` form one conversation. ChatML markers inside the text are escaped by inserting a
    space. Other columns are ignored.
    """
    normalized_role = "lower(trim(string(role)))"
    role_expr = case_when(
        (is_in(normalized_role, aliases), literal(role))
        for role, aliases in ROLE_NAMES.items()
    )
    turns = turns.select(
        "conv_id", "turn", F.expr(f"{role_expr} AS role"), sanitize_text("text")
    )
    order_by = [
        "turn",
        F.array_position(F.lit(list(ROLE_NAMES)), F.col("role")),
        "text",
    ]
    numbered = number_rows(turns, ["conv_id"], order_by, "place")
    parts = numbered.groupBy(
        "conv_id", F.expr(f"int((place - 1) DIV {part_turns:d}) AS part")
    ).agg(*named(turns="sort_array(collect_list(struct(place, role, text)))"))
    parts = parts.selectExpr(
        "conv_id", "part", "turns.role AS roles", "turns.text AS texts"
    )

    is_unsplit = f"part = 0 AND size(roles) < {part_turns:d}"
    split_parts = parts.where(f"NOT ({is_unsplit})")
    parts_with_states = join_null_safe(
        split_parts, _compute_boundary_states(split_parts, costs), ["conv_id", "part"]
    )
    parts = parts_with_states.unionByName(
        parts.where(is_unsplit), allowMissingColumns=True
    )
    rendered_schema = StructType.fromDDL(_RENDERED_SCHEMA)
    schema = StructType([*parts.select("conv_id", "part").schema, *rendered_schema])
    return map_batches(
        parts, partial(_render_parts, costs, to_arrow_schema(rendered_schema)), schema
    )


def _compute_boundary_states(parts: DataFrame, costs: RepairCosts) -> DataFrame:
    """Return the `entry` state, `exit` state and `is_last` flag for each part of a long conversation."""

    @F.arrow_udf("array<double>")
    def cost_table_udf(roles: pa.Array) -> pa.Array:
        return pa.array(
            [compute_cost_table(tuple(row), costs) for row in roles.to_pylist()],
            pa.list_(pa.float64()),
        )

    @F.arrow_udf("array<string>")
    def boundary_states_udf(tables: pa.Array) -> pa.Array:
        return pa.array(
            [find_optimal_boundary_states(row, costs) for row in tables.to_pylist()],
            pa.list_(pa.string()),
        )

    # Aggregate only the 16-entry cost table for each part, not its text.
    cost_tables = parts.select(
        "conv_id", "part", cost_table_udf("roles").alias("costs")
    ).groupBy("conv_id")
    cost_tables = cost_tables.agg(
        *named(tables="sort_array(collect_list(struct(part, costs))).costs")
    )
    states = cost_tables.select(
        "conv_id", boundary_states_udf("tables").alias("states")
    )
    boundary_expr = "struct(part, states[part] AS entry, states[part + 1] AS exit, part = size(states) - 2 AS is_last)"
    boundaries = states.selectExpr(
        "conv_id",
        f"inline(transform(sequence(0, size(states) - 2), part -> {boundary_expr}))",
    )
    return boundaries.toDF("conv_id", "part", "entry", "exit", "is_last")


def _render_parts(
    costs: RepairCosts, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (
            batch[name].to_pylist()
            for name in ("roles", "texts", "entry", "exit", "is_last")
        )
        rendered = pa.RecordBatch.from_pylist(
            list(map(partial(_render_part, costs), *columns)), schema
        )
        yield rendered.add_column(0, "conv_id", batch["conv_id"]).add_column(
            1, "part", batch["part"]
        )


def _render_part(
    costs: RepairCosts,
    roles: Sequence[str | None],
    texts: Sequence[str],
    entry: str | None,
    exit: str | None,
    is_last: bool,
) -> dict:
    """Repair and render one part given its boundary states, or a whole conversation if `entry` is None."""
    if entry is None:
        (entry, exit), is_last = (
            find_optimal_boundary_states(
                [compute_cost_table(tuple(roles), costs)], costs
            ),
            True,
        )
    cost, repairs = cheapest_repairs(tuple(roles), entry, costs)[exit]
    closing_roles = CLOSING_ROLES[exit] if is_last else ()

    builder = _ChatTextBuilder(entry)
    for repair, text in zip(repairs, texts, strict=True):
        for role in repair.inserted:
            builder.open(role, is_real=False)
        if repair.merged:
            builder.write(MERGED_BY)
        else:
            builder.open(repair.role)
        builder.write(_CHATML_MARKER.sub("< ", text))
    for role in closing_roles:
        builder.open(role, is_real=False)
    if is_last:
        builder.close()
    return {
        "n_turns": len(repairs),
        "cost": cost + costs.insert * len(closing_roles),
        "n_merged": sum(repair.merged for repair in repairs),
        "n_relabelled": sum(
            repair.role != role for repair, role in zip(repairs, roles, strict=True)
        ),
        "n_inserted": sum(len(repair.inserted) for repair in repairs)
        + len(closing_roles),
        "roles": builder.roles,
        "text": "".join(builder.pieces),
        "assistant_spans": builder.spans,
    }


class _ChatTextBuilder:
    """Incremental ChatML builder. A message stays open until the next one starts, possibly in the next part."""

    def __init__(self, state: str):
        self.pieces, self.roles, self.spans = [], [], []
        self._length = 0
        self._is_open = state != START
        self._is_trained = state == ASSISTANT

    def write(self, text: str) -> None:
        start, self._length = self._length, self._length + len(text)
        self.pieces.append(text)
        if self._is_trained:
            extends_last_span = self.spans and self.spans[-1][1] == start
            self.spans.append(
                (self.spans.pop()[0] if extends_last_span else start, self._length)
            )

    def open(self, role: str, is_real: bool = True) -> None:
        self.close()
        self.write(f"{OPEN}{role}\n")
        self.roles.append(role)
        self._is_open, self._is_trained = True, is_real and role == ASSISTANT

    def close(self) -> None:
        if self._is_open:
            self.write(CLOSE)
            self._is_open = self._is_trained = False
            self.write("\n")
