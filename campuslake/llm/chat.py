"""Normalize chat and instruction data from multiple layouts into one training format with a loss mask.

Each layout is identified by a schema fingerprint (the hash of its nested field paths) and defines a SQL mapping from
its fields to canonical turns. Turns are then rendered with the ``<|im_start|>`` and ``<|im_end|>`` delimiters.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from campuslake.functions.quoting import literal
from campuslake.llm.execution import Batches, split_batches_by_size, map_batches, staged
from campuslake.llm.expressions import struct
from campuslake.operators.frames import derive, project, summarise, union_all
from campuslake.operators.joins import lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Thresholds for splitting a conversation across tasks and its formatted text across rows.
TURNS_PER_SECTION = 10_000
CHARS_PER_PART = 1 << 22
SLICE_BYTES = 1 << 22

# Length of the text prefix in the range partitioning key. Sorting within a section uses the full text.
BOUNDARY_CHARS = 64


@dataclass(frozen=True)
class ChatLayout:
    """A source layout: the field paths that identify it and the SQL expression that builds its array of turns."""

    name: str
    required: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> list[str]:
        """Return one fingerprint for each subset of the optional fields, which must be top-level strings."""
        subsets = (
            subset
            for size in range(len(self.optional) + 1)
            for subset in combinations(self.optional, size)
        )
        return [fingerprint_schema(self.required + subset) for subset in subsets]


def _turn_expr(position: str, role: str, text: str) -> str:
    return struct(
        position=f"bigint({position})", role=f"string({role})", text=f"string({text})"
    )


def _qa_turns_expr(question: str, answer: str) -> str:
    system_turn = _turn_expr("0", "'system'", "system")
    user_role = literal("user")
    assistant_role = literal("assistant")
    turns = f"if(system != '', {system_turn}, NULL), {_turn_expr('1', user_role, question)}, {_turn_expr('2', assistant_role, answer)}"
    return f"array_compact(array({turns}))"


def _message_turns_expr(messages: str, role: str, text: str) -> str:
    return f"transform({messages}, (m, i) -> {_turn_expr('i', role, text)})"


_ROLE_EXPR = (
    "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END"
)
_INSTRUCTION_EXPR = r"concat_ws('\n\n', instruction, nullif(input, ''))"

CHAT_LAYOUTS = (
    ChatLayout(
        "turn_rows",
        ("turn", "role", "text"),
        f"array({_turn_expr('turn', 'role', 'text')})",
    ),
    ChatLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        _message_turns_expr("messages", "m.role", "m.content"),
    ),
    ChatLayout(
        "content_parts",
        ("messages[].role", "messages[].content[].text"),
        _message_turns_expr("messages", "m.role", "concat_ws('', m.content.text)"),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        _message_turns_expr("conversations", _ROLE_EXPR, "m.value"),
    ),
    ChatLayout(
        "instruction",
        ("instruction", "output"),
        _qa_turns_expr(_INSTRUCTION_EXPR, "output"),
        ("input", "system"),
    ),
    ChatLayout(
        "prompt_completion",
        ("prompt", "completion"),
        _qa_turns_expr("prompt", "completion"),
        ("system",),
    ),
    ChatLayout(
        "prompt_response",
        ("prompt", "response"),
        _qa_turns_expr("prompt", "response"),
        ("system",),
    ),
    ChatLayout(
        "question_answer",
        ("question", "answer"),
        _qa_turns_expr("question", "answer"),
        ("system",),
    ),
)


def iter_field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a schema, such as ``messages[].role``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_field_paths(
                field.dataType, f"{path}.{field.name.lower()}".removeprefix(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_field_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def fingerprint_schema(paths: Iterable[str]) -> str:
    """Return the SHA-256 hash of the sorted field paths."""
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = CHAT_LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn: ``conv_id``, ``layout``, ``position``, ``role`` and ``text``.

    Null roles and texts become empty strings, and a null or empty message list produces no turns. Fields outside
    the matching layouts are ignored. Raises ``ValueError`` if the schema matches no layout.

    If the schema matches several layouts, as in a union of sources, each record is fingerprinted by its non-null
    fields. An unknown fingerprint falls back to the layout with the most non-null required fields, with ties
    going to the first one listed.
    """
    schema_paths = set(iter_field_paths(records_df.schema))
    if not (
        matching_layouts := [
            layout for layout in layouts if schema_paths.issuperset(layout.required)
        ]
    ):
        raise ValueError(
            f"No chat layout has the fields {', '.join(sorted(schema_paths))}"
        )
    paths = sorted(
        {
            path
            for layout in matching_layouts
            for path in layout.required + layout.optional
        }
    )
    root_cols = {path: re.split(r"[.\[]", path)[0] for path in paths}
    fields_df = project(
        records_df,
        "conv_id",
        **{
            root_cols[p]: root_cols[p] if p in schema_paths else "string(NULL)"
            for p in paths
        },
    )

    def non_null_paths_expr(field_paths: Iterable[str]) -> str:
        return "array_compact(array({}))".format(
            ", ".join(f"nvl2({root_cols[p]}, {literal(p)}, NULL)" for p in field_paths)
        )

    fingerprint_entries = ", ".join(
        f"'{fingerprint}', {literal(layout.name)}"
        for layout in matching_layouts
        for fingerprint in layout.fingerprints()
    )
    layout_scores = ", ".join(
        struct(
            fields=f"size({non_null_paths_expr(layout.required)})",
            order=str(-index),
            name=literal(layout.name),
        )
        for index, layout in enumerate(matching_layouts)
    )
    fingerprint_expr = f"sha2(concat_ws(',', {non_null_paths_expr(paths)}), 256)"
    layout_expr = f"coalesce(try_element_at(map({fingerprint_entries}), {fingerprint_expr}), array_max(array({layout_scores})).name)"
    when_clauses = " ".join(
        f"WHEN {literal(layout.name)} THEN {layout.turns}"
        for layout in matching_layouts
    )
    turns_df = derive(fields_df, layout=layout_expr).selectExpr(
        "conv_id", "layout", f"inline(CASE layout {when_clauses} END)"
    )
    return turns_df.fillna("", ["role", "text"])


def format_conversations(
    records_df: DataFrame,
    layouts: Sequence[ChatLayout] = CHAT_LAYOUTS,
    section_turns: int = TURNS_PER_SECTION,
    part_chars: int = CHARS_PER_PART,
) -> DataFrame:
    """Render each conversation as training ``text``, with ``loss_spans`` (code point offsets) over assistant text.

    A conversation normally produces one row, flagged ``whole``. Oversized conversations are split at turn
    boundaries into rows ordered by ``section`` and ``part``. Split points may vary between runs, but no data is lost.

    Turns are sorted by position (nulls last), then by role and text. Duplicate rows are kept as duplicate turns,
    all null IDs form one conversation, and empty input gives an empty result. Roles and texts are escaped with
    ``escape_delimiters`` to prevent delimiter injection.
    """
    sort_cols = ("conv_id", asc_nulls_last("position"), "role", "text")
    partitioned_dfs = _partition_by_section(
        normalize_turns(records_df, layouts), section_turns
    )
    sorted_df = union_all(df.sortWithinPartitions(*sort_cols) for df in partitioned_dfs)
    columns_ddl = "section long, part long, whole boolean, text string, loss_spans array<struct<start: long, end: long>>"
    turns_df = sorted_df.select("conv_id", "section", "unsplit", "role", "text")
    return _map_rows(
        turns_df, partial(_render_turns, part_chars=part_chars), columns_ddl
    )


def compute_round_trip_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for verifying that formatting is lossless.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``. Only split
    conversations are shuffled, and their rows are hashed incrementally.
    """
    columns_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    split_df = (
        formatted_df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
    )
    return _map_rows(
        formatted_df.where("whole"), _digest_conversations, columns_ddl
    ).unionByName(_map_rows(split_df, _digest_conversations, columns_ddl))


def escape_delimiters(text: str) -> str:
    r"""Escape delimiters by adding a backslash: ``<|`` becomes ``<\|``, and ``<\|`` becomes ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape_delimiters(text: str) -> str:
    """Reverse ``escape_delimiters``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn in a formatted conversation."""
    for turn in formatted_text.split(TURN_START)[1:]:
        role, _, text = turn.removesuffix(TURN_END).partition("\n")
        yield unescape_delimiters(
            role.replace("<|newline|>", "\n")
        ), unescape_delimiters(text)


def _partition_by_section(
    turns_df: DataFrame, section_turns: int
) -> Iterator[DataFrame]:
    """Yield the turns of long and short conversations separately, with each ``section`` in a single partition.

    Long conversations are range-partitioned evenly, which tolerates gaps, ties and nulls in their positions.
    """
    # Join on the ID's hash, which is never null. A collision only causes a short conversation to be treated as long.
    turns_df = derive(turns_df, conversation="xxhash64(conv_id)")
    long_convs_df = staged(
        summarise(turns_df, "conversation", n="count(*)").where(f"n > {section_turns}")
    )
    if (
        n_sections := summarise(
            long_convs_df, sections=f"ceil(sum(n) / {section_turns})"
        )
        .first()
        .sections
    ):
        n_partitions = min(
            n_sections,
            int(turns_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        range_cols = (
            "conv_id",
            asc_nulls_last("position"),
            "role",
            substring("text", 1, BOUNDARY_CHARS),
        )
        long_turns_df = lookup(
            turns_df, long_convs_df, "conversation", "left_semi"
        ).repartitionByRange(n_partitions, *range_cols)
        yield derive(
            long_turns_df, section="bigint(spark_partition_id())", unsplit="false"
        )
        turns_df = lookup(turns_df, long_convs_df, "conversation", "left_anti")
    yield derive(turns_df.repartition("conv_id"), section="0L", unsplit="true")


def _render_turns(turns: Iterator[dict], part_chars: int) -> Iterator[tuple]:
    for (conv_id, section, is_unsplit), group in groupby(
        turns, itemgetter("conv_id", "section", "unsplit")
    ):
        part, buffer, loss_spans, length = 0, [], [], 0
        for turn in group:
            if length >= part_chars:
                yield conv_id, section, part, False, "".join(buffer), loss_spans
                part = part + 1
                buffer = []
                loss_spans = []
                length = 0
            header = (
                TURN_START
                + escape_delimiters(turn["role"]).replace("\n", "<|newline|>")
                + "\n"
            )
            body = escape_delimiters(turn["text"])
            if turn["role"] == "assistant":
                loss_spans.append(
                    (length + len(header), length + len(header) + len(body))
                )
            buffer += header, body, TURN_END
            length += len(header) + len(body) + len(TURN_END)
        yield conv_id, section, part, is_unsplit and part == 0, "".join(
            buffer
        ), loss_spans


def _digest_conversations(parts: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, group in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in group:
            formatted_chars += len(part["text"])
            for role, text in parse_turns(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape_delimiters(
                    part["text"][span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], columns_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in size-bounded batches.

    ``func`` must yield tuples of ``conv_id`` followed by the columns in ``columns_ddl``.
    """
    schema = f"conv_id {dict(df.dtypes)['conv_id']}, {columns_ddl}"
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Batches) -> Batches:
        rows, size = [], 0
        for row in func(
            row
            for batch in split_batches_by_size(batches, "text", SLICE_BYTES)
            for row in batch.to_pylist()
        ):
            rows.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
            if size >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return map_batches(df, map_partition, schema)
