"""Format conversations for fine-tuning with turn delimiters, escaped text and a loss mask."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldomart.llm.batches import map_rows
from saldomart.llm.chat_template import compile_template
from saldomart.llm.columns import sanitize_text

_PIECE_KEY_FIELDS = {"conv_id": pa.int64(), "part": pa.int64(), "piece": pa.int64()}
_SPAN = pa.struct({"start": pa.int32(), "end": pa.int32()})
_TURN = pa.struct({"role": pa.string(), "text": pa.string()})
_FORMATTED_SCHEMA = pa.schema(
    _PIECE_KEY_FIELDS | {"formatted": pa.string(), "loss_spans": pa.list_(_SPAN)}
)
_PARSED_SCHEMA = pa.schema(
    _PIECE_KEY_FIELDS
    | {
        "turns": pa.list_(_TURN),
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_LAST_PART = 2**63 - 1
# Row kinds within a part, in sort order.
_OPENS, _CLOSES, _NUMBERED, _UNNUMBERED = range(4)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its reserved control strings, and a regex for parsing rendered turns.

    ``turn_pattern`` matches one turn. It captures ``role`` and ``text``, or just the text in a
    group named after the role.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError("A control string needs two characters and no backslash.")

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        escaped = text.replace("\\", "\\\\")
        for control in self.control_strings:
            while control in escaped:
                escaped = escaped.replace(control, f"{control[0]}\\{control[1:]}")
        return escaped

    def unescape(self, text: str) -> str:
        """Remove the escaping added by ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield ``(role, text)`` for each turn."""
        for match in re.finditer(self.turn_pattern, formatted, re.DOTALL):
            role = match["role"] if match.lastgroup == "text" else match.lastgroup
            yield self.unescape(role), self.unescape(match[match.lastgroup])


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos }}
        {%- for message in messages %}
            {%- if message.role == 'user' -%}
                [INST]{{ message.text }}[/INST]
            {%- elif message.role == 'assistant' -%}
                [ANSWER]{% generation %}{{ message.text }}{% endgeneration %}{{ eos }}
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT]{{ message.text }}[/TEXT]
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[ANSWER]{% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
    turn_pattern=r"\[INST](?P<user>.*?)\[/INST]|\[ANSWER](?P<assistant>.*?)</s>"
    r"|\[ROLE](?P<role>.*?)\[TEXT](?P<text>.*?)\[/TEXT]",
    constants={"bos": "<s>", "eos": "</s>"},
)

HEADER_FORMAT = ChatFormat(
    template=r"""
        {%- for message in messages %}
            {{- '<|start|>' + message.role + '<|message|>' }}
            {%- if message.role in trained_roles %}
                {%- generation %}{{ message.text }}<|end|>{% endgeneration %}
            {%- else %}{{ message.text }}<|end|>{% endif %}
            {{- '' if loop.last and not add_generation_prompt else '\n' }}
        {%- endfor %}
        {%- if add_generation_prompt %}<|start|>assistant<|message|>{% endif -%}
    """,
    control_strings=("<|start|>", "<|message|>", "<|end|>"),
    turn_pattern=r"<\|start\|>(?P<role>.*?)<\|message\|>(?P<text>.*?)<\|end\|>",
    constants={"trained_roles": ("assistant",)},
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    add_generation_prompt: bool = False,
    part_turns: int = 256,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ``conv_id, part, piece, formatted, loss_spans``.

    A conversation need not fit in one task or row. Each range of ``part_turns`` turn numbers forms
    a part that is rendered independently. If duplicate turn numbers give a part more than
    ``part_turns`` rows, it is split into pieces. Concatenating the pieces in order gives the full
    rendering; a typical conversation has only piece 0 of part 0. ``loss_spans`` are code point
    offsets within the piece, end exclusive.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are all rendered. Rows with a null id form one conversation.
    """
    constants = {
        **chat_format.constants,
        "add_generation_prompt": add_generation_prompt,
    }
    render = compile_template(chat_format.template, constants)
    escape = chat_format.escape

    def format_part(rows: Iterator[dict]) -> Iterator[tuple[str, list]]:
        markers, messages = set(), []
        for row in rows:
            if row["kind"] < _NUMBERED:
                markers.add(row["kind"])
                continue
            if len(messages) == part_turns:
                yield render(messages, opens=_OPENS in markers, closes=False)
                markers, messages = markers - {_OPENS}, []
            messages.append((escape(row["role"]), escape(row["text"])))
        yield render(messages, opens=_OPENS in markers, closes=_CLOSES in markers)

    def format_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for key, part_rows in groupby(rows, itemgetter("conv_id", "part")):
            for piece_index, rendered in enumerate(format_part(part_rows)):
                yield dict(zip(_FORMATTED_SCHEMA.names, (*key, piece_index, *rendered)))

    return map_rows(
        _sorted_parts(turns_df, part_turns), format_parts, _FORMATTED_SCHEMA
    )


def parse_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat = INSTRUCTION_FORMAT
) -> DataFrame:
    """Parse each formatted piece into ``turns, loss_text, formatted_chars``."""

    def parse_piece(row: dict) -> dict:
        text = row["formatted"]
        loss_segments = (
            text[span["start"] : span["end"]] for span in row["loss_spans"]
        )
        return row | {
            "turns": list(chat_format.turns(text)),
            "loss_text": "".join(map(chat_format.unescape, loss_segments)),
            "formatted_chars": len(text),
        }

    return map_rows(
        formatted_df.select(_FORMATTED_SCHEMA.names),
        partial(map, parse_piece),
        _PARSED_SCHEMA,
    )


def _sorted_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Repartition turns by conversation and part, and sort them within each part.

    Marker rows precede the turns in a conversation's first and last part.
    """
    parts_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.expr(f"turn div {int(part_turns)}"), F.lit(_LAST_PART)).alias(
            "part"
        ),
        F.when(F.isnull("turn"), _UNNUMBERED).otherwise(_NUMBERED).alias("kind"),
        "turn",
        sanitize_text("role"),
        sanitize_text(),
    )
    bounds_df = parts_df.groupBy("conv_id").agg(
        F.min("part").alias("first"), F.max("part").alias("last")
    )
    markers_df = bounds_df.selectExpr(
        "conv_id", f"stack(2, first, {_OPENS}, last, {_CLOSES}) (part, kind)"
    )
    combined_df = parts_df.unionByName(markers_df, allowMissingColumns=True)
    return (
        combined_df.repartition("conv_id", "part")
        .sortWithinPartitions(*parts_df.columns)
        .drop("turn")
    )
