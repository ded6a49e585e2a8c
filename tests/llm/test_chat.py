"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from saldomart.llm.chat import (
    HEADER_FORMAT,
    INSTRUCTION_FORMAT,
    format_conversations,
    parse_conversations,
)
from saldomart.llm.chat_template import Node, TemplateError, compile_template, parse
from saldomart.llm.queries import chat_round_trip, read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, read_stored_rows, with_clashing_columns

COLUMNS = ("conv_id", "turn", "role", "text")


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def reference_conversations(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        yield conv_id, len(messages), transcript_digest, len(loss_text), loss_digest


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def test_round_trip_preserves_corpus(spark, corpus):
    result_df = chat_round_trip(read_table(spark, corpus, "conversations")).drop(
        "formatted_chars"
    )
    assert_same_rows(
        result_df,
        reference_conversations(
            read_stored_rows(corpus, *COLUMNS, table="conversations")
        ),
    )


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "😀</s>"),
        (1, 1, "user", "a\\b"),
        (1, 0, "system", "Be brief."),
    ]
    (row,) = format_conversations(
        turns(spark, rows), add_generation_prompt=True
    ).collect()
    assert row.formatted == (
        r"<s>[ROLE]system[TEXT]Be brief.[/TEXT][INST]a\\b[/INST][ANSWER]😀<\/s></s>[ANSWER]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"😀<\/s>"]


def test_round_trip_handles_edge_cases_and_long_conversations(spark):
    rows = [
        *[(1, 0, "assistant", "twice")] * 2,
        (1, 0, "user", None),
        (1, None, "assistant", ""),
        (1, -700, None, "no role"),
        (2, 5, "[TEXT]\n[INST]", generate_text(0, 60_000)),
        (None, None, None, None),
        *((None, 1, "assistant", f"\\{i}") for i in range(700)),
        *(
            (3, turn, ["user", "assistant"][turn % 2], f"{turn}\n")
            for turn in range(-900, 9000)
        ),
    ]
    result_df = chat_round_trip(with_clashing_columns(turns(spark, rows)))
    assert_same_rows(result_df.drop("formatted_chars"), reference_conversations(rows))
    assert chat_round_trip(turns(spark, [])).collect() == []


@pytest.mark.parametrize("chat_format", [INSTRUCTION_FORMAT, HEADER_FORMAT])
def test_prevents_turn_injection_and_parts_concatenate_to_full_text(spark, chat_format):
    markers = chat_format.control_strings
    rng = random.Random(0)
    fragments = [
        *markers,
        *(marker[:2] for marker in markers),
        *(marker[2:] for marker in markers),
        *"\\\n[<é",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    messages = [
        (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
        for _ in range(2000)
    ]
    df = turns(spark, [(1, turn, *message) for turn, message in enumerate(messages)])
    unsplit_df = format_conversations(df, chat_format, part_turns=5000)
    assert (
        list(map(tuple, parse_conversations(unsplit_df, chat_format).first().turns))
        == messages
    )
    parts = sorted(format_conversations(df, chat_format, part_turns=100).collect())
    assert len(parts) == 20
    assert "".join(part.formatted for part in parts) == unsplit_df.first().formatted


def test_duplicate_turn_numbers_respect_part_size_limit(spark):
    df = turns(spark, [(1, 0, "user", text) for text in "edcba"])
    parts = sorted(
        format_conversations(df, add_generation_prompt=True, part_turns=2).collect()
    )
    assert [part.formatted for part in parts] == [
        "<s>[INST]a[/INST][INST]b[/INST]",
        "[INST]c[/INST][INST]d[/INST]",
        "[INST]e[/INST][ANSWER]",
    ]


def test_folds_constants_and_eliminates_dead_branches():
    source = (
        "{{ a + 'b' }}{# note #}c{% if a == 'x' or not on %}no{% elif on %}d{% endif %}"
    )
    tree = parse(
        source + wrap_in_message_loop("{{ m.text if on else m.role }}"),
        {"a": "a", "on": True},
    )
    assert tree.opening.children == (Node("write", (Node("constant", value="abcd"),)),)
    assert tree.turn.children == (Node("write", (Node("variable", value="text"),)),)


def test_loop_flags_and_generation_markers():
    body = """{{ '(' if loop.first else ',' }}
        {%- if m.role not in ['a', 'b'] and m.text != '' -%}
        {% generation %}{{ m.text }}{% endgeneration %}{% endif %}{% if loop.last %}){% endif %}"""
    render = compile_template(wrap_in_message_loop(body), {})
    assert render([("a", "x"), ("c", "yy"), ("c", "")]) == ("(,yy,)", [(2, 4)])
    assert render([("c", "z")], opens=False, closes=False) == (",z", [(1, 2)])


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.text.upper }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ m }}"),
        wrap_in_message_loop("{{ 'a' * 9 }}"),
        wrap_in_message_loop("{{ [x for x in 'ab'] }}"),
        wrap_in_message_loop("{{ 'a' 1 }}"),
        wrap_in_message_loop("{% if m.text %}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ m.text }}",
        wrap_in_message_loop("") + "{{ open",
        "no loop",
    ],
)
def test_rejects_unsupported_template_syntax(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})
