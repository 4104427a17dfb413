"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbook.llm.chat import format_conversations, audit_conversations
from reelbook.llm.chat_markup import ESCAPER, TEMPLATE, parse_turns
from reelbook.llm.templates import Block, Field, Literal, Template, TemplateError
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table

SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    " [/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[/ROLE]",
    *"<>[]/s\\ \né",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT


def make_turn_template(body: str, **constants) -> Template:
    return Template(f"{{% for m in messages %}}{body}{{% endfor %}}", constants)


@settings(deadline=None)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=5))
def test_render_round_trips_and_loss_spans_cover_only_assistant_turns(turns):
    text, spans = TEMPLATE.render(
        [{"role": role, "content": content} for role, content in turns]
    )
    assert list(parse_turns(text)) == turns
    span_texts = [ESCAPER.unescape(text[start:end]) for start, end in spans]
    assert span_texts == [
        content for role, content in turns if role == "assistant" and content
    ]


def test_constants_are_folded_and_dead_branches_dropped():
    template = make_turn_template(
        "{% if loud and 3 % 2 == 1 %}{{ tag + '!' | upper }}{% else %}{{ m.role }}{% endif %}"
        "{# a remark #}: {{ m['content'] }}",
        loud=True,
        tag="hey",
    )
    assert template.trees == (
        Block(()),
        Block((Literal("HEY!: "), Field("content"))),
        Block(()),
    )


def test_renders_loop_fields_conditionals_and_nested_generation_blocks():
    template = make_turn_template(
        "{{ loop.index }}{% if m.role in ['a', 'b'] and not loop.first %}{% generation %}<"
        "{% generation %}{{ m.content | trim }}{% endgeneration %}>{% endgeneration %}"
        "{% elif m.content or false %}?{% endif %}  {{- '.' if loop.last else ',' }}"
    )
    messages = [{"role": role, "content": " x "} for role in "abc"]
    assert template.render(messages) == ("1?,2<x>,3?.", [(4, 7)])


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.content.upper() }}",
        "{{ open('x') }}",
        "{{ 'a' * 999999 }}",
        "{{ m.content | eval }}",
        "{{ messages }}",
        "{{ 1 + }}",
        "{{ m.role",
        "{% if true %}",
        "{% include 'x' %}",
        "{% for n in messages %}{% endfor %}",
    ],
)
def test_unsupported_syntax_raises_at_compile_time(body):
    with pytest.raises(TemplateError):
        make_turn_template(body)


@pytest.mark.parametrize("part_turns", [7, 1000])
def test_edge_case_and_long_conversations_round_trip(spark, part_turns):
    rng = random.Random(8)
    roles = ["system", "user", "assistant", "tool", None]
    texts = [*EDGE_CASE_TEXTS, *TEXT_FRAGMENTS]
    conv_ids = rng.choices([None, *range(30)], k=120) + [99] * 70
    rows = [
        (conv_id, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
        for conv_id in conv_ids
    ]
    rows += [rows[0], *[rows[-1]] * 20, (3, 4, "assistant", "long </s> " * 50_000)]

    formatted_df = format_conversations(
        table(spark, rows, SCHEMA), part_turns=part_turns
    )

    expected = []
    for conv_id in set(conv_ids):
        conv_rows = [
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        ]
        turns = [
            {"role": role, "content": text} for *_, role, text in sorted(conv_rows)
        ]
        transcript = "".join(f"{turn['role']}\n{turn['content']}\n" for turn in turns)
        assistant_text = "".join(
            turn["content"] for turn in turns if turn["role"] == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        length = len(TEMPLATE.render(turns)[0])
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1], length)
        )
    assert_rows(audit_conversations(formatted_df), expected)
    assert formatted_df.filter("conv_id = 99").count() == -(-90 // part_turns)


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(format_conversations(table(spark, [], SCHEMA))).collect()
        == []
    )
