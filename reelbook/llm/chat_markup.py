"""Template, control token escaping and parser for the default chat markup."""

import re
from collections.abc import Iterator, Sequence

from reelbook.llm.templates import Template


class Escaper:
    """Reversibly escapes control tokens by inserting a backslash after their first character."""

    def __init__(self, control_tokens: Sequence[str]):
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        self._to_break = re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        return self._to_break.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


BEGIN, END = "<s>", "</s>"
ESCAPER = Escaper(
    [
        BEGIN,
        END,
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
    ]
)
TEMPLATE = Template(
    """{{ bos }}
    {%- for message in messages -%}
        {%- if message.role == 'system' -%}
            <<SYS>> {{ message.content | escape }} <</SYS>>
        {%- elif message.role == 'user' -%}
            [INST] {{ message.content | escape }} [/INST]
        {%- elif message.role == 'assistant' -%}
            [REPLY] {% generation %}{{ message.content | escape }}{% endgeneration %}{{ eos }}
        {%- else -%}
            [ROLE]{{ message.role | escape }}[/ROLE] {{ message.content | escape }}{{ eos }}
        {%- endif -%}
    {%- endfor %}""",
    constants={"bos": BEGIN, "eos": END},
    filters={"escape": ESCAPER.escape},
)
_TURN_PATTERN = re.compile(
    r"<<SYS>> (?P<system>.*?) <</SYS>>"
    r"|\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[REPLY\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\] (?P<other>.*?)</s>",
    re.DOTALL,
)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` pairs from a full or partial conversation rendered by ``TEMPLATE``."""
    position = len(BEGIN) if text.startswith(BEGIN) else 0
    while position < len(text):
        if not (turn := _TURN_PATTERN.match(text, position)):
            raise ValueError(f"no turn starts at character {position}")
        role = (
            ESCAPER.unescape(turn["role"])
            if turn.lastgroup == "other"
            else turn.lastgroup
        )
        yield role, ESCAPER.unescape(turn[turn.lastgroup])
        position = turn.end()
