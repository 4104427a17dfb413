"""A compiler for chat templates: parse into a syntax tree, fold constants, generate closures.

The language has ``{{ expression }}``, ``{# comment #}`` and the blocks ``if``/``elif``/``else``,
``generation`` (text that the model is trained to produce) and, once and at the top level,
``for message in messages``. A ``-`` just inside a delimiter strips the whitespace outside it.

Expressions support literals, constants, ``message.role``, ``message.content``, ``loop.index``,
``loop.index0``, ``loop.first``, ``loop.last``, ``+``, ``%``, comparisons, ``in``, ``and``, ``or``,
``not``, ``a if b else c``, and filters such as ``value | trim``, with lower precedence than ``+``.
Nothing else is allowed: a template cannot call functions or access Python objects, and its output
size is linear in the conversation length. Turns cannot reference each other, so a long conversation
can be rendered in independent chunks.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

_TAG_PATTERN = re.compile(r"\{([{%#])(-?)(.*?)(-?)[}%#]\}", re.DOTALL)
_FIELDS = {"message": ("role", "content"), "loop": ("index", "index0", "first", "last")}
_FILTERS = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Mod: lambda number, divisor: int(number) % divisor,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


@dataclass(frozen=True)
class Literal:
    value: object


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Conditional:
    """A conditional whose branches are expressions or blocks."""

    test: object
    then: object
    otherwise: object


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order; ``trained`` includes them in the loss mask."""

    parts: tuple
    trained: bool = False


@dataclass
class RenderBuffer:
    """Accumulates rendered text and its loss mask spans, measured in code points."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)


class _Parser:
    def __init__(
        self, source: str, constants: Mapping, filters: Mapping[str, Callable]
    ):
        self._tokens = _tokens(source)
        self._constants = {"true": True, "false": False, **constants}
        self._filters = {**_FILTERS, **filters}
        self._fields = {}

    def template(self) -> tuple[Block, Block, Block]:
        """Parse the template into the blocks before, inside and after the message loop."""
        prefix, _, header = self._block("for")
        match header.split():
            case [name, "in", "messages"] if name.isidentifier():
                self._fields = {name: _FIELDS["message"], "loop": _FIELDS["loop"]}
            case _:
                raise TemplateError(f"only messages can be looped over, not {header!r}")
        loop_body, *_ = self._block("endfor")
        self._fields = {}
        return prefix, loop_body, self._block("the end")[0]

    def _block(self, *end_tags: str) -> tuple[Block, str, str]:
        parts = []
        kind, content = next(self._tokens)
        while kind not in end_tags:
            match kind:
                case "plain text":
                    parts.append(Literal(content))
                case "an expression":
                    parts.append(self._expression(content))
                case "if":
                    parts.append(self._conditional(content))
                case "generation":
                    parts.append(
                        Block(self._block("endgeneration")[0].parts, trained=True)
                    )
                case _:
                    raise TemplateError(
                        f"expected {' or '.join(end_tags)}, but found {kind}"
                    )
            kind, content = next(self._tokens)
        return Block(tuple(parts)), kind, content

    def _conditional(self, condition: str) -> Conditional:
        test = self._expression(condition)
        then, end_tag, content = self._block("elif", "else", "endif")
        if end_tag == "elif":
            return Conditional(test, then, self._conditional(content))
        return Conditional(
            test, then, self._block("endif")[0] if end_tag == "else" else Block(())
        )

    def _expression(self, source: str):
        try:
            return self._allowed(ast.parse(f"({source})", mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"cannot read the expression {source!r}") from error

    def _allowed(self, node: ast.expr):
        """Convert a Python expression AST to a template node, rejecting unsupported syntax."""

        def build_apply(function: Callable, *arguments: ast.expr) -> Apply:
            return Apply(function, tuple(map(self._allowed, arguments)))

        match node:
            case ast.Constant(str() | int() as value):
                return Literal(value)
            case ast.Name(name) if name in self._constants:
                return Literal(self._constants[name])
            case ast.Attribute(ast.Name(variable), name) | ast.Subscript(
                ast.Name(variable), ast.Constant(name)
            ) if name in self._fields.get(variable, ()):
                return Field(name)
            case ast.Tuple(items) | ast.List(items):
                return build_apply(lambda *values: values, *items)
            case ast.BinOp(value, ast.BitOr(), ast.Name(name)) if name in self._filters:
                return build_apply(self._filters[name], value)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return build_apply(_OPERATORS[type(op)], left, right)
            case ast.UnaryOp(op, value) if type(op) in _OPERATORS:
                return build_apply(_OPERATORS[type(op)], value)
            case ast.BoolOp(op, [first, *rest]):
                head = self._allowed(first)
                tail = self._allowed(ast.BoolOp(op, rest) if rest[1:] else rest[0])
                branches = (head, tail) if isinstance(op, ast.Or) else (tail, head)
                return Conditional(head, *branches)
            case ast.IfExp(test, then, otherwise):
                return Conditional(*map(self._allowed, (test, then, otherwise)))
        raise TemplateError(f"{ast.unparse(node)!r} is not allowed here")


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    position, trim_next = 0, False
    for tag in _TAG_PATTERN.finditer(source):
        delimiter, trim_before, content, trim_after = tag.groups()
        yield _make_text_token(
            source[position : tag.start()], trim_next, bool(trim_before)
        )
        position, trim_next = tag.end(), bool(trim_after)
        if delimiter == "{":
            yield "an expression", content
        elif delimiter == "%":
            yield re.fullmatch(r"\s*(\w*)(.*)", content, re.DOTALL).groups()
    yield _make_text_token(source[position:], trim_next, False)
    yield "the end", ""


def _make_text_token(text: str, trim_start: bool, trim_end: bool) -> tuple[str, str]:
    if re.search(r"\{[{%#]", text):
        raise TemplateError(f"a tag is not closed in {text!r}")
    text = text.lstrip() if trim_start else text
    return "plain text", text.rstrip() if trim_end else text


def fold(node):
    """Fold constant expressions, drop dead branches and merge adjacent literals."""
    match node:
        case Apply(function, arguments):
            arguments = tuple(map(fold, arguments))
            if all(isinstance(argument, Literal) for argument in arguments):
                return Literal(function(*(argument.value for argument in arguments)))
            return Apply(function, arguments)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Literal):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Block(parts, trained):
            merged = []
            for part in map(fold, parts):
                for child in (
                    part.parts
                    if isinstance(part, Block) and not part.trained
                    else [part]
                ):
                    if (
                        merged
                        and isinstance(child, Literal)
                        and isinstance(merged[-1], Literal)
                    ):
                        child = Literal(f"{merged.pop().value}{child.value}")
                    merged.append(child)
            return Block(tuple(part for part in merged if part != Literal("")), trained)
    return node


def _compile_node(node, masked: bool = False) -> Callable[[dict, RenderBuffer], object]:
    """Compile to a closure that evaluates an expression, or renders a block and returns ``""``."""
    match node:
        case Literal(value):
            return lambda context, out: value
        case Field(name):
            return lambda context, out: context[name]
        case Apply(function, arguments):
            arg_fns = [_compile_node(argument) for argument in arguments]
            return lambda context, out: function(
                *[arg_fn(context, out) for arg_fn in arg_fns]
            )
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = (
                _compile_node(part, masked) for part in (test, then, otherwise)
            )
            return lambda context, out: (then_fn if test_fn(context, out) else else_fn)(
                context, out
            )
    part_fns = [_compile_node(part, masked or node.trained) for part in node.parts]
    records_loss_span = node.trained and not masked

    def render_block(context: dict, out: RenderBuffer) -> str:
        start = out.length
        for part_fn in part_fns:
            text = str(part_fn(context, out))
            out.pieces.append(text)
            out.length += len(text)
        if records_loss_span and out.length > start:
            out.loss_spans.append((start, out.length))
        return ""

    return render_block


class Template:
    """A compiled template. ``trees`` are the folded blocks before, inside and after its loop."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        self.trees = tuple(
            map(fold, _Parser(source, constants or {}, filters or {}).template())
        )
        self._before, self._turn, self._after = map(_compile_node, self.trees)

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the text and loss spans of a conversation, or of a chunk ``offset`` turns in."""
        out = RenderBuffer()
        total = total or len(messages)
        if offset == 0:
            self._before({}, out)
        for index, message in enumerate(messages, offset + 1):
            loop_flags = {"first": index == 1, "last": index == total}
            self._turn(
                {**message, "index": index, "index0": index - 1, **loop_flags}, out
            )
        if offset + len(messages) == total:
            self._after({}, out)
        return "".join(out.pieces), out.loss_spans
