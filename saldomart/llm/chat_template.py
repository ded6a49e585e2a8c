"""A small, sandboxed language for chat templates, compiled to closures.

    {{ bos }}{% for message in messages %}{% if message.role == 'assistant' %}
    {% generation %}{{ message.text }}{% endgeneration %}{% elif ... %}{% else %}{% endif %}
    {% endfor %}

Expressions are literals, constants, ``message.role``, ``message.text``, ``loop.first`` and
``loop.last``, combined with ``+ == != in``, ``not in``, ``and or not`` and ``a if b else c``. All
other syntax is rejected and nothing is passed to ``eval``, so a template cannot access Python
objects and always terminates. A dash inside a tag delimiter strips the whitespace on that side, and
``{# #}`` is a comment. A template has exactly one loop, at the top level, so that a long
conversation can be rendered in parts.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_WHITESPACE_CONTROL = re.compile(r"\s*(\{[{%])-|-([%}]\})\s*")
_OPERATORS = {
    ast.Add: operator.add,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.And: lambda left, right: left and right,
    ast.Or: lambda left, right: left or right,
    ast.Not: operator.not_,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


class Node(NamedTuple):
    """A syntax tree node representing a statement or an expression.

    Kinds are ``constant`` and ``variable``, ``apply`` (an operator), ``if`` (test, then, else),
    ``write``, ``generation`` and ``sequence``.
    """

    kind: str
    children: tuple["Node", ...] = ()
    value: object = None


class TemplateTree(NamedTuple):
    """Syntax trees for the template sections before, inside and after the message loop."""

    opening: Node
    turn: Node
    closing: Node


@dataclass
class RenderContext:
    """Rendering state: variables, accumulated output and ``generation`` spans in code points."""

    variables: dict[str, object] = field(default_factory=dict)
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)


def parse(source: str, constants: Mapping[str, object]) -> TemplateTree:
    """Parse a template into a syntax tree and apply constant folding."""
    tokens = _tokenize(source)
    opening, loop_tag = _parse_block(tokens, constants, {}, ["for"])
    match loop_tag.split():
        case ["for", loop_var, "in", "messages"]:
            scope = {f"{loop_var}.role": "role", f"{loop_var}.text": "text"}
        case _:
            raise TemplateError(f"Expected 'for <name> in messages', not {loop_tag!r}.")
    scope |= {"loop.first": "first", "loop.last": "last"}
    turn, _ = _parse_block(tokens, constants, scope, ["endfor"])
    closing, _ = _parse_block(tokens, constants, {}, [])
    return TemplateTree(
        _fold_constants(opening), _fold_constants(turn), _fold_constants(closing)
    )


def compile_template(source: str, constants: Mapping[str, object]) -> Callable:
    """Return a function that renders ``(role, text)`` messages to text and generation spans.

    When rendering a conversation in parts, ``opens`` marks the first part and ``closes`` the last.
    """
    render_opening, render_turn, render_closing = map(
        _compile_node, parse(source, constants)
    )

    def render(
        messages: Sequence[tuple[str, str]], opens: bool = True, closes: bool = True
    ):
        context = RenderContext()
        if opens:
            render_opening(context)
        for position, (role, text) in enumerate(messages, 1):
            is_first = opens and position == 1
            is_last = closes and position == len(messages)
            context.variables = {
                "role": role,
                "text": text,
                "first": is_first,
                "last": is_last,
            }
            render_turn(context)
        if closes:
            render_closing(context)
        return "".join(context.pieces), context.generated

    return render


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(tag_type, content)``; the type is ``{``, ``%``, ``#``, or empty for plain text."""
    for index, segment in enumerate(
        _TAG.split(_WHITESPACE_CONTROL.sub(r"\1\2", source))
    ):
        if index % 2:
            yield segment[1], segment[2:-2].strip()
        elif re.search(r"\{[{%#]", segment):
            raise TemplateError(f"A tag is not closed in {segment!r}.")
        elif segment:
            yield "", segment


def _parse_block(
    tokens: Iterator[tuple[str, str]],
    constants: Mapping,
    scope: Mapping,
    end_keywords: list[str],
) -> tuple[Node, str]:
    """Parse up to a tag starting with one of ``end_keywords``; return the block and that tag."""

    def parse_if(test: str) -> Node:
        condition = _parse_expression(test, constants, scope)
        body, end_tag = _parse_block(
            tokens, constants, scope, ["elif", "else", "endif"]
        )
        if end_tag.startswith("elif"):
            else_branch = parse_if(end_tag.removeprefix("elif"))
        elif end_tag.startswith("else"):
            else_branch, _ = _parse_block(tokens, constants, scope, ["endif"])
        else:
            else_branch = Node("sequence")
        return Node("if", (condition, body, else_branch))

    nodes = []
    for tag_type, content in tokens:
        match tag_type, content.split(maxsplit=1):
            case "", _:
                nodes.append(Node("write", (Node("constant", value=content),)))
            case "{", _:
                nodes.append(
                    Node("write", (_parse_expression(content, constants, scope),))
                )
            case "%", [keyword, *_] if keyword in end_keywords:
                return Node("sequence", tuple(nodes)), content
            case "%", ["if", test]:
                nodes.append(parse_if(test))
            case "%", ["generation"]:
                body, _ = _parse_block(tokens, constants, scope, ["endgeneration"])
                nodes.append(Node("generation", (body,)))
            case "%", _:
                raise TemplateError(f"The tag {content!r} is not allowed here.")
    if end_keywords:
        raise TemplateError(f"The template lacks {end_keywords[-1]!r}.")
    return Node("sequence", tuple(nodes)), ""


def _parse_expression(source: str, constants: Mapping, scope: Mapping) -> Node:
    def convert(node: ast.expr) -> Node:
        match node:
            case ast.Constant(str() | bool() | int() as value):
                return Node("constant", value=value)
            case ast.Name(name) if name in constants:
                return Node("constant", value=constants[name])
            case ast.Attribute(ast.Name(name), attribute) if (
                f"{name}.{attribute}" in scope
            ):
                return Node("variable", value=scope[f"{name}.{attribute}"])
            case ast.List(items) | ast.Tuple(items):
                return Node("apply", tuple(map(convert, items)), lambda *values: values)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
                if type(op) in _OPERATORS:
                    return Node(
                        "apply", (convert(left), convert(right)), _OPERATORS[type(op)]
                    )
            case ast.UnaryOp(ast.Not(), operand):
                return Node("apply", (convert(operand),), _OPERATORS[ast.Not])
            case ast.BoolOp(op, values):
                op_func = _OPERATORS[type(op)]
                return reduce(
                    lambda *operands: Node("apply", operands, op_func),
                    map(convert, values),
                )
            case ast.IfExp(test, then_branch, else_branch):
                return Node(
                    "if", (convert(test), convert(then_branch), convert(else_branch))
                )
        raise TemplateError(f"{ast.unparse(node)!r} is not allowed here.")

    try:
        return convert(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{source!r} is not an expression.") from error


def _fold_constants(node: Node) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent constant text."""
    children = tuple(map(_fold_constants, node.children))
    match node.kind, children:
        case "apply", _ if all(child.kind == "constant" for child in children):
            return Node(
                "constant", value=node.value(*(child.value for child in children))
            )
        case "if", (Node("constant", _, condition), then_branch, else_branch):
            return then_branch if condition else else_branch
        case "sequence", _:
            statements = []
            for child in children:
                for statement in (
                    child.children if child.kind == "sequence" else [child]
                ):
                    if (
                        statements
                        and _is_constant_text(statements[-1])
                        and _is_constant_text(statement)
                    ):
                        text = f"{statements.pop().children[0].value}{statement.children[0].value}"
                        statement = Node("write", (Node("constant", value=text),))
                    statements.append(statement)
            children = tuple(statements)
    return node._replace(children=children)


def _is_constant_text(node: Node) -> bool:
    return node.kind == "write" and node.children[0].kind == "constant"


def _compile_node(node: Node) -> Callable[[RenderContext], object]:
    child_funcs = [_compile_node(child) for child in node.children]
    value = node.value

    def render_write(context: RenderContext) -> None:
        text = str(child_funcs[0](context))
        context.pieces.append(text)
        context.length += len(text)

    def render_generation(context: RenderContext) -> None:
        start = context.length
        child_funcs[0](context)
        context.generated.append((start, context.length))

    def render_sequence(context: RenderContext) -> None:
        for func in child_funcs:
            func(context)

    return {
        "constant": lambda context: value,
        "variable": lambda context: context.variables[value],
        "apply": lambda context: value(*(func(context) for func in child_funcs)),
        "if": lambda context: (
            child_funcs[1] if child_funcs[0](context) else child_funcs[2]
        )(context),
        "write": render_write,
        "generation": render_generation,
        "sequence": render_sequence,
    }[node.kind]
