"""A small template language for conversations, compiled to Python closures.

A template is text with ``{{ expression }}``, ``{% if %}``/``{% elif %}``/``{% else %}``,
one ``{% for turn in turns %}`` loop and ``{% generation %}`` blocks, which mark the
text that a model is trained to produce. Expressions know the fields of the
current turn, string literals, ``==``, ``!=``, ``and``, ``or``, ``not``, ``+`` and filters.
There are no calls, attributes or other names, so a template can't reach anything
but the turn it renders.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

FIELDS = ("role", "text")

Turn = dict[str, str]
#: Rendered text, and whether it lies in a generation block.
Piece = tuple[str, bool]


def escape(text: str) -> str:
    r"""Breaks every control opening ``<|`` by a backslash; ``<\|`` gets one more, so this can be undone."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """Escapes text that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "escape_line": escape_line, "trim": str.strip, "lower": str.lower, "upper": str.upper,
}


class TemplateError(ValueError):
    """The template is not well formed, or names something that templates can't use."""


@dataclass(frozen=True)
class Const:
    value: str | bool


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter over expressions."""

    function: Callable
    args: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class If:
    test: object
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass(frozen=True)
class For:
    body: tuple


_TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<op>==|!=|[+|().])|(?P<name>[A-Za-z_]\w*))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class _Expression:
    """Recursive descent over ``or`` < ``and`` < ``not`` < comparison < ``+`` < filters."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()

    def parse(self) -> object:
        out = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return out

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError(f"a name is missing in {self.source!r}")
        return self.tokens.pop(0)[1]

    def either(self) -> object:
        left = self.both()
        while self.take("or"):
            left = fold(Apply(lambda a, b: a or b, (left, self.both())))
        return left

    def both(self) -> object:
        left = self.negated()
        while self.take("and"):
            left = fold(Apply(lambda a, b: a and b, (left, self.negated())))
        return left

    def negated(self) -> object:
        return fold(Apply(lambda a: not a, (self.negated(),))) if self.take("not") else self.compared()

    def compared(self) -> object:
        left = self.joined()
        if op := self.take("==", "!="):
            left = fold(Apply((lambda a, b: a == b) if op == "==" else (lambda a, b: a != b), (left, self.joined())))
        return left

    def joined(self) -> object:
        left = self.filtered()
        while self.take("+"):
            left = fold(Apply(lambda a, b: a + b, (left, self.filtered())))
        return left

    def filtered(self) -> object:
        value = self.primary()
        while self.take("|"):
            if (name := self.name()) not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            value = fold(Apply(FILTERS[name], (value,)))
        return value

    def primary(self) -> object:
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError(f"a closing bracket is missing in {self.source!r}")
            return value
        if self.tokens and self.tokens[0][0] == "text":
            return Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), self.tokens.pop(0)[1][1:-1]))
        if (name := self.name()) in ("true", "false"):
            return Const(name == "true")
        if name != "turn" or not self.take(".") or (field := self.name()) not in FIELDS:
            raise TemplateError(f"unknown name in {self.source!r}; turns have {', '.join(FIELDS)}")
        return Field(field)


def fold(node: Apply) -> object:
    """An application to constants alone is computed when the template is compiled."""
    return Const(node.function(*(x.value for x in node.args))) if all(isinstance(x, Const) for x in node.args) else node


def parse(template: str) -> tuple:
    """The template's syntax tree, with constant branches resolved and constant text merged."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)
    return _block(parts, ())[0]


def _block(parts: list[str], ends: tuple[str, ...]) -> tuple[tuple, str | None]:
    """The nodes up to one of the closing tags, and that tag's content."""
    nodes: list = []
    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            nodes.append(Output(_Expression(part[2:-2]).parse()))
        elif not part.startswith("{%"):
            nodes.append(Output(Const(part)))
        else:
            tag, _, rest = (content := part[2:-2].strip()).partition(" ")
            if tag in ends:
                return _merged(nodes), content
            if tag == "if":
                nodes += _branch(parts, rest)
            elif tag == "generation":
                nodes.append(Generation(_block(parts, ("endgeneration",))[0]))
            elif content == "for turn in turns":
                nodes.append(For(_block(parts, ("endfor",))[0]))
            else:
                raise TemplateError(f"unexpected {{% {content} %}}")
    if ends:
        raise TemplateError(f"{{% {ends[-1]} %}} is missing")
    return _merged(nodes), None


def _branch(parts: list[str], test: str) -> list:
    condition = _Expression(test).parse()
    then, end = _block(parts, ("elif", "else", "endif"))
    other: tuple = ()
    if end.startswith("elif"):
        other = tuple(_branch(parts, end[4:]))
    elif end == "else":
        other, _ = _block(parts, ("endif",))
    if isinstance(condition, Const):
        return list(then if condition.value else other)
    return [If(condition, then, other)]


def _text(value: object) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


def _merged(nodes: list) -> tuple:
    out: list = []
    for node in nodes:
        if isinstance(node, Output) and isinstance(node.value, Const):
            if node.value.value == "":
                continue
            if out and isinstance(out[-1], Output) and isinstance(out[-1].value, Const):
                out[-1] = Output(Const(_text(out[-1].value.value) + _text(node.value.value)))
                continue
        out.append(node)
    return tuple(out)


def _value(node: object) -> Callable[[Turn], object]:
    if isinstance(node, Const):
        return lambda turn, value=node.value: value
    if isinstance(node, Field):
        return lambda turn, name=node.name: turn[name]
    function, args = node.function, [_value(x) for x in node.args]
    if len(args) == 1:
        return lambda turn, a=args[0]: function(a(turn))
    return lambda turn, a=args[0], b=args[1]: function(a(turn), b(turn))


def _render(nodes: tuple, marked: bool = False) -> Callable[[Turn, list[Piece]], None]:
    steps = []
    for node in nodes:
        if isinstance(node, For):
            raise TemplateError("loops can't be nested or lie in another block")
        if isinstance(node, Output):
            steps.append(lambda turn, out, value=_value(node.value): out.append((_text(value(turn)), marked)))
        elif isinstance(node, Generation):
            steps.append(_render(node.body, True))
        else:
            test, then, other = _value(node.test), _render(node.then, marked), _render(node.other, marked)
            steps.append(lambda turn, out, test=test, then=then, other=other: (then if test(turn) else other)(turn, out))

    def run(turn: Turn, out: list[Piece]) -> None:
        for step in steps:
            step(turn, out)

    return run


@dataclass(frozen=True)
class ChatTemplate:
    """Constant text around the turns, and a function that renders one turn."""

    before: str
    after: str
    turn: Callable[[Turn], list[Piece]]


def compile_template(template: str) -> ChatTemplate:
    tree = parse(template)
    loops = [i for i, node in enumerate(tree) if isinstance(node, For)]
    if len(loops) != 1:
        raise TemplateError("a template has exactly one loop over its turns")
    around = [tree[: loops[0]], tree[loops[0] + 1 :]]
    if any(not isinstance(n, Output) or not isinstance(n.value, Const) for part in around for n in part):
        raise TemplateError("only constant text can stand outside the loop")
    before, after = ("".join(_text(n.value.value) for n in part) for part in around)
    render = _render(tree[loops[0]].body)

    def turn(fields: Turn) -> list[Piece]:
        out: list[Piece] = []
        render(fields, out)
        return out

    return ChatTemplate(before, after, turn)
