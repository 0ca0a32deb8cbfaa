"""A small sandboxed template language for chat formats, compiled to Python closures.

    {{ expression }}                       writes a value
    {% for m in messages %} ... {% endfor %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}   marks text that a model should learn to write

Expressions know names, ``.field`` and ``['field']`` of dictionaries, texts, whole numbers,
``true``, ``false``, ``none``, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, brackets and ``| filter``. Inside a
loop ``loop`` has first, last and index0. A ``-`` at a tag's edge removes the white space beside it.
There are no calls and no attributes of Python objects, so a template reaches only the
values it is given.

A template is parsed to a syntax tree, constant parts are folded, and the tree becomes nested
closures that write to an ``Output``, which keeps the text and the marked spans.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

TAG = re.compile(r"(\s*)\{%-\s*(.*?)\s*(-?)%\}|\{%\s*(.*?)\s*(-?)%\}|(\s*)\{\{-\s*(.*?)\s*(-?)\}\}|\{\{\s*(.*?)\s*(-?)\}\}",
                 re.S)
TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+.|()\[\]]))", re.S)
WORDS = {"true": True, "false": False, "none": None}
JOINING = {"or": 1, "and": 2, "==": 3, "!=": 3, "+": 4}


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass(frozen=True)
class Node:
    """``kind`` names the construct, ``parts`` holds its operands."""

    kind: str
    parts: tuple = ()


@dataclass
class Output:
    text: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, value: Any) -> None:
        piece = "" if value is None else str(value)
        self.text.append(piece)
        self.length += len(piece)


def constant(value: Any) -> Node:
    return Node("constant", (value,))


class Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.source, self.filters, self.tokens, at = source, filters, [], 0
        while source[at:].strip():
            match = TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((match.lastindex, match[match.lastindex]))
            at = match.end()
        self.at = 0

    def tree(self) -> Node:
        node = self._joined(1)
        if self.at < len(self.tokens):
            raise TemplateError(f"cannot read the end of {self.source!r}")
        return node

    def _next(self) -> tuple[int, str]:
        if self.at == len(self.tokens):
            raise TemplateError(f"{self.source!r} ends too early")
        self.at += 1
        return self.tokens[self.at - 1]

    def _take(self, *wanted: str) -> str | None:
        kind, text = self.tokens[self.at] if self.at < len(self.tokens) else (0, "")
        if kind > 2 and text in wanted:
            self.at += 1
            return text
        return None

    def _expect(self, text: str) -> None:
        if not self._take(text):
            raise TemplateError(f"{text!r} is missing in {self.source!r}")

    def _joined(self, level: int) -> Node:
        if level == 3 and self._take("not"):
            return Node("not", (self._joined(3),))
        if level > 4:
            return self._filtered()
        left = self._joined(level + 1)
        while word := self._take(*(w for w, own in JOINING.items() if own == level)):
            left = Node(word, (left, self._joined(level + 1)))
        return left

    def _filtered(self) -> Node:
        node = self._value()
        while True:
            if self._take("."):
                node = Node("field", (node, constant(self._next()[1])))
            elif self._take("["):
                node = Node("field", (node, self._joined(1)))
                self._expect("]")
            elif self._take("|"):
                name = self._next()[1]
                if name not in self.filters:
                    raise TemplateError(f"there is no filter {name!r}")
                node = Node("filter", (name, node))
            else:
                return node

    def _value(self) -> Node:
        kind, text = self._next()
        if kind == 1:
            return constant(ast.literal_eval(text))
        if kind == 2:
            return constant(int(text))
        if kind == 3:
            return constant(WORDS[text]) if text in WORDS else Node("name", (text,))
        if text == "(":
            node = self._joined(1)
            self._expect(")")
            return node
        raise TemplateError(f"unexpected {text!r} in {self.source!r}")


def parse(source: str, filters: dict[str, Callable]) -> Node:
    """The syntax tree of a template."""
    pieces: list[tuple[str, str]] = []
    at, strip = 0, False
    for match in TAG.finditer(source):
        text = source[at:match.start()]
        pieces.append(("text", text.lstrip() if strip else text))
        statement = match[2] if match[2] is not None else match[4]
        pieces.append(("tag", statement) if statement is not None else
                      ("value", match[7] if match[7] is not None else match[9]))
        strip, at = bool(match[3] or match[5] or match[8] or match[10]), match.end()
    pieces.append(("text", source[at:].lstrip() if strip else source[at:]))
    pieces.reverse()
    node, stop = _block(pieces, filters, ())
    assert not stop
    return node


def _block(pieces: list, filters: dict, ends: tuple[str, ...]) -> tuple[Node, str]:
    """Nodes up to a tag that starts with one of ``ends``, and that tag."""
    nodes = []
    read = lambda text: Expression(text, filters).tree()
    while pieces:
        kind, text = pieces.pop()
        word, _, rest = text.partition(" ") if kind == "tag" else ("", "", "")
        if kind == "text":
            nodes.append(Node("write", (constant(text),)))
        elif kind == "value":
            nodes.append(Node("write", (read(text),)))
        elif word in ends:
            return Node("all", tuple(nodes)), text
        elif word == "for" and (match := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest.strip(), re.S)):
            body, _ = _block(pieces, filters, ("endfor",))
            nodes.append(Node("for", (match[1], read(match[2]), body)))
        elif word == "generation":
            nodes.append(Node("generation", (_block(pieces, filters, ("endgeneration",))[0],)))
        elif word == "if":
            nodes.append(_choice(pieces, filters, rest))
        else:
            raise TemplateError(f"unexpected tag {text!r}")
    if ends:
        raise TemplateError(f"{ends[-1]!r} is missing")
    return Node("all", tuple(nodes)), ""


def _choice(pieces: list, filters: dict, test: str) -> Node:
    body, stop = _block(pieces, filters, ("elif", "else", "endif"))
    other = Node("all")
    if stop.startswith("elif"):
        other = _choice(pieces, filters, stop[4:])
    elif stop == "else":
        other, _ = _block(pieces, filters, ("endif",))
    return Node("if", (Expression(test, filters).tree(), body, other))


def fold(node: Node, filters: dict[str, Callable]) -> Node:
    """The same tree with every part that no input can change worked out."""
    parts = tuple(fold(part, filters) if isinstance(part, Node) else part for part in node.parts)
    node = Node(node.kind, parts)
    fixed = [part.kind == "constant" for part in parts if isinstance(part, Node)]
    if node.kind == "if" and fixed[0]:
        return parts[1] if parts[0].parts[0] else parts[2]
    if node.kind == "all":
        flat: list[Node] = []
        for part in (inner for p in parts for inner in (p.parts if p.kind == "all" else (p,))):
            texts = [p.parts[0].parts[0] for p in (*flat[-1:], part)
                     if p.kind == "write" and p.parts[0].kind == "constant"]
            if flat and len(texts) == 2:
                flat[-1] = Node("write", (constant("".join("" if t is None else str(t) for t in texts)),))
            elif texts != [""] or part.kind != "write" or part.parts[0].kind != "constant":
                flat.append(part)
        return Node("all", tuple(flat))
    if node.kind in ("not", "field", "filter", *JOINING) and all(fixed):
        return constant(_evaluate(node, filters)({}))
    return node


def _evaluate(node: Node, filters: dict[str, Callable]) -> Callable[[dict], Any]:
    """A closure that gives the expression's value for some variables."""
    kind, parts = node.kind, node.parts
    if kind == "constant":
        return lambda values, value=parts[0]: value
    if kind == "name":
        return lambda values, name=parts[0]: values.get(name)
    if kind == "filter":
        run, inner = filters[parts[0]], _evaluate(parts[1], filters)
        return lambda values: run(inner(values))
    one = _evaluate(parts[0], filters)
    if kind == "not":
        return lambda values: not one(values)
    other = _evaluate(parts[1], filters)
    if kind == "field":
        return lambda values: found.get(other(values)) if isinstance(found := one(values), dict) else None
    return {"or": lambda values: one(values) or other(values), "and": lambda values: one(values) and other(values),
            "==": lambda values: one(values) == other(values), "!=": lambda values: one(values) != other(values),
            "+": lambda values: one(values) + other(values)}[kind]


def _writer(node: Node, filters: dict[str, Callable]) -> Callable[[dict, Output], None]:
    """A closure that writes a statement's text."""
    kind, parts = node.kind, node.parts
    if kind == "write":
        value = _evaluate(parts[0], filters)
        return lambda values, out: out.write(value(values))
    if kind == "if":
        test, yes, no = _evaluate(parts[0], filters), _writer(parts[1], filters), _writer(parts[2], filters)
        return lambda values, out: (yes if test(values) else no)(values, out)
    if kind == "all":
        steps = [_writer(part, filters) for part in parts]

        def write_all(values: dict, out: Output) -> None:
            for step in steps:
                step(values, out)

        return write_all
    if kind == "generation":
        inside = _writer(parts[0], filters)

        def mark(values: dict, out: Output) -> None:
            start = out.length
            inside(values, out)
            out.spans.append((start, out.length))

        return mark
    name, items, body = parts[0], _evaluate(parts[1], filters), _writer(parts[2], filters)

    def repeat(values: dict, out: Output) -> None:
        every = items(values) or []
        for i, item in enumerate(every):
            body(values | {name: item, "loop": {"first": i == 0, "last": i == len(every) - 1, "index0": i}}, out)

    return repeat


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[..., Output]:
    """A function of the template's variables that renders it."""
    filters = filters or {}
    write = _writer(fold(parse(source, filters), filters), filters)

    def render(**values: Any) -> Output:
        out = Output()
        write(values, out)
        return out

    return render
