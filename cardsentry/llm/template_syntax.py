"""AST nodes and parser for chat templates.

The language is a small subset of Jinja: ``{{ value }}``, ``{# comment #}``, ``{% if %}`` with ``elif`` and ``else``,
``{% set name = value %}``, ``{% for message in messages %}``, and ``{% generation %}`` to mark training targets.
A ``-`` just inside a tag delimiter strips the adjacent whitespace. Expressions support strings, integers, lists,
``true``, ``false``, ``none`` and variables, along with ``a.b``, ``a[b]``, filters (``a | trim``),
``% + - ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``.
"""

import re
from ast import literal_eval
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

from cardsentry.errors import CardSentryError


class TemplateError(CardSentryError):
    """Raised when a chat template is malformed or violates a sandbox restriction."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    """An operator or filter call."""

    function: str
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """The expression ``then if test else otherwise``. A ``None`` branch evaluates to the value of ``test``."""

    test: "Expression"
    then: "Expression | None"
    otherwise: "Expression | None"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Assignment:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class Branch:
    test: "Expression"
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


@dataclass(frozen=True)
class MessageLoop:
    name: str
    body: "Block"


Expression = Constant | Name | Call | Conditional
Statement = Output | Assignment | Branch | Generation | MessageLoop
Block = tuple[Statement, ...]

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_TAG_PATTERN = re.compile(
    rf"(\{{#.*?#\}}|\{{\{{(?>{_STRING_PATTERN}|.)*?\}}\}}|\{{%(?>{_STRING_PATTERN}|.)*?%\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)


def parse(source: str) -> Block:
    """Parse template source into a block of statements."""
    block, _ = _parse_block(_tokenize_template(source))
    return block


class _Tag:
    """Recursive descent parser for the tokens inside a single tag."""

    def __init__(self, source: str):
        self.source = source
        self._tokens = deque(
            _TOKEN_PATTERN.findall(source[2:-2].removeprefix("-").removesuffix("-"))
        )

    def peek(self) -> str | None:
        return self._tokens[0] if self._tokens else None

    def accept(self, *tokens: str) -> str | None:
        return self._tokens.popleft() if self.peek() in tokens else None

    def expect(self, *tokens: str, last: bool = False) -> None:
        for token in tokens:
            if not self.accept(token):
                raise self.error(f"'{token}'")
        if last and self._tokens:
            raise self.error("the end of the tag")

    def error(self, expected: str) -> TemplateError:
        return TemplateError(
            f"expected {expected} but found {self.peek() or 'nothing'} in {self.source}"
        )

    def name(self) -> str:
        if not (self.peek() or "").isidentifier():
            raise self.error("a name")
        return self._tokens.popleft()

    def rest(self) -> Expression:
        expr = self._expression()
        self.expect(last=True)
        return expr

    def _expression(self) -> Expression:
        expr = self._either()
        if self.accept("if"):
            return Conditional(
                self._either(),
                expr,
                self._expression() if self.accept("else") else Constant(None),
            )
        return expr

    def _either(self) -> Expression:
        expr = self._both()
        return Conditional(expr, None, self._either()) if self.accept("or") else expr

    def _both(self) -> Expression:
        expr = self._negation()
        return Conditional(expr, self._both(), None) if self.accept("and") else expr

    def _negation(self) -> Expression:
        return (
            Call("not", (self._negation(),)) if self.accept("not") else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE):
            return self._suffixed()
        expr = self._binary(level + 1)
        while operator := self.accept(*_PRECEDENCE[level]):
            if operator == "not":
                self.expect("in")
                operator = "not in"
            expr = Call(operator, (expr, self._binary(level + 1)))
        return expr

    def _suffixed(self) -> Expression:
        expr = self._atom()
        while suffix := self.accept(".", "[", "|"):
            if suffix == "|":
                expr = Call(
                    self.name(),
                    (expr, *(self._listed(")") if self.accept("(") else ())),
                )
            else:
                expr = Call(
                    "[]",
                    (
                        expr,
                        *(
                            (Constant(self.name()),)
                            if suffix == "."
                            else self._listed("]")
                        ),
                    ),
                )
        return expr

    def _atom(self) -> Expression:
        if self.accept("("):
            expr = self._expression()
            self.expect(")")
            return expr
        if self.accept("["):
            return Call("[,]", self._listed("]"))
        if re.fullmatch(
            rf"{_STRING_PATTERN}|0|[1-9][0-9]*", self.peek() or "", re.DOTALL
        ):
            return Constant(literal_eval(self._tokens.popleft().replace("\n", r"\n")))
        name = self.name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Name(name)

    def _listed(self, end_token: str) -> tuple[Expression, ...]:
        exprs = []
        while not self.accept(end_token):
            if exprs:
                self.expect(",")
            exprs.append(self._expression())
        return tuple(exprs)


def _tokenize_template(source: str) -> Iterator[Output | _Tag]:
    """Yield ``Output`` nodes for literal text and expression tags, and an unparsed ``_Tag`` per statement tag."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed := re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is never closed: {text[unclosed.start() :]}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield Output(Constant(text.rstrip() if tag[2:3] == "-" else text))
        if tag.startswith("{{"):
            yield Output(_Tag(tag).rest())
        elif tag.startswith("{%"):
            yield _Tag(tag)


def _parse_block(
    tokens: Iterator[Output | _Tag], *end_keywords: str
) -> tuple[Block, _Tag | None]:
    """Parse until a tag starts with one of ``end_keywords``, and return the statements and that tag."""
    statements = []
    for token in tokens:
        if isinstance(token, _Tag) and token.peek() in end_keywords:
            return tuple(statements), token
        statements.append(
            _parse_statement(token, tokens) if isinstance(token, _Tag) else token
        )
    if end_keywords:
        raise TemplateError(f"the template ends without {{% {end_keywords[-1]} %}}")
    return tuple(statements), None


def _parse_closed_block(tokens: Iterator[Output | _Tag], end_keyword: str) -> Block:
    body, tag = _parse_block(tokens, end_keyword)
    tag.expect(end_keyword, last=True)
    return body


def _parse_statement(tag: _Tag, tokens: Iterator[Output | _Tag]) -> Statement:
    match tag.accept("if", "for", "set", "generation"):
        case "if":
            return _parse_branch(tag, tokens)
        case "for":
            name = tag.name()
            tag.expect("in", "messages", last=True)
            return MessageLoop(name, _parse_closed_block(tokens, "endfor"))
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assignment(name, tag.rest())
        case "generation":
            tag.expect(last=True)
            return Generation(_parse_closed_block(tokens, "endgeneration"))
    raise tag.error("if, for, set or generation")


def _parse_branch(tag: _Tag, tokens: Iterator[Output | _Tag]) -> Branch:
    test = tag.rest()
    then, next_tag = _parse_block(tokens, "elif", "else", "endif")
    if next_tag.accept("elif"):
        return Branch(test, then, (_parse_branch(next_tag, tokens),))
    has_else = next_tag.accept("else", "endif") == "else"
    next_tag.expect(last=True)
    return Branch(test, then, _parse_closed_block(tokens, "endif") if has_else else ())
