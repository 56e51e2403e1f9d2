"""Compile chat templates by folding constants and converting each AST node to a Python closure.

Templates are treated as data and never executed as Python source. They can look up keys but not attributes, call
only allowlisted functions, and contain a single loop over the messages. As a result, templates are sandboxed,
rendering time is linear in the conversation length, and long conversations can be rendered in independent chunks.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from cardsentry.llm.template_syntax import (
    Assignment,
    Block,
    Branch,
    Call,
    Conditional,
    Constant,
    Expression,
    Generation,
    MessageLoop,
    Name,
    Output,
    Statement,
    TemplateError,
    parse,
)

# Guards against exponential string growth from repeated concatenation.
MAX_VALUE_LENGTH = 1 << 28


def _to_text(value: object) -> str:
    if isinstance(value, (tuple, dict)):
        raise TypeError("only texts, numbers and truth values can be printed")
    return "" if value is None else str(value)


def _add(a: str | int, b: str | int) -> str | int:
    if len(_to_text(a)) + len(_to_text(b)) > MAX_VALUE_LENGTH:
        raise ValueError("a value grows too long")
    return a + b


def _get_item(container: object, key: object) -> object:
    return container.get(key) if isinstance(container, dict) else container[key]


FUNCTIONS: Mapping[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "+": _add,
    "-": operator.sub,
    "~": lambda a, b: _add(_to_text(a), _to_text(b)),
    "%": lambda a, b: operator.index(a) % b,
    "[]": _get_item,
    "[,]": lambda *values: values,
    "length": len,
    "trim": lambda value: _to_text(value).strip(),
    "lower": lambda value: _to_text(value).lower(),
    "upper": lambda value: _to_text(value).upper(),
    "capitalize": lambda value: _to_text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
}


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans written by ``generation`` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


Evaluator = Callable[[dict], object]
Writer = Callable[[dict, RenderBuffer], None]


class Template:
    """A compiled template. ``constants`` defines read-only variables; ``filters`` extends the built-in filters.

    Undefined variables and missing keys evaluate to ``none``, which renders as an empty string. Inside the loop,
    ``loop`` exposes ``index``, ``index0``, ``first``, ``last`` and ``length``, and assignments are scoped to the
    current iteration.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        self._constants = dict(constants or {})
        self._functions = {**FUNCTIONS, **(filters or {})}
        self.tree = self._fold_block(parse(source))
        loop_indices = [
            i
            for i, statement in enumerate(self.tree)
            if isinstance(statement, MessageLoop)
        ]
        if not loop_indices:
            raise TemplateError(
                "a template needs a loop over the messages, outside all other blocks"
            )
        loop = self.tree[loop_indices[0]]
        self._message_name = loop.name
        self._opening, self._turn, self._closing = map(
            self._writer,
            (self.tree[: loop_indices[0]], loop.body, self.tree[loop_indices[0] + 1 :]),
        )

    def render(
        self, messages: Sequence[dict], first: int = 0, total: int | None = None
    ) -> RenderBuffer:
        """Render a full conversation, or a chunk starting at index ``first`` out of ``total`` messages."""
        total = len(messages) if total is None else total
        context, buffer = {}, RenderBuffer()
        self._opening(context, RenderBuffer() if first else buffer)
        for i, message in enumerate(messages, first):
            loop = {
                "index": i + 1,
                "index0": i,
                "first": i == 0,
                "last": i == total - 1,
                "length": total,
            }
            self._turn({**context, "loop": loop, self._message_name: message}, buffer)
        if first + len(messages) == total:
            self._closing(context, buffer)
        return buffer

    def _fold(self, node: Expression | None) -> Expression | None:
        match node:
            case Name("messages"):
                raise TemplateError("messages can only be looped over")
            case Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case Call(function, arguments):
                if function not in self._functions:
                    raise TemplateError(f"there is no filter named {function}")
                call = Call(function, tuple(map(self._fold, arguments)))
                is_constant = all(
                    isinstance(argument, Constant) for argument in call.arguments
                )
                return Constant(self._evaluator(call)({})) if is_constant else call
            case Conditional(test, then, otherwise):
                test = self._fold(test)
                if isinstance(test, Constant):
                    return self._fold(then if test.value else otherwise) or test
                return Conditional(test, self._fold(then), self._fold(otherwise))
        return node

    def _fold_statement(self, node: Statement) -> Iterator[Statement]:
        match node:
            case Assignment(name, _) | MessageLoop(name, _) if name in self._constants:
                raise TemplateError(f"{name} is a constant")
            case Output(value):
                yield Output(self._fold(value))
            case Assignment(name, value):
                yield Assignment(name, self._fold(value))
            case Branch(test, then, otherwise):
                test = self._fold(test)
                if isinstance(test, Constant):
                    yield from self._fold_block(then if test.value else otherwise)
                else:
                    yield Branch(
                        test, self._fold_block(then), self._fold_block(otherwise)
                    )
            case Generation(body):
                yield Generation(self._fold_block(body))
            case MessageLoop(name, body):
                yield MessageLoop(name, self._fold_block(body))

    def _fold_block(self, block: Block) -> Block:
        """Constant-fold each statement and merge adjacent constant outputs."""
        folded: list[Statement] = []
        for statement in (
            folded_node for node in block for folded_node in self._fold_statement(node)
        ):
            match folded[-1:], statement:
                case _, Output(Constant("" | None)):
                    pass
                case [Output(Constant(previous))], Output(Constant(current)):
                    folded[-1] = Output(
                        self._fold(Call("~", (Constant(previous), Constant(current))))
                    )
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _evaluator(self, node: Expression) -> Evaluator:
        match node:
            case Constant(value):
                return lambda context: value
            case Name(name):
                return lambda context: context.get(name)
            case Call(name, arguments):
                return _make_call_evaluator(
                    name,
                    self._functions[name],
                    [self._evaluator(argument) for argument in arguments],
                )
            case Conditional(test, then, otherwise):
                return _make_conditional_evaluator(
                    *(
                        expr and self._evaluator(expr)
                        for expr in (test, then, otherwise)
                    )
                )

    def _writer(self, node: Statement | Block) -> Writer:
        match node:
            case Output(value):
                return _make_output_writer(
                    _make_call_evaluator("printing", _to_text, [self._evaluator(value)])
                )
            case Assignment(name, value):
                evaluate = self._evaluator(value)
                return lambda context, buffer: context.update({name: evaluate(context)})
            case Branch(test, then, otherwise):
                condition = self._evaluator(test)
                write_then = self._writer(then)
                write_else = self._writer(otherwise)
                return lambda context, buffer: (
                    write_then if condition(context) else write_else
                )(context, buffer)
            case Generation(body):
                return _make_generation_writer(self._writer(body))
            case MessageLoop():
                raise TemplateError("a template may loop over the messages only once")
        return _chain_writers([self._writer(statement) for statement in node])


def _make_call_evaluator(
    name: str, function: Callable, arguments: Sequence[Evaluator]
) -> Evaluator:
    def evaluate(context: dict) -> object:
        try:
            return function(*[argument(context) for argument in arguments])
        except (TypeError, ValueError, LookupError, ArithmeticError) as error:
            raise TemplateError(f"{name} failed: {error}") from error

    return evaluate


def _make_conditional_evaluator(
    test: Evaluator, then: Evaluator | None, otherwise: Evaluator | None
) -> Evaluator:
    def evaluate(context: dict) -> object:
        value = test(context)
        branch = then if value else otherwise
        return branch(context) if branch else value

    return evaluate


def _make_output_writer(evaluate: Evaluator) -> Writer:
    def write(context: dict, buffer: RenderBuffer) -> None:
        buffer.pieces.append(text := evaluate(context))
        buffer.length += len(text)

    return write


def _make_generation_writer(body: Writer) -> Writer:
    def write(context: dict, buffer: RenderBuffer) -> None:
        start = buffer.length
        n_previous_spans = len(buffer.generated)
        body(context, buffer)
        buffer.generated[n_previous_spans:] = [(start, buffer.length)]

    return write


def _chain_writers(writers: Sequence[Writer]) -> Writer:
    def write(context: dict, buffer: RenderBuffer) -> None:
        for writer in writers:
            writer(context, buffer)

    return write
