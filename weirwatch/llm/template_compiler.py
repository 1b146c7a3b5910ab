"""Compile a chat template's syntax tree into Python closures.

A template must have exactly one top-level loop over `messages`. Variables assigned inside a loop
are scoped to that iteration. Each message therefore renders independently, so a very long
conversation can be split into chunks and rendered by different tasks.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from weirwatch.llm import template_syntax as syntax
from weirwatch.llm.template_syntax import TemplateError, as_text

Scope = dict[str, Any]


class RenderBuffer:
    """Buffer for rendered text and the code-point spans covered by the loss mask."""

    def __init__(self):
        self.spans: list[tuple[int, int]] = []
        self.length = 0
        self._pieces: list[str] = []

    @property
    def text(self) -> str:
        """The text written so far."""
        return "".join(self._pieces)

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self._pieces.append(text)
        self.length += len(text)


RenderStep = Callable[[Scope, RenderBuffer], None]


class Template:
    """A compiled template. `constants`, such as special tokens, are inlined at compile time."""

    def __init__(self, source: str, constants: Mapping[str, Any] | None = None):
        self._constants = dict(constants or {})
        body = syntax.fold_constants(syntax.parse(source), self._constants)
        loop_indices = [
            index
            for index, statement in enumerate(body)
            if isinstance(statement, syntax.For)
            and isinstance(statement.items, syntax.Name)
            and statement.items.name == "messages"
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs one loop over 'messages' at its top level."
            )
        [index], defined_names = loop_indices, set(self._constants)
        self._head = _compile_block(body[:index], defined_names)
        self._turns = _compile_loop(body[index], defined_names)
        self._tail = _compile_block(body[index + 1 :], defined_names)

    def render(
        self, messages: list[dict], start_index: int = 0, total_turns: int | None = None
    ) -> RenderBuffer:
        """Render a conversation, or a chunk starting at turn `start_index` of `total_turns`."""
        total_turns = len(messages) if total_turns is None else total_turns
        scope = dict(self._constants)
        output = RenderBuffer()
        self._head(scope, output if start_index == 0 else RenderBuffer())
        self._turns(scope, output, messages, start_index, total_turns)
        if start_index + len(messages) == total_turns:
            self._tail(scope, output)
        return output


def _compile_block(body: list[syntax.Statement], defined_names: set[str]) -> RenderStep:
    steps = [_compile_statement(statement, defined_names) for statement in body]

    def render_block(scope: Scope, output: RenderBuffer) -> None:
        for step in steps:
            step(scope, output)

    return steps[0] if len(steps) == 1 else render_block


def _compile_statement(
    statement: syntax.Statement, defined_names: set[str]
) -> RenderStep:
    match statement:
        case syntax.Emit(syntax.Constant(value)):
            text = as_text(value)
            return lambda scope, output: output.write(text)
        case syntax.Emit(expression):
            value = _expression(expression, defined_names)
            return lambda scope, output: output.write(as_text(value(scope)))
        case syntax.Assign(name, expression):
            value = _expression(expression, defined_names)
            defined_names.add(name)
            return lambda scope, output: scope.update({name: value(scope)})
        case syntax.If(condition, then_body, else_body):
            predicate = _expression(condition, defined_names)
            then_step = _compile_block(then_body, defined_names)
            else_step = _compile_block(else_body, defined_names)
            return lambda scope, output: (then_step if predicate(scope) else else_step)(
                scope, output
            )
        case syntax.For(_, expression, _):
            get_items = _expression(expression, defined_names)
            render_loop = _compile_loop(statement, defined_names)
            return lambda scope, output: render_loop(
                scope, output, items := get_items(scope), 0, len(items)
            )
        case syntax.Generation(body):
            return _compile_generation(_compile_block(body, defined_names))


def _compile_generation(render_body: RenderStep) -> RenderStep:
    def render_generation(scope: Scope, output: RenderBuffer) -> None:
        start = output.length
        num_prior_spans = len(output.spans)
        render_body(scope, output)
        output.spans[num_prior_spans:] = (
            [(start, output.length)] if output.length > start else []
        )

    return render_generation


def _compile_loop(loop: syntax.For, defined_names: set[str]) -> Callable[..., None]:
    loop_var = loop.name
    render_body = _compile_block(loop.body, defined_names | {loop.name, "loop"})

    def render_loop(
        scope: Scope,
        output: RenderBuffer,
        items: Iterable,
        start_index: int,
        total_items: int,
    ) -> None:
        for index, item in enumerate(items, start_index):
            loop_context = {"index0": index, "index": index + 1, "length": total_items}
            loop_context |= {"first": index == 0, "last": index == total_items - 1}
            render_body(scope | {loop_var: item, "loop": loop_context}, output)

    return render_loop


def _expression(
    expression: syntax.Expression, defined_names: set[str]
) -> Callable[[Scope], Any]:
    match expression:
        case syntax.Constant(value):
            return lambda scope: value
        case syntax.Name(name):
            if name not in defined_names:
                raise TemplateError(f"The name '{name}' is not known here.")
            return lambda scope: scope.get(name)
        case syntax.Conditional():
            predicate, then_fn, else_fn = (
                _expression(child, defined_names) for child in expression
            )
            return lambda scope: then_fn(scope) if predicate(scope) else else_fn(scope)
        case syntax.Apply(function, operands):
            operand_fns = [_expression(operand, defined_names) for operand in operands]
            return lambda scope: function(*[value(scope) for value in operand_fns])
