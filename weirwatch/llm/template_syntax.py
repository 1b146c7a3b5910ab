"""Parser and constant folding for the chat template language.

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for name in expression %} ... {% endfor %}
    {% generation %} text under the loss mask {% endgeneration %}

A minus inside a tag delimiter, as in `{%-` or `-}}`, strips the whitespace on that side. Expressions
support literals, lists, `a.b`, `a[b]`, `a | filter`, `a if b else c` and the operators below.

Sandboxing relies on this restricted grammar: there are no function calls, and `a.b` looks up a key,
never a Python attribute.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

MAX_VALUE_LENGTH = 1 << 28


class TemplateError(ValueError):
    """Raised when a template is malformed or performs an unsupported operation."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Apply(NamedTuple):
    function: Callable
    operands: tuple


class Conditional(NamedTuple):
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


class Emit(NamedTuple):
    value: "Expression"


class Assign(NamedTuple):
    name: str
    value: "Expression"


class If(NamedTuple):
    test: "Expression"
    then: list
    otherwise: list


class For(NamedTuple):
    name: str
    items: "Expression"
    body: list


class Generation(NamedTuple):
    body: list


Expression = Constant | Name | Apply | Conditional
Statement = Emit | Assign | If | For | Generation


def as_text(value: Any) -> str:
    """Render a value as text. `none`, and therefore a missing key, renders as an empty string."""
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    return container.get(key) if isinstance(container, dict) else container[key]


def _add(left: Any, right: Any) -> Any:
    if isinstance(left, str | list) and len(left) + len(right) > MAX_VALUE_LENGTH:
        raise TemplateError("The template builds a value that is too long.")
    return left + right


FILTERS = {
    "capitalize": str.capitalize,
    "length": len,
    "lower": str.lower,
    "trim": str.strip,
    "upper": str.upper,
}
# Operator -> (precedence, function). `and` and `or` are parsed as conditionals so they short-circuit.
OPERATORS = {
    "or": (1, None),
    "and": (2, None),
    "==": (4, operator.eq),
    "!=": (4, operator.ne),
    "<": (4, operator.lt),
    "<=": (4, operator.le),
    ">": (4, operator.gt),
    ">=": (4, operator.ge),
    "in": (4, lambda item, items: item in items),
    "not in": (4, lambda item, items: item not in items),
    "+": (5, _add),
    "-": (5, operator.sub),
    "~": (6, lambda left, right: _add(as_text(left), as_text(right))),
    "%": (7, lambda left, right: operator.index(left) % right),
}
NOT_PRECEDENCE = 3
KEYWORD_VALUES = {"true": True, "false": False, "none": None}

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(
    rf"{_STRING_PATTERN}|not in\b|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII
)


def parse(source: str) -> list[Statement]:
    """Parse a template into a syntax tree."""
    parts = _TAG_PATTERN.split(source)
    for i in range(1, len(parts), 2):
        if parts[i][2] == "-":
            parts[i - 1] = parts[i - 1].rstrip()
        if parts[i][-3] == "-":
            parts[i + 1] = parts[i + 1].lstrip()
    if any(re.search(r"\{[{%#]", text) for text in parts[::2]):
        raise TemplateError("A tag is never closed.")
    return _parse_block(deque(parts))[0]


def fold_constants(
    body: list[Statement], constants: Mapping[str, Any]
) -> list[Statement]:
    """Evaluate expressions that depend only on literals and `constants`, and merge adjacent text."""
    return _fold_block(body, dict(constants))


class _TagParser:
    """Recursive descent parser for the tokens of a single tag."""

    def __init__(self, tag: str):
        self._tag = tag
        self._tokens = deque(
            _TOKEN_PATTERN.findall(tag[2:-2].removeprefix("-").removesuffix("-"))
        )

    def accept(self, token: str) -> bool:
        matched = bool(self._tokens) and self._tokens[0] == token
        if matched:
            self._tokens.popleft()
        return matched

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.error(f"Expected '{token}'")

    def name(self) -> str:
        if not self._tokens or not self._tokens[0].isidentifier():
            raise self.error("Expected a name")
        return self._tokens.popleft()

    def close(self) -> None:
        if self._tokens:
            raise self.error(f"Unexpected '{self._tokens[0]}'")

    def rest(self) -> Expression:
        """Parse the rest of the tag as a single expression."""
        value = self._expression()
        self.close()
        return value

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in {self._tag}")

    def _expression(self) -> Expression:
        value = self._operation(1)
        if not self.accept("if"):
            return value
        test = self._operation(1)
        return Conditional(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _operation(self, min_precedence: int) -> Expression:
        if self.accept("not"):
            left = Apply(operator.not_, (self._operation(NOT_PRECEDENCE),))
        else:
            left = self._operand()
        while (
            self._tokens and OPERATORS.get(self._tokens[0], (0,))[0] >= min_precedence
        ):
            symbol = self._tokens.popleft()
            precedence, function = OPERATORS[symbol]
            right = self._operation(precedence + 1)
            if function:
                left = Apply(function, (left, right))
            else:
                left = (
                    Conditional(left, right, left)
                    if symbol == "and"
                    else Conditional(left, left, right)
                )
        return left

    def _operand(self) -> Expression:
        value = self._atom()
        while True:
            if self.accept("."):
                value = Apply(_get_item, (value, Constant(self.name())))
            elif self.accept("["):
                value = Apply(_get_item, (value, self._expression()))
                self.expect("]")
            elif self.accept("|"):
                if (name := self.name()) not in FILTERS:
                    raise self.error(f"Unknown filter '{name}'")
                value = Apply(FILTERS[name], (value,))
            else:
                return value

    def _atom(self) -> Expression:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            items = []
            while not self.accept("]"):
                if items:
                    self.expect(",")
                items.append(self._expression())
            return Apply(lambda *values: list(values), tuple(items))
        if self.accept("-"):
            return Apply(operator.neg, (self._atom(),))
        if self._tokens and re.fullmatch(
            rf"{_STRING_PATTERN}|0|[1-9][0-9]*", self._tokens[0], re.DOTALL
        ):
            return Constant(
                ast.literal_eval(self._tokens.popleft().replace("\n", r"\n"))
            )
        name = self.name()
        return Constant(KEYWORD_VALUES[name]) if name in KEYWORD_VALUES else Name(name)


def _parse_block(
    parts: deque[str], *end_keywords: str
) -> tuple[list[Statement], str, _TagParser | None]:
    """Parse up to one of `end_keywords`. Return the statements, that keyword and its tag's parser."""
    body = []
    while parts:
        part = parts.popleft()
        if part.startswith("{{"):
            body.append(Emit(_TagParser(part).rest()))
        elif part.startswith("{%"):
            tag = _TagParser(part)
            if (keyword := tag.name()) in end_keywords:
                return body, keyword, tag
            body.append(_parse_statement(keyword, tag, parts))
        elif not part.startswith("{#"):
            body.append(Emit(Constant(part)))
    if end_keywords:
        raise TemplateError(f"The template ends before its '{end_keywords[-1]}'.")
    return body, "", None


def _parse_closed_block(parts: deque[str], end_keyword: str) -> list[Statement]:
    body, _, tag = _parse_block(parts, end_keyword)
    tag.close()
    return body


def _parse_statement(keyword: str, tag: _TagParser, parts: deque[str]) -> Statement:
    match keyword:
        case "if":
            test = tag.rest()
            then, end_keyword, end_tag = _parse_block(parts, "elif", "else", "endif")
            if end_keyword == "elif":
                return If(test, then, [_parse_statement("if", end_tag, parts)])
            end_tag.close()
            return If(
                test,
                then,
                _parse_closed_block(parts, "endif") if end_keyword == "else" else [],
            )
        case "for":
            name = tag.name()
            tag.expect("in")
            return For(name, tag.rest(), _parse_closed_block(parts, "endfor"))
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assign(name, tag.rest())
        case "generation":
            tag.close()
            return Generation(_parse_closed_block(parts, "endgeneration"))
    raise tag.error(f"Unexpected '{keyword}'")


def _fold_block(body: list[Statement], constants: dict[str, Any]) -> list[Statement]:
    folded = []
    for statement in body:
        for result in _constant_fold_statement(statement, constants):
            match folded[-1:], result:
                case _, Emit(Constant("")):
                    pass
                case [Emit(Constant(previous_text))], Emit(Constant(text)):
                    folded[-1] = Emit(Constant(as_text(previous_text) + as_text(text)))
                case _:
                    folded.append(result)
    return folded


def _constant_fold_statement(
    statement: Statement, constants: dict[str, Any]
) -> list[Statement]:
    """Constant-fold a statement, updating `constants` in place to the values known after it."""
    match statement:
        case Emit(value):
            return [Emit(_constant_fold_expression(value, constants))]
        case Generation(body):
            return [Generation(_fold_block(body, constants))]
        case Assign(name, value):
            value = _constant_fold_expression(value, constants)
            constants.pop(name, None)
            if isinstance(value, Constant):
                constants[name] = value.value
            return [Assign(name, value)]
        case For(name, items, body):
            loop_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            return [
                For(
                    name,
                    _constant_fold_expression(items, constants),
                    _fold_block(body, loop_constants),
                )
            ]
        case If(test, then, otherwise):
            test = _constant_fold_expression(test, constants)
            if isinstance(test, Constant):
                return _fold_block(then if test.value else otherwise, constants)
            branch_scopes = dict(constants), dict(constants)
            folded = If(
                test,
                _fold_block(then, branch_scopes[0]),
                _fold_block(otherwise, branch_scopes[1]),
            )
            for name, value in list(constants.items()):
                if not all(
                    name in scope and scope[name] is value for scope in branch_scopes
                ):
                    del constants[name]
            return [folded]


def _constant_fold_expression(
    expression: Expression, constants: Mapping[str, Any]
) -> Expression:
    match expression:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Conditional(test, then, otherwise):
            test = _constant_fold_expression(test, constants)
            if isinstance(test, Constant):
                return _constant_fold_expression(
                    then if test.value else otherwise, constants
                )
            return Conditional(
                test,
                _constant_fold_expression(then, constants),
                _constant_fold_expression(otherwise, constants),
            )
        case Apply(function, operands):
            operands = tuple(
                _constant_fold_expression(operand, constants) for operand in operands
            )
            if not all(isinstance(operand, Constant) for operand in operands):
                return Apply(function, operands)
            try:
                return Constant(function(*(operand.value for operand in operands)))
            except (TypeError, LookupError, ArithmeticError) as error:
                raise TemplateError(f"A constant expression fails: {error}") from error
    return expression
