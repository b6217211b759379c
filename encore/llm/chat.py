"""Conversations formatted by a compiled, sandboxed template.

A template is parsed into a syntax tree, constant parts are folded, and the rest becomes
Python closures (:func:`compile_template`).  It knows

* ``{{ expression }}``: names, fields, literals, comparisons, ``and``/``or``/``not``, ``+``
  and filters (``value | escape``); nothing else, so no calls and no access to Python;
* ``{% for name in expression %} ... {% endfor %}``;
* ``{% if expression %} ... {% else %} ... {% endif %}``;
* ``{% generation %} ... {% endgeneration %}``: text a model learns to write.

Control strings inside texts get a backslash behind their first character, one more than
they had, so the output can be read back exactly (:func:`read_turns`).

Turns are ordered by number, ties by role and text, nulls first; repeated rows are turns of
their own.  Null roles and texts count as empty.  A conversation becomes one text, so its
turns meet in one task.  An empty table gives no rows.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

TEMPLATE = (
    "{% for turn in turns %}<s>{{ turn.role | escape }}[INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}[/INST]</s>{% endfor %}")

# The strings that mark turns: <s>, </s>, [INST] and [/INST].
PLAIN = re.compile(r"<(?=\\*/?s>)|\[(?=\\*/?INST\])")
ESCAPED = re.compile(r"<\\(?=\\*/?s>)|\[\\(?=\\*/?INST\])")
TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with its control strings broken up."""
    return PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return ESCAPED.sub(lambda m: m[0][0], text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class Constant:
    """A folded value; called like any other compiled expression."""

    def __init__(self, value):
        self.value = value

    def __call__(self, names: dict):
        return self.value


def _fold(function: Callable, *parts: Callable) -> Callable:
    """``function`` of the values of ``parts``, worked out now if all are constant."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*(p.value for p in parts)))
    return lambda names: function(*(p(names) for p in parts))


def _expression(node: ast.expr) -> Callable:
    match node:
        case ast.Constant(value=value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=owner, attr=field):
            return _fold(lambda value: value[field], _expression(owner))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _fold(FILTERS[name], _expression(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _fold(lambda a, b: a + b, _expression(left), _expression(right))
        case ast.Compare(left=left, ops=[ast.Eq()], comparators=[right]):
            return _fold(lambda a, b: a == b, _expression(left), _expression(right))
        case ast.Compare(left=left, ops=[ast.NotEq()], comparators=[right]):
            return _fold(lambda a, b: a != b, _expression(left), _expression(right))
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            return _fold(lambda a: not a, _expression(operand))
        case ast.BoolOp(op=op, values=values):
            return _fold(lambda *v: all(v) if isinstance(op, ast.And) else any(v),
                         *map(_expression, values))
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


class Output:
    """Text being written and the stretches of it that a model learns to write."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.learned: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _text(part: Callable) -> Callable:
    if isinstance(part, Constant):
        text = str(part.value)
        return lambda names, out: out.write(text)
    return lambda names, out: out.write(str(part(names)))


def _all(steps: list[Callable]) -> Callable:
    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)
    return run


def _loop(name: str, items: Callable, body: Callable) -> Callable:
    def run(names: dict, out: Output) -> None:
        for item in items(names):
            body({**names, name: item}, out)
    return run


def _choice(condition: Callable, then: Callable, other: Callable) -> Callable:
    if isinstance(condition, Constant):
        return then if condition.value else other
    return lambda names, out: (then if condition(names) else other)(names, out)


def _learned(body: Callable) -> Callable:
    def run(names: dict, out: Output) -> None:
        start = out.length
        body(names, out)
        out.learned.append((start, out.length))
    return run


@lru_cache(maxsize=16)
def compile_template(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """Function from named values to the text and the stretches under the loss mask."""
    pieces = iter(re.split(r"({{.*?}}|{%.*?%})", template, flags=re.DOTALL))

    def parse(text: str) -> Callable:
        return _expression(ast.parse(text.strip(), mode="eval").body)

    def block(*ends: str) -> tuple[Callable, str]:
        steps = []
        for piece in pieces:
            if piece.startswith("{{"):
                steps.append(_text(parse(piece[2:-2])))
            elif piece.startswith("{%"):
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return _all(steps), word
                if word == "for":
                    name, _, items = rest.partition(" in ")
                    steps.append(_loop(name.strip(), parse(items), block("endfor")[0]))
                elif word == "if":
                    then, end = block("else", "endif")
                    other = block("endif")[0] if end == "else" else _all([])
                    steps.append(_choice(parse(rest), then, other))
                elif word == "generation":
                    steps.append(_learned(block("endgeneration")[0]))
                else:
                    raise ValueError(f"unknown tag {piece}")
            elif piece:
                steps.append(_text(Constant(piece)))
        if ends:
            raise ValueError(f"missing {' or '.join(ends)}")
        return _all(steps), ""

    body = block()[0]

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body(names, out)
        return "".join(out.parts), out.learned

    return render


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts read back from text that the default template wrote."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)]


def format_conversations(turns: DataFrame, template: str = TEMPLATE, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """``id_col, formatted, learned`` of every conversation.

    ``learned`` lists start and end of each stretch under the loss mask, in characters.
    """
    compile_template(template)  # errors show before any task starts
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            done = [render({"turns": t}) for t in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("id"), "formatted": pa.array([t for t, _ in done], pa.string()),
                "learned": pa.array([[list(s) for s in spans] for _, spans in done],
                                    pa.list_(pa.list_(pa.int64())))})

    kind = whole.schema["id"].dataType.simpleString()
    return whole.mapInArrow(write, f"`{id_col}` {kind}, formatted string, learned array<array<long>>")


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Digests of the turns and of the learned text, read back from formatted conversations."""


    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [read_turns(t) for t in texts]
            learned = ["".join(unescape(t[a:b]) for a, b in spans)
                       for t, spans in zip(texts, batch.column("learned").to_pylist())]
            digest = lambda text: sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(id_col), "n_turns": pa.array([len(t) for t in turns], pa.int64()),
                "turns_sha256": pa.array([digest("".join(f"{r}\n{x}\n" for r, x in t)) for t in turns], pa.string()),
                "loss_chars": pa.array([len(t) for t in learned], pa.int64()),
                "loss_sha256": pa.array([digest(t) for t in learned], pa.string()),
                "formatted_chars": pa.array([len(t) for t in texts], pa.int64())})

    kind = formatted.schema[id_col].dataType.simpleString()
    return formatted.mapInArrow(read, f"`{id_col}` {kind}, n_turns long, turns_sha256 string, "
                                      "loss_chars long, loss_sha256 string, formatted_chars long")
