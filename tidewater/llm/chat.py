"""Chat formatting: a small sandboxed template language compiled to Python closures.

Templates mix text with ``{{ expression }}`` and the blocks ``{% for x in xs %}``,
``{% if %} / {% elif %} / {% else %}`` and ``{% generation %}``; each block ends in
``{% end... %}``.  Expressions know strings, numbers, ``true``, ``false``, ``none``,
fields (``turn.role``), ``+``, ``==``, ``!=``, ``in``, ``not``, ``and``, ``or``,
brackets and the filters ``escape`` and ``trim``.  They read only the values
passed in and call nothing else.  What a generation block writes is marked as
text to learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.llm.work import bound_batches

#: Strings that mark turns; inside texts they are escaped.
CONTROLS = ("</s>", "[INST]", "[/INST]", "[BOT]", "[ROLE]", "[TEXT]", "[/TEXT]")
CHAT_TEMPLATE = (
    '{% for turn in turns %}'
    '{% if turn.role == "user" %}[INST]{{ turn.text | escape }}[/INST]'
    '{% elif turn.role == "assistant" %}[BOT]{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>'
    '{% else %}[ROLE]{{ turn.role | escape }}[TEXT]{{ turn.text | escape }}[/TEXT]{% endif %}'
    '{% endfor %}')
PART_CHARS = 4_000_000

_CONTROL = re.compile("|".join(re.escape(c) for c in CONTROLS))
_TURN = re.compile(r"\[INST\](.*?)\[/INST\]|\[BOT\](.*?)</s>|\[ROLE\](.*?)\[TEXT\](.*?)\[/TEXT\]", re.S)
_TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[+.|()]))""")
_WORDS = {"true": True, "false": False, "none": None}


def escape(text: object) -> str:
    """Double each backslash and break each control string with one after its first character."""
    text = "" if text is None else str(text)
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable[[object], str]] = {"escape": escape, "trim": lambda v: str(v or "").strip()}


@dataclass
class Output:
    """Written text and the character ranges that generation blocks wrote."""
    parts: list[str] = field(default_factory=list)
    length: int = 0
    learned: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# Syntax tree: ("value", x), ("name", n), ("field", node, n), ("filter", node, n), ("not", node), (operator, a, b);
# blocks: ("text", s), ("print", node), ("if", [(node, body)...]), ("for", name, node, body), ("learn", body).
OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in b}


class _Expression:
    """Parses one expression by precedence: or, and, not, comparison, +, filters and fields."""

    def __init__(self, source: str) -> None:
        self.items, at, source = [], 0, source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise ValueError(f"unexpected character in expression: {source[at:]!r}")
            self.items.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        self.tree = self.either()
        if self.items:
            raise ValueError(f"unexpected {self.items[0][1]!r} in expression: {source!r}")

    def take(self, *wanted: str) -> str | None:
        return self.items.pop(0)[1] if self.items and self.items[0][0] != 1 and self.items[0][1] in wanted else None

    def chain(self, lower: Callable, *operators: str) -> tuple:
        node = lower()
        while op := self.take(*operators):
            node = (op, node, lower())
        return node

    def either(self) -> tuple:
        return self.chain(lambda: self.chain(self.negated, "and"), "or")

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.chain(lambda: self.chain(self.piped, "+"), "==", "!=", "in")

    def name(self) -> str:
        if not self.items or self.items[0][0] != 3:
            raise ValueError("a name is missing in an expression")
        return self.items.pop(0)[1]

    def piped(self) -> tuple:
        node = self.single()
        while op := self.take(".", "|"):
            node = ("field" if op == "." else "filter", node, self.name())
            if op == "|" and node[2] not in FILTERS:
                raise ValueError(f"unknown filter {node[2]!r}")
        return node

    def single(self) -> tuple:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise ValueError("a bracket is not closed")
            return node
        if self.items and self.items[0][0] in (1, 2):
            kind, value = self.items.pop(0)
            return ("value", value[1:-1] if kind == 1 else int(value))
        name = self.name()
        return ("value", _WORDS[name]) if name in _WORDS else ("name", name)


def parse(source: str) -> list[tuple]:
    """Syntax tree of a template; raises ValueError where it is malformed."""
    pieces = [p for p in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S) if p]

    def body(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                nodes.append(("print", _Expression(piece[2:-2]).tree))
            elif piece.startswith("{%"):
                tag = piece[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return nodes, tag
                if word == "for" and (m := re.fullmatch(r"(\w+) in (.+)", rest, re.S)):
                    nodes.append(("for", m[1], _Expression(m[2]).tree, body("endfor")[0]))
                elif word == "generation":
                    nodes.append(("learn", body("endgeneration")[0]))
                elif word == "if":
                    cases, test = [], _Expression(rest).tree
                    while True:
                        inside, end = body("elif", "else", "endif")
                        cases.append((test, inside))
                        if end == "endif":
                            break
                        test = _Expression(end[4:]).tree if end.startswith("elif") else ("value", True)
                    nodes.append(("if", cases))
                else:
                    raise ValueError(f"unexpected block: {tag!r}")
            else:
                nodes.append(("text", piece))
        if ends:
            raise ValueError(f"missing {ends[-1]!r}")
        return nodes, ""

    return body()[0]


def fold(node: tuple) -> tuple:
    """Replace an expression whose parts are constant by its value."""
    kind = node[0]
    if kind in ("value", "name"):
        return node
    if kind in ("field", "filter"):
        inner = fold(node[1])
        return ("value", FILTERS[node[2]](inner[1])) if kind == "filter" and inner[0] == "value" else (kind, inner, node[2])
    parts = [fold(p) for p in node[1:]]
    if all(p[0] == "value" for p in parts):
        return ("value", evaluator((kind, *parts))({}))
    return (kind, *parts)


def fold_body(nodes: list[tuple]) -> list[tuple]:
    """Fold constants in blocks: print known values as text, drop cases that can't be, join neighbouring text."""
    out: list[tuple] = []
    for node in nodes:
        kind = node[0]
        if kind == "print":
            value = fold(node[1])
            made = [("text", _shown(value[1]))] if value[0] == "value" else [("print", value)]
        elif kind == "for":
            made = [("for", node[1], fold(node[2]), fold_body(node[3]))]
        elif kind == "learn":
            made = [("learn", fold_body(node[1]))]
        elif kind == "if":
            cases = []
            for test, inside in node[1]:
                test = fold(test)
                if test[0] != "value" or test[1]:
                    cases.append((test, fold_body(inside)))
                if test[0] == "value" and test[1]:
                    break
            sure = cases and cases[0][0][0] == "value"
            made = cases[0][1] if sure else [("if", cases)] if cases else []
        else:
            made = [node]
        for m in made:
            if m[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + m[1])
            else:
                out.append(m)
    return out


def _shown(value: object) -> str:
    return "" if value is None else str(value)


def evaluator(node: tuple) -> Callable[[dict], object]:
    """A closure that computes an expression from named values."""
    kind = node[0]
    if kind == "value":
        return lambda env, v=node[1]: v
    if kind == "name":
        return lambda env, n=node[1]: env.get(n)
    first = evaluator(node[1])
    if kind == "field":
        return lambda env, n=node[2]: v.get(n) if isinstance(v := first(env), dict) else None
    if kind == "filter":
        return lambda env, f=FILTERS[node[2]]: f(first(env))
    if kind == "not":
        return lambda env: not first(env)
    second = evaluator(node[2])
    if kind == "and":
        return lambda env: first(env) and second(env)
    if kind == "or":
        return lambda env: first(env) or second(env)
    return lambda env, f=OPERATORS[kind]: f(first(env), second(env))


def writer(nodes: list[tuple]) -> Callable[[dict, Output], None]:
    """A closure that writes a body."""
    steps = [_step(n) for n in nodes]

    def run(env: dict, out: Output) -> None:
        for step in steps:
            step(env, out)

    return run


def _step(node: tuple) -> Callable[[dict, Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda env, out: out.write(node[1])
    if kind == "print":
        value = evaluator(node[1])
        return lambda env, out: out.write(_shown(value(env)))
    if kind == "if":
        cases = [(evaluator(test), writer(inside)) for test, inside in node[1]]

        def choose(env: dict, out: Output) -> None:
            for test, inside in cases:
                if test(env):
                    return inside(env, out)

        return choose
    if kind == "learn":
        inside = writer(node[1])

        def learn(env: dict, out: Output) -> None:
            start = out.length
            inside(env, out)
            out.learned.append((start, out.length))

        return learn
    name, items, inside = node[1], evaluator(node[2]), writer(node[3])

    def loop(env: dict, out: Output) -> None:
        for item in items(env) or ():
            inside(env | {name: item}, out)

    return loop


def compile_template(source: str) -> Callable[..., Output]:
    """Compile a template to a function of named values that returns its ``Output``."""
    run = writer(fold_body(parse(source)))

    def render(**values: object) -> Output:
        out = Output()
        run(values, out)
        return out

    return render


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby((row for b in batches for row in b.to_pylist()), key=lambda row: row["conv_id"])


def _parts(turns: Iterator[dict], part_chars: int) -> Iterator[list[dict]]:
    part, size = [], 0
    for turn in turns:
        part.append(turn)
        size += len(turn["text"] or "")
        if size >= part_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text), its rows by turn.

    Returns ``conv_id``, ``part``, ``formatted`` and ``learned`` (character ranges
    to learn from).  Rows stream through sorted partitions, and a conversation
    beyond ``part_chars`` continues in further parts (``part`` in the template
    tells which), so none is ever held whole.  Null roles and texts count as
    empty, a null turn comes first, repeated rows stay, and equal turns are
    ordered by role and text.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, part int, formatted string, learned array<struct<start:long,end:long>>"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    bound_batches(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render, rows, size = compile_template(template), [], 0
        for conv_id, own in _by_conversation(batches):
            for n, part in enumerate(_parts(own, part_chars)):
                out = render(turns=part, part=n)
                rows.append({"conv_id": conv_id, "part": n, "formatted": "".join(out.parts),
                             "learned": [{"start": a, "end": b} for a, b in out.learned]})
                size += out.length
                if size >= part_chars:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, schema)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in text that ``CHAT_TEMPLATE`` rendered."""
    for m in _TURN.finditer(formatted):
        if m[1] is not None:
            yield "user", unescape(m[1])
        elif m[2] is not None:
            yield "assistant", unescape(m[2])
        else:
            yield unescape(m[3]), unescape(m[4])


def formatting_report(turns: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its rendered text: digests of turns and learned text."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv_id, parts in _by_conversation(batches):  # the parts of a conversation follow each other
            every, learned, count, chars, total = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for part in parts:
                text = part["formatted"]
                total += len(text)
                for role, said in read_turns(text):
                    every.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    count += 1
                for span in part["learned"]:
                    said = unescape(text[span["start"]:span["end"]])
                    learned.update(said.encode("utf-8", "surrogatepass"))
                    chars += len(said)
            rows.append({"conv_id": conv_id, "n_turns": count, "turns_sha256": every.hexdigest(), "loss_chars": chars,
                         "loss_sha256": learned.hexdigest(), "formatted_chars": total})
            if len(rows) >= 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return format_conversations(turns).mapInArrow(run, schema)
