"""Conversations of any layout as training text with a loss mask, and back.

Sources store chats in many layouts: one message per row, lists of messages,
prompt and response, instruction, input and output.  A record's layout is told
by its fingerprint, a hash of its nested field paths, which selects a mapping to
turns of a role and a text.  Each turn is written between two control strings,
and control strings inside texts are escaped, so the turns can be read back.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Turns:
    """Where a layout keeps turns: a role (a field, or a fixed one after "="), text fields, and the list that holds them, if any."""

    role: str
    texts: tuple[str, ...]
    within: str = ""


@dataclass(frozen=True)
class Layout:
    """A declarative mapping: all field paths of a record, those that may be missing, and its turns in order."""

    fields: tuple[str, ...]
    turns: tuple[Turns, ...]
    optional: tuple[str, ...] = ()


_PAIRS = (("prompt", "completion"), ("prompt", "response"), ("question", "answer"))
LAYOUTS = (
    Layout(("role", "text"), (Turns("role", ("text",)),)),
    Layout(("role", "content"), (Turns("role", ("content",)),)),
    Layout(("messages[].role", "messages[].content"), (Turns("role", ("content",), "messages"),)),
    Layout(("conversations[].from", "conversations[].value"), (Turns("from", ("value",), "conversations"),)),
    Layout(
        ("instruction", "output", "input", "system"),
        (Turns("=system", ("system",)), Turns("=user", ("instruction", "input")), Turns("=assistant", ("output",))),
        ("input", "system"),
    ),
    *(Layout((*pair, "system"), (Turns("=system", ("system",)), Turns("=user", pair[:1]), Turns("=assistant", pair[1:])), ("system",)) for pair in _PAIRS),
)
# Names that some sources give to the usual roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all fields in a parsed record; items of a list share the path of the list and []."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def _mappings() -> dict[str, Layout]:
    found = {}
    for layout in LAYOUTS:
        for n in range(len(layout.optional) + 1):
            for missing in itertools.combinations(layout.optional, n):
                found[fingerprint(set(layout.fields) - set(missing))] = layout
    return found


def turns_of(record: dict, layout: Layout) -> Iterator[tuple[str, str]]:
    """Role and text of each turn; a null text is empty, and a missing field gives no turn."""
    for turns in layout.turns:
        for part in (record[turns.within] or []) if turns.within else [record]:
            texts = [part[name] or "" for name in turns.texts if name in part]
            if texts:
                role = turns.role[1:] if turns.role.startswith("=") else part.get(turns.role) or ""
                yield ROLES.get(role, role), "\n\n".join(t for t in texts if t)


def canonical_turns(records: DataFrame) -> DataFrame:
    """The turns of JSON records: conv_id, turn, part, role, text and fingerprint.

    `records` has conv_id, turn (the record's place in its conversation) and
    record; part numbers the turns of one record.  A record of an unknown layout
    or without valid JSON gives one row with a null part, role and text, whose
    fingerprint tells which mapping is wanted.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mappings = _mappings()
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column("record").to_pylist()):
                try:
                    record = json.loads(text or "null")
                except ValueError:
                    record = None
                mark = fingerprint(field_paths(record))
                if mark in mappings:
                    rows += [(k, part, role, said, mark) for part, (role, said) in enumerate(turns_of(record, mappings[mark]))]
                else:
                    rows.append((k, None, None, None, mark))
            at, *columns = zip(*rows) if rows else [()] * 5
            at = pa.array(at, pa.int64())
            arrays = [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(at), batch.column("turn").take(at), *arrays], ["conv_id", "turn", "part", "role", "text", "fingerprint"])

    rows = records.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "record")
    return rows.mapInArrow(convert, "conv_id long, turn long, part long, role string, text string, fingerprint string")


def escape(text: str) -> str:
    """Put one more backslash between each "<" and "|" that only backslashes part, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: DataFrame) -> DataFrame:
    """Add to each turn its training text, formatted, and the loss mask in it: loss_start and loss_end.

    The mask covers what the assistant says, and is empty in other turns.  A
    conversation's training text is that of its turns in order.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, ends = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                head = f"{START}{escape(role or '').replace('\n', ' ')}\n"
                body = escape(text or "")
                texts.append(f"{head}{body}{END}\n")
                starts.append(len(head))
                ends.append(len(head) + (len(body) if role == "assistant" else 0))
            more = [pa.array(texts, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "formatted", "loss_start", "loss_end"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in turns.schema)
    return turns.mapInArrow(write, f"{schema}, formatted string, loss_start long, loss_end long")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one turn's training text."""
    role, _, text = formatted.removeprefix(START).removesuffix(f"{END}\n").partition("\n")
    return unescape(role), unescape(text)


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """What the training text of each conversation says when it is read back.

    Turns follow each other by turn and part; ties go by role and text.
    turns_sha256 covers role, line feed, text, line feed of each turn;
    loss_sha256 all text under the loss mask.  A conversation passes through its
    task turn by turn, so its length does not matter.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        row: list = []

        def batch_of(rows: list[list]) -> pa.RecordBatch:
            rows = [[r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows]
            return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names]))

        for batch in batches:
            done = []
            for conv_id, formatted, start, end in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if not row or row[0] != conv_id:
                    done += [row] if row else []
                    row = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(formatted)
                learned = unescape(formatted[start:end])
                row[1] += 1
                row[2].update(f"{role}\n{text}\n".encode())
                row[3] += len(learned)
                row[4].update(learned.encode())
                row[5] += len(formatted)
            yield batch_of(done)
        if row:
            yield batch_of([row])

    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "role", "text").select("conv_id", "formatted", "loss_start", "loss_end")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_rows(conversations: DataFrame) -> DataFrame:
    """Format conversations stored as a row per turn (conv_id, turn, role, text) and read them back."""
    record = F.to_json(F.struct(F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")), {"ignoreNullFields": "false"})
    return conversation_digests(render(canonical_turns(conversations.select("conv_id", "turn", record.alias("record")))))
