"""Secret scanning with one automaton for all rules.

The rules' regular expressions are compiled into a single deterministic
automaton by subset construction and minimisation.  It reads each text's bytes
once and tells which rules match.  Only for these is the text read again, to find
the spans: an automaton of the rule's reversed expression marks where matches
start, and one of the rule itself finds where the longest ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import words as W

REPLACEMENT = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression of ASCII characters, and a further check of each match.

    Expressions may use literals, classes, groups, alternatives and the counts
    ?, *, +, {m} and {m,}.  Matches are the leftmost longest ones that do not
    overlap; those that fail `check` are dropped.  A match runs on over what
    `rest` matches after it, if anything.
    """

    kind: str
    pattern: str
    check: Callable[[str], bool] = lambda match: True
    rest: str = ""


def _long_value(match: str) -> bool:
    """True if what is assigned has six characters or more."""
    value = re.split("[:=]", match, maxsplit=1)[1].lstrip(" ")
    return len(value[1:] if value[0] in "\"'" else value) >= 6


def _any_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(_any_case, ("password", "passwd", "secret", "token", "api_?key")))

BASE_RULES = (
    Rule("assign", rf"""({_NAMES})["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", _long_value),
    Rule("access", r"AKIA[A-Z0-9]+", lambda match: len(match) >= 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A private key runs to its END line, however its lines are broken, quoted or escaped; no other line of five dashes may come before.
# Where the END line is missing, header fields and base64 lines belong to the key, the last of which may be short.
_LABEL = r"\x20([A-Z0-9]+\x20)*PRIVATE\x20KEY-----"
_TO_END = rf"((-(-(-(-)?)?)?)?[\x00-\x2c\x2e-\xff])*-{{5,}}END{_LABEL}"
_GAP = r"""(\\[nrt]|[\x09\x0a\x0d\x20\\"'>#,])+"""
_CUT_OFF = rf"({_GAP}[A-Za-z0-9-]+:\x20[\x20-\x5b\x5d-\x7e]*)*({_GAP}[A-Za-z0-9+/=]{{24,}})+({_GAP}[A-Za-z0-9+/=]+)?"

# Published formats of credentials.  Lengths are checked afterwards, which keeps the automaton small.
MORE_RULES = (
    Rule("private_key", rf"-----BEGIN{_LABEL}", rest=f"{_TO_END}|{_CUT_OFF}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", lambda match: len(match) >= 36),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", lambda match: len(match) >= 40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]+", lambda match: len(match) >= 15),
)
RULES = BASE_RULES + MORE_RULES


class _Nfa:
    """Thompson's construction: numbered states with byte-set and empty moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, node: tuple, start: int, backward: bool) -> int:
        """Add `node` after `start`; the state it ends in."""
        kind, body = node[0], node[1]
        if kind == "set":
            end = self.state()
            self.moves[start].append((body, end))
        elif kind == "all":
            end = start
            for part in reversed(body) if backward else body:
                end = self.add(part, end, backward)
        elif kind == "any":
            end = self.state()
            for part in body:
                first = self.state()
                self.empty[start].append(first)
                self.empty[self.add(part, first, backward)].append(end)
        else:
            end, (least, most) = start, node[2]
            for _ in range(least):
                end = self.add(body, end, backward)
            if most is None:
                first = self.state()
                self.empty[end].append(first)
                self.empty[self.add(body, first, backward)].append(first)
                end = first
            for _ in range((most or 0) - least):
                last = self.add(body, end, backward)
                self.empty[end].append(last)
                end = last
        return end


def _parse(pattern: str) -> tuple:
    """The expression as nested tuples."""
    at = 0

    def take(expression: str) -> re.Match | None:
        nonlocal at
        found = re.compile(expression, re.S).match(pattern, at)
        at = found.end() if found else at
        return found

    def character() -> int:
        found = take(r"\\x([0-9a-fA-F]{2})|\\(.)|(.)")
        return int(found[1], 16) if found[1] else ord(found[2] or found[3])

    def item() -> tuple:
        if take(r"\("):
            inner = choice()
            take(r"\)")
            return inner
        if take(r"\["):
            chars: set[int] = set()
            while not take("]"):
                first = character()
                chars.update(range(first, character() + 1) if take("-(?!])") else [first])
            return ("set", frozenset(chars))
        return ("set", frozenset([character()]))

    def sequence() -> tuple:
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            part = item()
            if found := take(r"([?*+])|\{(\d+)(,?)\}"):
                counts = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(found[1]) or (int(found[2]), None if found[3] else int(found[2]))
                part = ("repeat", part, counts)
            parts.append(part)
        return ("all", parts)

    def choice() -> tuple:
        parts = [sequence()]
        while take(r"\|"):
            parts.append(sequence())
        return ("any", parts)

    return choice()


@dataclass(frozen=True)
class Automaton:
    """A minimal deterministic automaton: `classes` maps bytes to columns of `moves`; state 0 is the start.

    `final` has a bit for each pattern that ends in a state.
    """

    classes: bytes
    moves: list[list[int]]
    final: list[int]

    @staticmethod
    def compile(patterns: list[str], anywhere: bool = False, backward: bool = False) -> Automaton:
        """Accept what any pattern matches; `anywhere`: after any prefix."""
        nfa = _Nfa()
        start = nfa.state()
        ends: dict[int, int] = {}
        for number, pattern in enumerate(patterns):
            first = nfa.state()
            nfa.empty[start].append(first)
            ends[nfa.add(_parse(pattern), first, backward)] = 1 << number

        def closed(state: int) -> int:
            """A bit for each state reached from this one by empty moves."""
            todo, found = [state], 1 << state
            while todo:
                for other in nfa.empty[todo.pop()]:
                    if not found >> other & 1:
                        found |= 1 << other
                        todo.append(other)
            return found

        signatures = {}
        classes = bytearray(256)
        sets = {chars for moves in nfa.moves for chars, _ in moves}
        for byte in range(256):
            classes[byte] = signatures.setdefault(tuple(byte in chars for chars in sets), len(signatures))
        sample = [classes.index(k) for k in range(len(signatures))]
        begin = closed(start)
        after = [[reduce(or_, (closed(end) for chars, end in moves if byte in chars), 0) for byte in sample] for moves in nfa.moves]
        numbers, queue, moves, final = {begin: 0}, [begin], [], []
        for states in queue:
            inside = [s for s in range(states.bit_length()) if states >> s & 1]
            final.append(sum(ends.get(s, 0) for s in inside))
            row = []
            for targets in zip([begin if anywhere else 0] * len(sample), *(after[s] for s in inside if nfa.moves[s])):
                target = reduce(or_, targets)
                if target not in numbers:
                    numbers[target] = len(queue)
                    queue.append(target)
                row.append(numbers[target])
            moves.append(row)
        return Automaton(bytes(classes), moves, final)._minimal()

    def _minimal(self) -> Automaton:
        """Merge states that no input tells apart, by refining a partition."""
        part = self.final
        while True:
            seen: dict[tuple, int] = {}
            finer = [seen.setdefault((part[s], *map(part.__getitem__, row)), len(seen)) for s, row in enumerate(self.moves)]
            if len(seen) == len(set(part)):
                break
            part = finer
        first = {p: s for s, p in reversed(list(enumerate(finer)))}
        return Automaton(self.classes, [[finer[t] for t in self.moves[first[p]]] for p in range(len(first))], [self.final[first[p]] for p in range(len(first))])

    def linked(self) -> list:
        """The start state; each state is a list of the states that follow it, by class, and at its end the patterns that end there."""
        rows: list[list] = [[] for _ in self.moves]
        for row, targets, final in zip(rows, self.moves, self.final):
            row.extend(rows[t] for t in targets)
            row.append(final)
        return rows[0]


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        patterns = [rule.pattern for rule in rules]
        self.combined = Automaton.compile(patterns, anywhere=True)
        self.start = self.combined.linked()
        self.forward = [Automaton.compile([f"({rule.pattern})({rule.rest})?" if rule.rest else rule.pattern]) for rule in rules]
        self.backward = [Automaton.compile([p], anywhere=True, backward=True) for p in patterns]

    def matching(self, data: bytes) -> list[int]:
        """The numbers of all rules that match anywhere, from one pass over the bytes."""
        state, found = self.start, 0
        for column in data.translate(self.combined.classes):
            state = state[column]
            if state[-1]:
                found |= state[-1]
        return [k for k in range(len(self.rules)) if found >> k & 1]

    def _spans(self, data: bytes, rule: int) -> Iterator[tuple[int, int]]:
        back, ahead = self.backward[rule], self.forward[rule]
        state, starts = 0, []
        for at, column in enumerate(reversed(data.translate(back.classes)), 1):
            state = back.moves[state][column]
            if back.final[state]:
                starts.append(len(data) - at)
        columns, done = data.translate(ahead.classes), 0
        for start in reversed(starts):
            if start >= done:
                state = 0
                for at in range(start, len(data)):
                    state = ahead.moves[state][columns[at]]
                    if ahead.final[state]:
                        done = at + 1
                    elif all(target == state for target in ahead.moves[state]):
                        break
                yield start, done

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """Start, rule number and end of each match in characters, sorted; null has none."""
        text = text or ""
        data = text.encode()
        found = [(a, k, b) for k in self.matching(data) for a, b in self._spans(data, k) if self.rules[k].check(data[a:b].decode())]
        if len(data) == len(text):
            return sorted(found)
        place = {byte: None for span in found for byte in (span[0], span[2])}
        before = at = 0
        for byte in sorted(place):
            at += len(data[before:byte].decode())
            place[byte], before = at, byte
        return sorted((place[a], k, place[b]) for a, k, b in found)


@cache
def _scanner(rules: int) -> Scanner:
    return Scanner(RULES[:rules])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = _scanner(len(RULES))
    for batch in W.slices(batches, "text"):
        spans = [[{"kind": RULES[k].kind, "start": a, "end": b} for a, k, b in scanner.spans(text)] for text in batch.column("text").to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and secrets: kind, start and end (exclusive) of each, in characters, by start and then by rule.

    Null and empty texts have none; repeated rows give repeated results.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each secret replaced; overlapping ones are replaced together."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], REPLACEMENT]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redacted(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with secrets in the column text replaced."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(len(RULES))
        for batch in W.slices(batches, "text"):
            at = batch.schema.get_field_index("text")
            texts = [text if text is None else redact(text, scanner.spans(text)) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(replace, documents.schema)


def secret_report(found: DataFrame) -> DataFrame:
    """Counts and listings of the spans that `find_secrets` returns.

    spans lists all as kind:start:end, joined by commas; base_sha256 is the
    digest of such a list of the three base kinds alone.
    """
    base = [rule.kind for rule in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole documents table."""
    return secret_report(find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")))
