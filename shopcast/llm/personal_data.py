"""Finding personal data by anchors: an automaton finds cues, local parsers expand them.

One Aho-Corasick automaton walks over each text and stops at at-signs, digits, plus signs
before digits, URL schemes and words that announce an account. At each stop a parser for that
kind grows the match to both sides and checks its boundaries and check digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The kinds of spans, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")

#: Words that announce an account number, in lower case.
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#:@]+:[^\s/?#@]+@[A-Za-z0-9.-]+")
_ACCOUNT = re.compile(
    r"(?:[ ]?(?:no|nr|number|nummer|num))?[ .:#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9]{8,17})(?![A-Za-z0-9])",
    re.IGNORECASE,
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def with_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with a column `spans`: the kind, start and end of all personal data in `text`.

    Places count characters from 0, ends are exclusive. Spans are sorted by start, then in the
    order of KINDS; those of one kind don't overlap, those of different kinds may. NULL and empty
    texts have none. Other columns are kept; one named `spans` is replaced.
    """
    docs = docs.drop("spans")
    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
    schema = T.StructType([*docs.schema.fields]).add("spans", T.ArrayType(span))
    arrow_span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PersonalDataFinder()
        for batch in batches:
            found = [[s._asdict() for s in finder.spans(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow_span)], names=schema.names)

    return docs.mapInArrow(find, schema)


def span_text(spans: str = "spans"):
    """A column of spans written as kind:start:end and joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


class PersonalDataFinder:
    def __init__(self) -> None:
        self.anchors = ahocorasick.Automaton()
        for digit in "0123456789":
            self.anchors.add_word(digit, ("number", 1))
            self.anchors.add_word("+" + digit, ("phone", 2))
        self.anchors.add_word("@", ("email", 1))
        self.anchors.add_word("://", ("login", 3))
        for cue in ACCOUNT_CUES:
            for form in {cue, cue.upper(), cue.capitalize()}:
                self.anchors.add_word(form, ("account", len(form)))
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """All personal data of a text. A match that fails its check is not tried in parts."""
        found: list[Span] = []
        free = dict.fromkeys(KINDS, 0)  # where each kind may begin again

        def take(kind: str, start: int, end: int, valid: bool) -> None:
            free[kind] = end
            if valid:
                found.append(Span(kind, start, end))

        for last, (anchor, length) in self.anchors.iter(text):
            start, end = last + 1 - length, last + 1
            if anchor == "number":
                if start >= free["ip"]:
                    if match := _ADDRESS.match(text, start):
                        take("ip", start, match.end(), all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in match[0].split(".")))
                    else:
                        free["ip"] = self._end_of_digits(text, start)
                if start >= free["card"] and (match := _NUMBER.match(text, start)):
                    take("card", start, match.end(), self._is_card(match[0]))
            elif anchor == "email":
                first = start
                while first > free["email"] and text[first - 1] in _LOCAL_PART:
                    first -= 1
                if first < start and (match := _DOMAIN.match(text, end)):
                    take("email", first, match.end(), True)
            elif anchor == "phone":
                if start >= free["phone"] and (match := _PHONE.match(text, start)):
                    take("phone", start, match.end(), 9 <= sum(map(str.isdigit, match[0])) <= 15)
            elif anchor == "login":
                if match := _LOGIN.match(text, end):
                    take("login", end, match.end(), True)
            elif (start == 0 or not text[start - 1].isalnum()) and (match := _ACCOUNT.match(text, end)):
                if match.start(1) >= free["account"]:
                    take("account", match.start(1), match.end(1), match[1].isdigit() or self._is_iban(match[1]))
        return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))

    @staticmethod
    def _end_of_digits(text: str, start: int) -> int:
        while start < len(text) and text[start] in "0123456789":
            start += 1
        return start

    @staticmethod
    def _is_card(number: str) -> bool:
        """12 to 19 digits whose Luhn sum, with every second one from the right doubled, ends in 0."""
        if len(number) > 38:
            return False
        digits = [int(c) for c in reversed(number) if c not in " -"]
        doubled = [sum(divmod(2 * d, 10)) for d in digits[1::2]]
        return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0

    @staticmethod
    def _is_iban(number: str) -> bool:
        """Letters read as 10 to 35 behind the moved first four characters, the remainder by 97 is 1."""
        compact = number.replace(" ", "").upper()
        return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
