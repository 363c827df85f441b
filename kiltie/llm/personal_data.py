"""Find personal data in texts: mail and network addresses, card and phone numbers, logins and account numbers.

An Aho-Corasick automaton reads each text once and stops at anchors: at-signs,
URL schemes, plus signs, digits and words such as IBAN. From each anchor a small
parser expands to the left and right, up to where the datum ends, and checks it:
the range of address parts, the number of digits, check digits. Text without
anchors is never looked at by a parser, and no parser reads a place twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiltie.session import ship_package

#: email, ip, card and phone are found by form alone; the others need a cue beside them.
KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE = 4
SPANS = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("kind", "start", "end")]))

# Words that announce an account or identity number, and what may stand between.
CUES = ("iban", "account", "acct", "konto", "compte", "cuenta", "ssn", "social security", "passport", "tax id")
AFTER_CUE = re.compile(r"(?:[\s:#.=]*(?:no|nr|number|num|is)\b)?[\s:#.=]*", re.I)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*$")
LOGIN = re.compile(r"""[^\s/?#@<>"']+@[A-Za-z0-9\[][^\s/?#@<>"']*""")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
IDENTITY = re.compile(r"[A-Z]{0,3}[0-9](?:[\x20-]?[0-9]){5,17}(?![A-Za-z0-9])")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ["@", "+", "://", *"0123456789"]:
        found.add_word(anchor, (anchor if len(anchor) == 1 and not anchor.isdigit() else "://" if len(anchor) > 1 else "0", len(anchor)))
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _cards_within(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Card numbers in a longer run of numbers: written in one piece, or as groups of four digits."""
    groups = [(start + m.start(), start + m.end()) for m in NUMBER.finditer(text[start:end])]
    k = 0
    while k < len(groups):
        first, last = groups[k]
        solid = 13 <= last - first <= 19
        fours = len(groups) >= k + 4 and all(b - a == 4 for a, b in groups[k:k + 4])
        stop = last if solid else groups[k + 3][1] if fours else 0
        if stop and passes_luhn("".join(NUMBER.findall(text[first:stop]))):
            yield first, stop
            k += 1 if solid else 4
        else:
            k += 1


def _account(text: str, at: int) -> tuple[int, int] | None:
    """The account or identity number that follows a cue ending at `at`."""
    at = AFTER_CUE.match(text, at).end()
    if found := IBAN.match(text, at):
        whole = found[0]
        while True:
            plain = whole.replace(" ", "")
            if len(plain) < 15:
                break
            if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return at, at + len(whole)
            if " " not in whole:
                break
            whole = whole[:whole.rindex(" ")]
    found = IDENTITY.match(text, at)
    return (at, found.end()) if found else None


def find_personal_data(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(kind, start, end) of each datum, sorted; kind is a position in KINDS, `end` is exclusive."""
    spans = []
    mail = address = card = account = 0  # up to where each parser has read
    for last, (anchor, length) in automaton.iter(text):
        at = last + 1 - length
        if anchor == "0":
            if at >= address:
                if found := ADDRESS.match(text, at):
                    address = found.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.groups()):
                        spans.append((1, at, address))
                else:
                    address = NUMBER.match(text, at).end()
            if at >= card and (found := CARD.match(text, at)):
                card = found.end()
                digits = "".join(NUMBER.findall(found[0]))
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((2, at, card))
                elif len(digits) >= 13:
                    spans += [(5, a, b) for a, b in _cards_within(text, at, card) if a >= account]
        elif anchor == "@":
            first = at
            while first > mail and text[first - 1] in LOCAL:
                first -= 1
            if first < at and (found := DOMAIN.match(text, at + 1)):
                mail = found.end()
                spans.append((0, first, mail))
        elif anchor == "+":
            found = PHONE.match(text, at)
            if found and 8 <= sum(map(len, NUMBER.findall(found[0]))) <= 15:
                spans.append((3, at, found.end()))
        elif anchor == "://":
            scheme, found = SCHEME.search(text, max(0, at - 20), at), LOGIN.match(text, last + 1)
            if scheme and found:
                spans.append((4, scheme.start(), found.end()))
        elif at >= account and not text[at - 1:at].isalnum() and (found := _account(text, last + 1)):
            account = found[1]
            spans.append((5, *found))
    return sorted(spans)


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    automaton = _automaton()
    found = [find_personal_data(t.as_py() or "", automaton) for t in texts]
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found],
                    pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])))


@F.arrow_udf(T.StringType())
def _hidden(texts: pa.Array) -> pa.Array:
    automaton, out = _automaton(), []
    for text in texts.to_pylist():
        at, parts = 0, []
        for start, end, kind in sorted((a, -b, k) for k, a, b in find_personal_data(text or "", automaton)):
            if start >= at:
                parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
            at = max(at, -end)
        out.append(text if not parts else "".join(parts) + text[at:])
    return pa.array(out, pa.string())


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(documents: DataFrame, into: str = "spans") -> DataFrame:
    """`documents` with a column, named by `into`, of the personal data in each text.

    A span is a struct of kind (a position in KINDS), start and end, in code
    points; spans are sorted by kind, then start. Spans of one kind don't overlap,
    those of different kinds may. NULL and empty texts have none. An existing
    column of that name is replaced; all others stay as they are.
    """
    ship_package(documents.sparkSession)
    return documents.withColumn(into, _spans(F.col("text")))


def hide_personal_data(documents: DataFrame) -> DataFrame:
    """`documents` with each datum in `text` replaced by its kind in brackets; overlapping ones by the first's."""
    ship_package(documents.sparkSession)
    return documents.withColumn("text", _hidden(F.col("text")))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, counts by kind, a hash of the spans found by form alone, and all spans as text."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return personal_data_spans(documents.select("doc_id", "text")).select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:BASE])],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < BASE)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS) if k >= BASE])
