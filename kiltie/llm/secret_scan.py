"""Find credentials in texts with Spark's own functions.

Three known forms are matched by pattern: assignments to password-like names,
access keys and long hexadecimal strings. What they match is blanked out; in the
rest, unbroken strings are candidates: a window slides over each, the sum behind
its Shannon entropy is updated by the counts of the one character that enters and
the one that leaves, and windows above the limit of the string's character class
mark a secret. Candidates of a known harmless form are let through.

Regular expressions cut a text into its matches and what lies before each, once
for each form, so the time for a text grows with its length and its number of
matches, however many it has.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Bits per character a window must reach, by the characters its string is made of.
HEX_BITS, LETTER_BITS, MIXED_BITS = 3.0, 3.8, 3.7
#: Stands for a character of a known secret; Unicode leaves it to a program's own use.
BLANK = "\ufdd0"
# What is left of an access key or hexadecimal string that runs into an assignment.
CUT_ACCESS, CUT_HEX = rf"AKIA[A-Z0-9]*(?={BLANK})", rf"[0-9a-f]{{31}}(?={BLANK})"
# Harmless forms: UUIDs, words or numbers joined by marks, words run together, and documentation examples.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[+/_=-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([+/_=-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[+/_=-]*$",
    r"^[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+$",
    r"(?i)example|sample|placeholder",
)


SPAN = "struct<start:int,kind:int,end:int,value:string>"
#: Matches placed at a time: appending to a long array copies it.
RUN = 128


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _pieces(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of `pattern`, as (piece, match, value); NULL without any.

    A piece runs from the end of one match to the end of the next. `pattern` has
    one group, the value.
    """
    walk = F.lit(rf"(?s)\G(.*?)({pattern})")
    return F.when(text.rlike(pattern), F.arrays_zip(*[
        F.regexp_extract_all(text, walk, F.lit(g)).alias(n) for g, n in ((0, "piece"), (2, "match"), (3, "value"))]))


def _placed(pieces: Column, kind: int, least: int = 0) -> Column:
    """The matches as spans, in code points, without those whose value has under `least` characters."""
    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece["piece"])
        found = F.struct((end - F.length(piece["match"])).alias("start"), F.lit(kind).alias("kind"),
                         end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= least, F.concat(state["spans"], F.array(found)))
                        .otherwise(state["spans"]).alias("spans"))

    def run(state: Column, number: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return _with(F.aggregate(F.slice(pieces, number * RUN + 1, RUN), start, step), lambda own: F.struct(
            own["at"].alias("at"), F.concat(state["runs"], F.array(own["spans"])).alias("runs")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("runs"))
    runs = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / RUN).cast("int"))
    return F.when(pieces.isNotNull(), F.aggregate(runs, start, run, lambda s: F.flatten(s["runs"]))).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def _replaced(text: Column, pieces: Column, new: Callable[[Column], Column]) -> Column:
    """`text` with each match replaced by `new` of its piece."""
    before = lambda p: F.left(p["piece"], F.length(p["piece"]) - F.length(p["match"]))
    read = F.octet_length(F.array_join(F.transform(pieces, lambda p: p["piece"]), ""))
    rest = F.substring(text.cast("binary"), read + 1, F.octet_length(text)).cast("string")
    return F.when(pieces.isNull(), text).otherwise(
        F.concat(F.array_join(F.transform(pieces, lambda p: F.concat(before(p), new(p))), ""), rest))


def _blank(match: Column) -> Column:
    return F.repeat(F.lit(BLANK), F.length(match))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _suspicious_part(value: Column) -> Column:
    """Where a candidate's windows of high entropy start and end, or NULL if it has none."""
    limit = F.when(value.rlike("^[0-9a-fA-F]+$"), HEX_BITS).when(value.rlike("^[A-Za-z]+$"), LETTER_BITS).otherwise(MIXED_BITS)
    start = F.struct(F.array().cast("array<string>").alias("window"), F.lit(0.0).alias("sum"), F.lit(0).alias("at"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def step(state: Column, char: Column) -> Column:
        window, full = state["window"], F.size(state["window"]) >= WINDOW
        leaving = F.when(full, F.element_at(window, 1))
        gone = F.size(F.filter(window, lambda c: c == leaving))
        same = F.size(F.filter(window, lambda c: c == char)) - F.when(leaving == char, 1).otherwise(0)
        total = (state["sum"] + _weight(same + 1) - _weight(same)
                 + F.when(full, _weight(gone - 1) - _weight(gone)).otherwise(0.0))
        after = F.concat(F.when(full, F.slice(window, 2, WINDOW)).otherwise(window), F.array(char))
        at = state["at"] + 1
        high = (at >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= limit)
        return F.struct(after.alias("window"), total.alias("sum"), at.alias("at"),
                        F.coalesce(state["first"], F.when(high, at - WINDOW)).alias("first"),
                        F.when(high, at).otherwise(state["last"]).alias("last"))
    found = F.aggregate(F.split(value, "(?!^)(?!$)"), start, step, lambda s: F.when(
        s["first"].isNotNull(), F.struct(s["first"].alias("first"), s["last"].alias("last"))))
    return F.when(~_unsuspicious(value), found)


def _unsuspicious(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return allowed


def _scanned(documents: DataFrame, carried: list[str]) -> DataFrame:
    """The columns `carried`, the text's `known` spans, and its `rest` without them with the pieces of its candidates."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.struct(*carried).alias("row"), text.alias("text"))
    rows = rows.withColumns({"assign": _pieces(F.col("text"), f"{ASSIGN}({VALUE})"), "access": _pieces(F.col("text"), f"({ACCESS})"),
                             "hex": _pieces(F.col("text"), f"({HEX})")})
    known = F.concat(_placed(F.col("assign"), 0, 8), _placed(F.col("access"), 1), _placed(F.col("hex"), 2))
    hidden = _replaced(F.col("text"), F.col("assign"), lambda p: F.when(
        F.length(p["value"]) >= 8, _blank(p["match"])).otherwise(p["match"]))
    rows = rows.select("row", known.alias("known"), hidden.alias("rest"))
    for pattern in (f"({ACCESS}|{CUT_ACCESS})", f"({HEX}|{CUT_HEX})"):
        rows = rows.withColumn("pieces", _pieces(F.col("rest"), pattern)).select(
            "row", "known", _replaced(F.col("rest"), F.col("pieces"), lambda p: _blank(p["match"])).alias("rest"))
    rows = rows.withColumn("pieces", _pieces(F.col("rest"), f"({CANDIDATE})"))
    part = F.transform("pieces", lambda p: F.struct(
        p["piece"].alias("piece"), p["match"].alias("match"), p["value"].alias("value"), _suspicious_part(p["value"]).alias("part")))
    return rows.withColumn("pieces", part)


def secret_spans(documents: DataFrame, into: str = "spans") -> DataFrame:
    """`documents` with a column, named by `into`, of the secrets of each text, in order.

    A span is a struct of start, kind (a position in KINDS), end and value;
    positions count code points and the end is exclusive. Spans of the pattern
    kinds may overlap each other; an entropy span never overlaps one of those.
    NULL and blank texts have no spans. An existing column of that name is replaced.
    """
    carried = [c for c in documents.columns if c.lower() != into.lower()]
    rows = _scanned(documents, carried).withColumn("placed", _placed(F.col("pieces"), 3))
    new = F.filter(F.zip_with("placed", "pieces", lambda c, p: F.when(p["part"].isNotNull(), F.struct(
        (c["start"] + p["part"]["first"]).alias("start"), c["kind"].alias("kind"),
        (c["start"] + p["part"]["last"]).alias("end"), c["value"].alias("value")))), lambda c: c.isNotNull())
    found = F.array_sort(F.concat("known", F.coalesce(new, F.array().cast(f"array<{SPAN}>"))))
    return rows.select("row.*", found.alias(into))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: spans by kind, all spans as text, and a hash of those found by pattern."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secret_spans(documents.select("doc_id", "text")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), count(3).alias("n_entropy"))


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """`documents` with every secret in `text` replaced by `mark`; touching or overlapping ones by one mark."""
    rows = _scanned(documents, documents.columns)

    def hidden(p: Column) -> Column:
        first, last = p["part"]["first"], p["part"]["last"]
        return F.when(p["part"].isNull(), p["match"]).otherwise(F.concat(
            F.left(p["match"], first), F.repeat(F.lit(BLANK), last - first), F.substring(p["match"], last + 1, F.length(p["match"]))))
    clean = F.regexp_replace(_replaced(F.col("rest"), F.col("pieces"), hidden), f"{BLANK}+", re.sub(r"([\\$])", r"\\\1", mark))
    found = F.coalesce(F.exists("pieces", lambda p: p["part"].isNotNull()), F.lit(False)) | (F.size("known") > 0)
    text = F.when(found, clean).otherwise(F.col("row")["text"])
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
