"""Finding credentials in source code, configuration and prose.

Four kinds of spans are found in each text:

* ``assign``: a credential word, ``=`` or ``:``, and a value of 8 or more characters;
* ``access``: cloud access key ids (``AKIA`` and at least 12 more characters);
* ``hex``: runs of 32 or more lower-case hexadecimal digits;
* ``literal``: literals that reach a sensitive name by assignment. The text is lexed into
  pairs of a name and an expression; names that stand in an expression stand for the
  literals assigned to them before, so in ``k = "..."; db.password = k`` the literal on the
  left is found. Each literal scores by the names it reaches and by how random it looks.

Spans are code-point offsets, end exclusive, ordered by start and then by kind as listed.
A null text has none. Repeated rows each keep their result; further columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Any text with a credential assignment holds one of these in lower case.
_CREDENTIAL_WORDS = ("passw", "secret", "token", "apikey", "api_key")

#: How strongly a name that contains the word says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9,
             "apikey": 1.0, "privatekey": 1.0, "accesskey": 0.9, "credential": 0.9, "auth": 0.6,
             "signingkey": 0.9, "encryptionkey": 0.9}
_SENSITIVE = re.compile("|".join(sorted(SENSITIVE, key=len, reverse=True)))
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "auth")
_STRING = r'"(?:[^"\\\n]|\\.)*"' + r"|'(?:[^'\\\n]|\\.)*'|`[^`\n]*`"
_TERM = rf"(?:{_STRING}|\$\{{\w+\}}|[\w$./+=-]+)"
_PAIR = re.compile(
    rf"""(?<![\w$.-])(?P<name>[A-Za-z_$][\w$.-]*)["'\]]?[ \t]*(?:=>|:=|=(?!=)|:)[ \t]*(?P<value>{_TERM}(?:[ \t]*[+][ \t]*{_TERM})*)""",
    re.A)
_PARTS = re.compile(rf"(?P<string>{_STRING})|\$\{{(?P<variable>\w+)\}}|(?P<bare>[\w$./+=-]+)", re.A)
_PLACEHOLDER = re.compile(r"example|changeme|placeholder|your[_-]|xxxx|\*\*\*|<.*>|\{.*\}", re.I)


def randomness(literal: str) -> float:
    """0 to 1: the entropy of the literal's characters against that of a random key."""
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, entropy / 3.5) * min(1.0, n / 12)


def sensitivity(name: str) -> float:
    """0 to 1: how secret a value assigned to this name is."""
    plain = re.sub(r"[^a-z0-9]", "", name.lower())
    return max((SENSITIVE[m] for m in _SENSITIVE.findall(plain)), default=0.0)


def sensitive_literals(text: str, least: float = 0.6) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name and look like keys."""
    values: dict[str, frozenset[tuple[int, int]]] = {}
    reached: dict[tuple[int, int], float] = {}
    for pair in _PAIR.finditer(text):
        spans: set[tuple[int, int]] = set()
        for part in _PARTS.finditer(text, *pair.span("value")):
            if part["string"] is not None:
                spans.add((part.start() + 1, part.end() - 1))
            elif (name := part["variable"] or part["bare"]) in values:
                spans |= values[name]
            elif part["bare"] is not None:
                spans.add(part.span())
        values[pair["name"]] = frozenset(spans)
        if weight := sensitivity(pair["name"]):
            for span in spans:
                reached[span] = max(reached.get(span, 0.0), weight)
    found = []
    for (start, end), weight in reached.items():
        literal = text[start:end]
        if (len(literal) >= 8 and not re.search(r"\s", literal) and re.search(r"[0-9+/_=-]", literal)
                and not _PLACEHOLDER.search(literal) and weight * randomness(literal) >= least):
            found.append((start, end))
    return found


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every span, in order."""
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in _CREDENTIAL_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if ("=" in text or ":" in text) and any(word in lower for word in _HINTS):
        found += [(start, 3, end) for start, end in sensitive_literals(text)]
    return sorted(found)


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


def _scan(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
    return [find_secrets(text.as_py() or "") for text in texts]


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans``: each text's spans as structs of kind, start and end."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in x] for x in _scan(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, kind)], ["id", "spans"])

    return source.mapInArrow(scan, T.StructType([T.StructField("id", source.schema["id"].dataType),
                                                 T.StructField("spans", SPANS)])).withColumnRenamed("id", id_col)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows with each found secret replaced by ``mark``; overlapping spans are one."""
    place = docs.columns.index(text_col)

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for row, spans in enumerate(_scan(batch.column(place))):
                if spans:
                    text, kept, at = texts[row], [], 0
                    for start, _, end in spans:
                        if start >= at:
                            kept += [text[at:start], mark]
                        at = max(at, end)
                    texts[row] = "".join(kept) + text[at:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, c.type) if i == place else c for i, c in enumerate(batch.columns)],
                schema=batch.schema)

    return docs.mapInArrow(hide, docs.schema)
