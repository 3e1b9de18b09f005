"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Patterns find candidates for each kind. Candidates must then hold: addresses have
parts up to 255, card numbers pass the Luhn check, bank accounts (IBAN) the
mod-97 check. Each span gets a score from how telling its form is and from words
nearby such as "card" or "phone". E-mail and IP addresses, cards and phone
numbers count whatever their score; weaker kinds need context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimstar.llm.common import count_kind, read_documents, spans_text

#: Kinds in the order in which spans with the same start are listed; the first four always count.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
ALWAYS = KINDS[:4]
#: Score of a confirmed span by kind, what a word nearby adds, and the least score of the kinds that need one.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
CONTEXT_SCORE, LEAST_SCORE, CONTEXT_CHARS = 0.3, 0.5, 40
CONTEXT = {
    "email": r"e-?mail|contact|write to",
    "ip": r"\bip\b|address|server|host",
    "card": r"card|visa|credit|payment",
    "phone": r"phone|call|tel\b|mobile|fax",
    "iban": r"iban|account|bank",
    "ssn": r"\bssn\b|social security",
}
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Candidates are taken from left to right. Possessive repeats keep very long runs of digits linear.
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "ssn": re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
}
#: Countries by the length of their bank account numbers (IBAN).
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNT = re.compile(r"\b([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
#: What follows the check digits, by country; for other countries, all that can belong to a number.
_ACCOUNT_REST = {
    country: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}\b") for length, countries in ACCOUNT_LENGTHS.items() for country in countries.split()
}
_ANY_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}\b")
_CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in CONTEXT.items()}


def _digits(found: str) -> str:
    return re.sub(r"[^0-9]", "", found)


def luhn(digits: str) -> bool:
    """Whether a number passes the Luhn check."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number passes the check of ISO 13616."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


_HOLDS = {
    "ip": lambda x: all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in x.split(".")),
    "card": lambda x: 14 <= len(_digits(x)) <= 19 and luhn(_digits(x)),
    "phone": lambda x: 10 <= len(_digits(x)) <= 15,
    "ssn": lambda x: x[:3] not in ("000", "666") and x[0] != "9",
}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from each @ outwards so that long words without one cost nothing."""
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > end and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        at += 1
        if domain:
            end = at = domain.end()
            yield start, end


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers from left to right; capitals and digits that follow a number don't belong to it."""
    at = 0
    while start := _ACCOUNT.search(text, at):
        at = start.end()
        rest = _ACCOUNT_REST.get(start[1], _ANY_REST).match(text, at)
        if rest and mod97(start[0] + rest[0]):
            at = rest.end()
            yield start.start(), at


def personal_spans(text: str | None) -> list[dict]:
    """All confirmed spans of a text, by start and then kind; positions count code points, the end is exclusive."""
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)] + [("iban", *span) for span in _accounts(text)]
    for kind, pattern in _PATTERNS.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if _HOLDS[kind](m[0])]
    spans = []
    for kind, start, end in found:
        near = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
        score = min(1.0, SCORES[kind] + CONTEXT_SCORE * bool(_CONTEXT[kind].search(near)))
        if kind in ALWAYS or score >= LEAST_SCORE:
            spans.append({"start": start, "rank": KINDS.index(kind), "end": end, "kind": kind, "score": round(score, 2)})
    return sorted(spans, key=lambda s: (s["start"], s["rank"]))


def masked(text: str | None) -> str | None:
    """The text with each span replaced by its kind, as in ``<email>``; overlapping spans become one."""
    parts, end = [], 0
    for span in personal_spans(text):
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"<{span['kind']}>"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]]) if parts else text


def find_personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id`` and ``spans`` (start, end, kind and score of each).

    A null or empty text has no spans. Ids may be null or repeat; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("spans", T._parse_datatype_string(SPANS))])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([personal_spans(x) for x in batch["text"].to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([batch["id"], spans], ["id", "spans"])

    return rows.mapInArrow(scan, schema)


def mask_personal_data(docs: DataFrame, *, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with personal data in the text masked; rows and columns stay as they are.

    A column named by ``length``, if there is one, is set to the length of a text
    that changed. Null texts stay null.
    """
    at, sized = docs.columns.index(text), docs.columns.index(length) if length in docs.columns else None

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, before = list(batch.columns), batch.column(at)
            columns[at] = after = pa.array([masked(x) for x in before.to_pylist()], before.type)
            if sized is not None:
                changed = pc.fill_null(pc.not_equal(before, after), False)
                columns[sized] = pc.if_else(changed, pc.utf8_length(after).cast(columns[sized].type), columns[sized])
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_documents(spark, tables_dir))
    spans: Column = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*ALWAYS))
    return found.select(
        F.col("id").alias("doc_id"),
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in ALWAYS),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
    )
