"""Find personal data in texts, also where it is disguised.

A text is searched twice: as it stands, and after a pass that undoes common disguises
(look-alike letters and digits, spelled digits, "at" and "dot" written out). That pass
records which source characters each normalised character came from, so what it finds is
reported, and can be redacted, at its place in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Span = tuple[str, int, int]
# A text, and for each of its characters the start and end of its source.
Source = tuple[str, Sequence[int], Sequence[int]]

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
DIGIT = re.compile(r"[0-9]")

# Look-alikes of ASCII letters: Cyrillic, then Greek.
LOOKALIKES = (dict(zip("АВЕКМНОРСТУХавекморстухіјѕԁһ", "ABEKMHOPCTYXabekmopctyxijsdh"))
              | dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEZHIKMNOPTYXo")))
# Full-width ASCII, and other signs written for @, a full stop, a hyphen and a space.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | {"﹫": "@", "․": ".", "。": ".", "‐": "-", "‑": "-", " ": " "}
DISGUISED = re.compile("[" + "".join(map(re.escape, LOOKALIKES)) + "]")
LETTERS = str.maketrans(LOOKALIKES)

SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
NUMBER = "(?:" + "|".join(SPELLED) + ")"
# " at " only where " dot " follows it.
WRITTEN = re.compile(
    r"(?P<at>\s*[\[({<]\s*at\s*[\])}>]\s*|(?<=[a-z0-9])\s+at\s+(?=[a-z0-9-]+(?:\s+dot\s+|\s*[\[({<]\s*dot)))"
    r"|(?P<dot>\s*[\[({<]\s*dot\s*[\])}>]\s*|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9]))", re.IGNORECASE | re.ASCII)
# One of them is found in every text that WRITTEN matches; they are quicker to search for.
HINTS = (re.compile(r"[\[({<]\s*[Aa][Tt]", re.ASCII), re.compile("[Dd][Oo][Tt]"))
# The next three are for texts in lower case. A run has the four digits that the shortest finding,
# an IP address, needs at least, and between them what the patterns allow there.
RUN = re.compile(rf"(?:(?<![a-z])plus[ -]*)?(?:[0-9]|(?:(?<![a-z])|(?<=plus)){NUMBER}(?={NUMBER}|[^a-z]))"
                 rf"(?:[ ().-]*(?:[0-9]|{NUMBER}(?={NUMBER}|[^a-z]|\Z))){{3,}}")
WORD = re.compile(rf"(plus|{NUMBER})((?<=plus)[ -]+|[ -](?={NUMBER}))?")
# A spelled digit or "plus" beside a digit: found in every text with a run that holds a word.
BESIDE = (re.compile(rf"(?:plus|{'|'.join(SPELLED)})[ ().-]*(?:[0-9]|{NUMBER})"), re.compile(rf"[0-9][ ().-]*{NUMBER}"))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.split(".")))
    digits = "".join(DIGIT.findall(found))
    return 8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and _luhn(digits)


def plain_spans(text: str) -> list[Span]:
    """Personal data written plainly, by kind and then by place."""
    spans = []
    kinds = [k for k in KINDS if k != "email"] if DIGIT.search(text) else []
    for kind in ["email"] * ("@" in text) + kinds:
        spans += [(kind, m.start(), m.end()) for m in PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return spans


def _replace(source: Source, changes: list[tuple[int, int, str]]) -> Source:
    """The text with parts (start, end, new) replaced by one character or none."""
    text, starts, ends = source
    out, first, last, at = [], [], [], 0
    for start, end, new in changes:
        out += [text[at:start], new]
        first += starts[at:start]
        last += ends[at:start]
        if new:
            first.append(starts[start])
            last.append(ends[end - 1])
        at = end
    return "".join([*out, text[at:]]), [*first, *starts[at:]], [*last, *ends[at:]]


def _spelled(text: str) -> list[tuple[int, int, str]]:
    """The changes that write spelled digits as digits, wherever they may be part of a number."""
    lower = text.replace("İ", "i").lower()  # no other letter changes its length
    changes = []
    if any(p.search(lower) for p in BESIDE):
        for run in RUN.finditer(lower):
            for m in WORD.finditer(lower, *run.span()):
                changes.append((*m.span(1), SPELLED.get(m[1], "+")))
                if m[2]:
                    changes.append((*m.span(2), ""))
    return changes


def undisguise(text: str) -> Iterator[Source]:
    """The text without look-alikes and written-out signs, then also without spelled digits; only what differs."""
    lookalike = DISGUISED.search(text)
    plain = text.translate(LETTERS) if lookalike else text
    source = plain, range(len(text)), range(1, len(text) + 1)
    written = [(*m.span(), "@" if m.lastgroup == "at" else ".") for m in WRITTEN.finditer(plain)] \
        if any(p.search(plain) for p in HINTS) else []
    if written:
        source = _replace(source, written)
    if lookalike or written:
        yield source
    spelled = _spelled(source[0])
    if spelled:
        yield _replace(source, spelled)


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """(plain, all): spans (kind, start, end) in code points of the source, by kind and then start.

    Plain spans always stay; a disguised one is added unless a plain one, or a longer
    disguised one of its kind, covers it. Number words right beside a number count as part
    of it, so that no digit of a partly spelled number is left.
    """
    plain = plain_spans(text or "")
    found = {(kind, starts[s], ends[e - 1]) for clean, starts, ends in undisguise(text or "") for kind, s, e in plain_spans(clean)}
    more = [x for x in found if not any(s <= x[1] and x[2] <= e for _, s, e in plain)]
    more = [x for x in more if not any(k == x[0] and s <= x[1] and x[2] <= e and (s, e) != x[1:] for k, s, e in more)]
    return plain, sorted(plain + more, key=lambda x: (KINDS.index(x[0]), *x[1:])) if more else plain


def written_out(spans: list[Span]) -> str:
    """kind:start:end of each span, comma-joined."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: counts and a checksum of plain findings, and all spans.

    A null or empty text holds nothing. Columns: doc_id, n_email, n_ip, n_card, n_phone,
    base_sha256 (of the plain spans, written out) and spans.
    """
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [[] for _ in KINDS], [], []
            for text in batch.column(1):
                plain, every = find_spans(text.as_py())
                for kind, n in zip(KINDS, counts):
                    n.append(sum(s[0] == kind for s in plain))
                digests.append(hashlib.sha256(written_out(plain).encode()).hexdigest())
                spans.append(written_out(every))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(n, pa.int64()) for n in counts),
                                              pa.array(digests, pa.string()), pa.array(spans, pa.string())], names=names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " \
             + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def redact(text: str | None) -> str | None:
    """The text with each finding replaced by its kind, as in ``<email>``."""
    at, out = 0, []
    for kind, start, end in sorted(find_spans(text)[1], key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
            at = end
    return "".join(out) + text[at:] if out else text


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; ``n_chars``, if present, follows the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([redact(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
