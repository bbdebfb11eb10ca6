"""Find personal data in whole texts, in plain and in disguised writing.

Plain e-mail addresses, IPv4 addresses, card numbers and international phone numbers are
matched as written. Disguised ones ("jo (at) example [dot] org", digits spelled as words,
look-alike letters of other scripts, zero-width characters) are found by rewriting the text
with a transducer that remembers, for each character it writes, where that came from; the
matches in the rewritten text are then mapped back to the source characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.llm.text import bound_batches

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# Letters of Cyrillic and Greek that look like a Latin one, and what they look like.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "ο": "o", "α": "a", "ν": "v", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O",
    "Ρ": "P", "Τ": "T", "Χ": "X",
}
# Full-width forms of printable ASCII stand 65248 above it.
LOOK_ALIKES |= {chr(i + 65248): chr(i) for i in range(33, 127)}
# Characters that print nothing.
UNSEEN = "​‌‍⁠﻿­"
SPELLED = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
           "eight": "8", "nine": "9"}

_WORD = "(?:" + "|".join(SPELLED) + ")"
_LABEL = r"[A-Za-z0-9-]+"
_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
# Ends of domains that make "a at b dot c" an address rather than prose: country codes and common generic ones.
_COUNTRIES = (
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg "
    "ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi "
    "gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw "
    "ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng "
    "ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn "
    "so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws "
    "ye yt za zm zw")
_GENERIC = ("com org net edu gov mil int info biz name pro mobi jobs museum travel coop aero cat tel asia app dev page blog shop "
            "store online site website tech cloud xyz top club live news media email agency digital solutions network group team")
_ENDS = "(?:" + "|".join(f"{_COUNTRIES} {_GENERIC}".split()) + ")"
# "look at the dot is ..." is prose: a word that only leads a noun, and an end that is also a common word.
_PROSE = (r"(?:the|an?|this|that|each|every|any|my|your|his|her|its|our|their)\sdot\s"
          r"(?:is|to|so|no|my|me|us|am|as|be|by|do|name|page|top|live|news|group|team|online|site|store|shop)\b")
# One alternative per rewriting; a bare "at" counts only before a domain with spelled dots.
REWRITE = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|\sat\s(?!{_PROSE})(?={_LABEL}(?:(?:\sdot\s|{_OPEN}(?:dot|\.){_CLOSE}){_LABEL})*"
    rf"(?:\sdot\s|{_OPEN}(?:dot|\.){_CLOSE}){_ENDS}\b))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.){_CLOSE}|\sdot\s)"
    rf"|(?P<digits>\b{_WORD}(?:[\s-]{_WORD})*\b)"
    rf"|(?P<unseen>[{UNSEEN}]+)"
    rf"|(?P<alike>(?-i:[{re.escape(''.join(LOOK_ALIKES))}]))", re.IGNORECASE)
# What a lower-cased text must hold before it is worth rewriting.
DISGUISE = re.compile(rf"[\[({{<]\s?(?:at|dot|@|\.)\s?[\])}}>]|{_WORD}[\s().-]{{1,3}}(?:{_WORD}|[0-9])|[0-9][\s().-]{{1,3}}{_WORD}")
ODD_LETTER = re.compile(f"[{UNSEEN}{re.escape(''.join(LOOK_ALIKES))}]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of personal data as written; kind is a position in KINDS.

    Per kind the leftmost matches that don't overlap count; one that fails its check (parts
    of an address, number of digits, check digit) is dropped without another try inside it.
    """
    found = []
    if "@" in text:
        free = 0
        for m in DOMAIN.finditer(text):
            before = text[free:m.start()]
            start = free + len(before.rstrip(LOCAL))
            if start < m.start():
                found.append((start, 0, m.end()))
                free = m.end()
            else:
                free = max(free, m.start())
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text)
                  if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def rewrite(text: str) -> tuple[str, list[int], list[int], list[bool]]:
    """The text without disguises and, for each of its characters, the start and end of its
    source and whether it was rewritten."""
    out, start, end, changed, at = [], [], [], [], 0
    for m in [*REWRITE.finditer(text), None]:
        upto = m.start() if m else len(text)
        out.append(text[at:upto])
        start += range(at, upto)
        end += range(at + 1, upto + 1)
        changed += [False] * (upto - at)
        if not m:
            break
        at = m.end()
        if m.lastgroup == "digits":
            for w in re.finditer(_WORD, m[0], re.IGNORECASE):
                out.append(SPELLED[w[0].lower()])
                start.append(m.start() + w.start())
                end.append(m.start() + w.end())
                changed.append(True)
        elif m.lastgroup == "unseen":
            if changed:  # the character before stands for what is left out after it
                changed[-1] = True
        else:
            out.append({"at": "@", "dot": "."}.get(m.lastgroup) or LOOK_ALIKES[m[0]])
            start.append(m.start())
            end.append(m.end())
            changed.append(True)
    return "".join(out), start, end, changed


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data that shows only after rewriting, as spans of the source text."""
    small = text.lower()
    if not ("dot" in small or DISGUISE.search(small) or not text.isascii() and ODD_LETTER.search(text)):
        return []
    plain, start, end, changed = rewrite(text)
    return [(start[a], kind, end[b - 1]) for a, kind, b in plain_spans(plain) if any(changed[a:b])]


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, plain and spans per row of ``docs``.

    ``plain`` lists the spans found as written and ``spans`` those and the disguised ones,
    each as kind:start:end in code points, end exclusive, ordered by start and kind. A null
    or empty text has none; repeated rows are answered once each; other columns are not read.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, spans = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                own = plain_spans(text)
                plain.append(listed(own))
                spans.append(listed(sorted({*own, *disguised_spans(text)})))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(plain, pa.string()), pa.array(spans, pa.string())],
                                             names=["doc_id", "plain", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, plain string, spans string")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")
