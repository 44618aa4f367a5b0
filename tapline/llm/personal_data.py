"""Personal data in texts: patterns propose, checksums confirm, and nearby words decide.

Each kind of data has a pattern for what it may look like, a check (Luhn for cards, mod 97 for bank accounts,
number ranges for addresses) and a score.  A word nearby that speaks of the kind, as "tel." before
a number, raises the score.  Kinds that are plain from their form pass without such words; a bare run of
digits needs one.

All patterns take time in proportion to the text, also for endless runs of digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.sources.tables import read_table

#: Score from which a proposal counts as personal data, and what a nearby word adds to it.
LEAST_SCORE = 0.5
WORD_BONUS = 0.4
#: Characters before and after a proposal in which words are looked for.
BEFORE, AFTER = 40, 20

#: Length of bank account numbers (IBAN) by country, as registered under ISO 13616.
ACCOUNT_LENGTHS = dict(
    AD=24, AE=23, AL=28, AT=20, AZ=28, BA=20, BE=16, BG=22, BH=22, BR=29, BY=28, CH=21, CR=22, CY=28, CZ=24, DE=22,
    DK=18, DO=28, EE=20, EG=29, ES=24, FI=18, FO=18, FR=27, GB=22, GE=22, GI=23, GL=18, GR=27, GT=28, HR=21, HU=28,
    IE=22, IL=23, IQ=23, IS=26, IT=27, JO=30, KW=30, KZ=20, LB=28, LC=32, LI=21, LT=20, LU=20, LV=21, MC=27, MD=24,
    ME=22, MK=19, MR=27, MT=31, MU=30, NL=18, NO=15, PK=24, PL=28, PS=29, PT=25, QA=29, RO=24, RS=22, SA=24, SC=31,
    SE=24, SI=19, SK=24, SM=27, ST=25, SV=28, TL=23, TN=24, TR=26, UA=29, VA=22, VG=24, XK=20,
)

Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last of ``digits`` is the check digit of the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an account number without spaces has the right check digits."""
    return int("".join(str(int(character, 36)) for character in account[4:] + account[:4])) % 97 == 1


def _matches(pattern: str, check: Callable[[str], bool]) -> Callable[[str], Iterator[Span]]:
    """Finds the matches of ``pattern`` that pass ``check``."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text) if check(match[0]))


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @, as a search from the left tries long words from each of their letters."""
    free = 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at:
            free = match.end()
            yield start, free


def _accounts(text: str) -> Iterator[Span]:
    for match in re.finditer(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?:\x20?[A-Z0-9]){11,30}", text):
        length, end, account = ACCOUNT_LENGTHS.get(match[1], 0), match.start(), ""
        while end < match.end() and len(account) < length:
            account += text[end].strip()
            end += 1
        if length and len(account) == length and text[end : end + 1].isalnum() is False and passes_mod_97(account):
            yield match.start(), end


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(least: int, most: int) -> Callable[[str], bool]:
    return lambda text: least <= len(digits := _digits(text)) <= most and passes_luhn(digits)


def _is_social_security(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how to find it, its score by form alone, and words that speak of it."""

    find: Callable[[str], Iterator[Span]]
    score: float
    words: tuple[str, ...]


_CARD_WORDS = ("card", "credit", "visa", "mastercard", "amex", "karte", "kreditkarte", "carte", "tarjeta")
_PHONE_WORDS = ("phone", "tel", "call", "mobile", "fax", "telefon", "anruf", "téléphone", "teléfono", "móvil")
_NUMBER = r"[0-9]++(?:[\x20-][0-9]++)*+"

#: Kinds in the order of their spans.  The first four are plain from their form.
KINDS = {
    "email": Kind(_emails, 0.9, ("mail", "email", "e-mail", "correo", "courriel")),
    "ip": Kind(_matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address), 0.6, ("ip", "address", "host", "server", "adresse")),
    "card": Kind(_matches(_NUMBER, _is_card(16, 19)), 0.6, _CARD_WORDS),
    "phone": Kind(_matches(r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 8 <= len(_digits(text)) <= 15), 0.6, _PHONE_WORDS),
    "account": Kind(_accounts, 0.6, ("iban", "account", "konto", "compte", "cuenta", "bank")),
    "short_card": Kind(_matches(_NUMBER, _is_card(13, 15)), 0.2, _CARD_WORDS),
    "social_security": Kind(
        _matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _is_social_security), 0.3, ("ssn", "social security")
    ),
    "local_phone": Kind(
        _matches(r"(?<![0-9+])\(?[0-9]{2,5}\)?[\x20/.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![0-9])", lambda text: 7 <= len(_digits(text)) <= 12),
        0.2,
        _PHONE_WORDS,
    ),
}
PLAIN_KINDS = ("email", "ip", "card", "phone")

_WORDS = {name: re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, kind.words))})(?!\w)") for name, kind in KINDS.items()}
_MAY_HOLD = re.compile("[0-9@]")


def find_personal_data(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of everything personal in ``text``, by kind and then by start.

    Kinds that need a word nearby give way to those found before them.
    """
    found: list[tuple[str, int, int, float]] = []
    if not text or not _MAY_HOLD.search(text):
        return found
    for name, kind in KINDS.items():
        spans = kind.find(text)
        if name not in PLAIN_KINDS:
            spans = _apart(spans, sorted((start, end) for _, start, end, _ in found))
        for start, end in spans:
            nearby = f"{text[max(start - BEFORE, 0) : start]} {text[end : end + AFTER]}".lower()
            score = kind.score + (WORD_BONUS if _WORDS[name].search(nearby) else 0)
            if score >= LEAST_SCORE:
                found.append((name, start, end, min(score, 1.0)))
    return found


def _apart(spans: Iterable[Span], taken: list[Span]) -> Iterator[Span]:
    """Those of ``spans`` that overlap none of ``taken``; both are in order."""
    at = reach = 0
    for start, end in spans:
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            yield start, end


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` of every row of ``docs``: (kind, start, end, score) of each find.

    Positions are code points, ends are exclusive.  Finds are in the order of ``KINDS``, then of their place.
    Null and empty texts have none.  Repeated rows and rows with a null ``doc_id`` each get a row.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, found array<struct<kind:string,start:int,end:int,score:double>>"
    return docs.select("doc_id", "text").mapInArrow(_span_batches, schema)


_FOUND = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)


def _span_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            [dict(zip(("kind", "start", "end", "score"), find)) for find in find_personal_data(text.as_py())]
            for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _FOUND)], names=["doc_id", "found"])


def mask_personal_data(text: str | None) -> str | None:
    """``text`` with every find replaced by its kind in brackets; overlapping finds are replaced as one."""
    if not text:
        return text
    parts, free = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in find_personal_data(text)):
        if start >= free:
            parts += [text[free:start], f"[{kind}]"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; other columns, null texts and all rows stay."""

    def masked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([mask_personal_data(text.as_py()) for text in batch.column(at)], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], names=batch.schema.names)

    return docs.mapInArrow(masked, docs.schema)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, a digest and all places of the personal data in every row of ``documents``."""
    spans = personal_spans(read_table(spark, tables, "documents"))
    return spans.select(
        "doc_id",
        *(F.size(_of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in PLAIN_KINDS),
        F.sha2(_listed(_of_kinds(*PLAIN_KINDS)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def _of_kinds(*kinds: str) -> Column:
    return F.filter("found", lambda find: find["kind"].isin(*kinds))


def _listed(found: Column) -> Column:
    text = lambda find: F.concat_ws(":", find["kind"], find["start"].cast("string"), find["end"].cast("string"))
    return F.array_join(F.transform(found, text), ",")
