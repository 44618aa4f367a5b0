"""Secrets in texts: known forms by pattern, and unknown random strings by Markov models.

First-order character models are trained on random strings, of all token characters and of digits, and on
ordinary identifiers.  A long run of token characters is taken for a secret if it is likelier under one of
the first, by its log-likelihood ratio per character.  UUIDs name things and are public as a rule, so
they are never taken for random strings.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.license_texts import TEXTS
from tapline.sources.tables import read_table

_TOKEN = "[A-Za-z0-9+/_.=-]"
_ASSIGN = rf"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({_TOKEN}+)"""

#: Kinds in their order of precedence: pattern, group that holds the secret, its least length.
#: A run of AKIA or hex characters that is too short holds no longer one, so their patterns ask for
#: the length at once.  ``random`` steps over assigned values, which ``assign`` has already.
KINDS = {
    "assign": (_ASSIGN, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "random": (rf"{_ASSIGN}|({_TOKEN}{{20,}})", 3, 20),
}
BASE_KINDS = ("assign", "access", "hex")

#: Texts that match neither of these hold no secret of any kind.  Both fail fast in running prose.
_KEY_WORD = r"[PpSsTtAa](?i:assword|asswd|ecret|oken|pi_?key)"
_LONG_RUN = rf"(?<!{_TOKEN}){_TOKEN}{{20}}"
_KNOWN = r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}|" + _ASSIGN
#: What may be a secret, from which no ordinary words are learned.
_CANDIDATE = rf"{_ASSIGN}|{_TOKEN}{{20,}}"
_WORD = r"(?<![a-z0-9])[a-z][a-z0-9]{3,18}(?![a-z0-9])"
_UUID = r"(?i)(?<![0-9a-f])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-f])"

#: Characters of token runs; position 0 stands for any other.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_.=-"
#: Natural logarithm of the likelihood ratio, per character, from which a run is a secret.
MIN_RATIO = 0.3
#: Digests among the random strings that the model learns from.
RANDOM_STRINGS = 5_000
#: Part of each probability that is spread evenly over all characters, whatever was learned.
EVEN_SHARE = 0.1
REPLACEMENT = "[secret]"

#: Running totals are built in chunks of so many, so that their cost stays linear.
_CHUNK = 512


@dataclass(frozen=True)
class StringModel:
    """Log-likelihood ratios (random over ordinary) of each pair of characters, row by row.

    There is one table for each sort of random string.
    """

    tables: tuple[tuple[float, ...], ...]

    def ratio(self, value: Column) -> Column:
        """Log-likelihood ratio of ``value`` per character, for the sort of random string that fits best."""
        return F.greatest(*(self._ratio(value, ratios) for ratios in self.tables))

    def _ratio(self, value: Column, ratios: tuple[float, ...]) -> Column:
        table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
        pairs = F.transform(
            F.sequence(F.lit(1), F.length(value) - 1),
            lambda i: F.get(table, _code(F.substring(value, i, 1)) * _WIDTH + _code(F.substring(value, i + 1, 1))),
        )
        return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x) / F.length(value)


_WIDTH = len(ALPHABET) + 1


def _code(character: Column) -> Column:
    return F.instr(F.lit(ALPHABET), character)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secret spans of every row of ``documents``."""
    return secret_spans(read_table(spark, tables, "documents"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every row of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known forms.  ``spans`` lists all finds as
    ``kind:start:end``, comma-joined, by start and then by kind as in ``KINDS``; positions are code
    points and the end is exclusive.  ``base_sha256`` is the digest of that list without ``random``.
    Spans of different kinds may overlap.  Null and empty texts have no spans; repeated rows and rows
    with a null ``doc_id`` each get a row.
    """
    model = learn_strings(ordinary_words(docs))
    found = docs.select("doc_id", _suspicious(F.col("text")).alias("text"))
    for kind in KINDS:
        found = _with_spans(found, kind, model)
    spans = found.select(
        "doc_id",
        *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS),
        _listed(BASE_KINDS).alias("base"),
        _listed(tuple(KINDS)).alias("spans"),
    )
    return spans.select(
        "doc_id", *(f"n_{kind}" for kind in BASE_KINDS), F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans"
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; other columns are unchanged.

    All rows stay.  Of an assignment only the value is replaced.
    """
    model = learn_strings(ordinary_words(docs))
    columns = docs.columns
    docs = docs.withColumn("_suspicious", _suspicious(F.col("text")))
    for kind, (pattern, _, _) in KINDS.items():
        docs = _with_matches(docs, F.col("_suspicious"), pattern, kind)
        kept = F.zip_with(
            "_pieces",
            "_matches",
            lambda piece, match: F.concat(
                piece,
                F.when(match.isNull(), "")
                .when(_is_secret(match["value"], kind, model), F.concat(_before(match), F.lit(REPLACEMENT)))
                .otherwise(match["whole"]),
            ),
        )
        text = F.when(F.size("_matches") > 0, F.array_join(kept, "")).otherwise(F.col("_suspicious"))
        docs = docs.withColumn("_suspicious", text).select(*columns, "_suspicious")
    text = F.when(F.col("_suspicious") != "", F.col("_suspicious")).otherwise(F.col("text"))
    return docs.withColumn("text", text).select(*columns)


def _before(match: Column) -> Column:
    """What stands in a match before the secret itself."""
    return F.substring(match["whole"], F.lit(1), F.length(match["whole"]) - F.length(match["value"]))


def _suspicious(text: Column) -> Column:
    """``text`` if it may hold a secret, else an empty text, which later steps pass over quickly."""
    return F.when(_may_hold_secret(text), text).otherwise(F.lit(""))


def _may_hold_secret(text: Column) -> Column:
    return text.rlike(_KEY_WORD) | text.rlike(_LONG_RUN)


def _with_matches(rows: DataFrame, text: Column, pattern: str, kind: str) -> DataFrame:
    """``rows`` with the ``_matches`` (whole, value) of ``pattern`` and the ``_pieces`` around them."""
    group = KINDS[kind][1]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    return rows.withColumns(
        {
            "_matches": F.zip_with(whole, value, lambda w, v: F.struct(w.alias("whole"), v.alias("value"))),
            "_pieces": F.split(text, pattern, -1),
        }
    )


def _with_spans(rows: DataFrame, kind: str, model: StringModel) -> DataFrame:
    """``rows`` with a column named ``kind``: the (start, end) of its secrets in ``text``.

    Outer columns are used outside of lambda functions only: Catalyst may put a column's definition
    in place of its name, and would then repeat it for every element.
    """
    columns = rows.columns
    rows = _with_matches(rows, F.col("text"), KINDS[kind][0], kind)
    sizes = F.zip_with(
        "_pieces", "_matches", lambda piece, match: F.length(piece) + F.coalesce(F.length(match["whole"]), F.lit(0))
    )
    rows = rows.withColumn("_sizes", sizes)
    rows = rows.withColumn(
        "_sums", F.transform(F.sequence(F.lit(1), F.size("_sizes"), F.lit(_CHUNK)), lambda i: _sums(F.slice("_sizes", i, _CHUNK)))
    )
    ends = F.zip_with(
        "_sums",
        _sums(F.concat(F.array(F.lit(0)), F.transform("_sums", lambda sums: F.element_at(sums, -1)))),
        lambda sums, before: F.transform(F.coalesce(sums, F.array().cast("array<int>")), lambda x: x + before),
    )
    spans = F.zip_with(F.flatten(ends), "_matches", lambda end, match: F.struct(end.alias("end"), match.alias("match")))
    secrets = F.filter(spans, lambda span: span["match"].isNotNull() & _is_secret(span["match"]["value"], kind, model))
    placed = F.transform(
        secrets, lambda span: F.struct((span["end"] - F.length(span["match"]["whole"])).alias("start"), span["end"].alias("end"))
    )
    return rows.select(*columns, F.when(F.size("_matches") > 0, placed).otherwise(F.array().cast("array<struct<start:int,end:int>>")).alias(kind))


def _sums(sizes: Column) -> Column:
    """Running totals of a short array."""
    return F.aggregate(
        sizes,
        F.array().cast("array<int>"),
        lambda sums, size: F.array_append(sums, size + F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))),
    )


def _is_secret(value: Column, kind: str, model: StringModel) -> Column:
    long_enough = F.length(value) >= KINDS[kind][2]
    if kind != "random":
        return long_enough
    # The array binds what is left without UUIDs to a name, so that it is not worked out again for each character.
    rest = F.array(F.regexp_replace(value, _UUID, ""))
    judged = F.exists(rest, lambda text: F.when(F.length(text) >= KINDS[kind][2], model.ratio(text) >= MIN_RATIO).otherwise(False))
    return F.when(long_enough & ~value.rlike(_KNOWN), judged).otherwise(False)


def _listed(kinds: tuple[str, ...]) -> Column:
    """The spans of ``kinds`` as text, by start and then by kind."""
    names = F.array(*map(F.lit, kinds))
    marked = (_ranked(kind, rank) for rank, kind in enumerate(kinds))
    text = lambda span: F.concat_ws(":", F.get(names, span["rank"]), span["start"].cast("string"), span["end"].cast("string"))
    return F.array_join(F.transform(F.sort_array(F.concat(*marked)), text), ",")


def _ranked(kind: str, rank: int) -> Column:
    return F.transform(kind, lambda span: F.struct(span["start"], F.lit(rank).alias("rank"), span["end"]))


def ordinary_words(docs: DataFrame) -> DataFrame:
    """``word``: the different words and identifiers of all texts, and those of licences, in lower case.

    Each counts once, however many copies a text has.  Assigned values and runs that are long enough for a
    random string are left out, so that no secret is learned as ordinary.  The words of licences make sure
    that there is enough to learn from.
    """
    text = F.col("text")
    plain = F.lower(F.when(_may_hold_secret(text), F.regexp_replace(text, _CANDIDATE, " ")).otherwise(text))
    words = docs.select(F.explode_outer(F.regexp_extract_all(plain, F.lit(_WORD), F.lit(0))).alias("word"))
    known = sorted({word for _, licence in TEXTS for word in re.findall(_WORD, licence.lower())})
    return words.unionByName(docs.sparkSession.createDataFrame([(word,) for word in known], "word string")).distinct()


def learn_strings(words: DataFrame) -> StringModel:
    """Train one model on ``word``, and two on ``RANDOM_STRINGS`` digests in Base64 and on the digits of these digests.

    Words count in lower case, in capitals and capitalised.  Numbers in identifiers are short, so the end of a word
    counts as what follows its last digit.  Only the counts of character pairs reach the driver, at most one for
    each pair and model.
    """
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    sorts = F.array(
        F.struct(F.lit("any").alias("sort"), F.base64(F.unhex(digest)).alias("value")),
        F.struct(F.lit("digits").alias("sort"), F.regexp_replace(digest, "[a-f]", "").alias("value")),
    )
    ordinary = words.select(F.lit("ordinary").alias("sort"), F.regexp_replace("word", "(?<=[0-9])$", " ").alias("value"))
    strings = ordinary.unionByName(words.sparkSession.range(RANDOM_STRINGS).select(F.inline(sorts)))
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))
    pairs = strings.where("length(value) > 1").select("sort", F.explode_outer(pairs).alias("pair"))
    counts = {sort: [0] * _WIDTH**2 for sort in ("ordinary", "any", "digits")}
    for sort, pair, n in pairs.groupBy("sort", "pair").count().collect():
        for first, second in [pair, pair.upper(), pair.capitalize()] if sort == "ordinary" else [pair]:
            counts[sort][(ALPHABET.find(first) + 1) * _WIDTH + ALPHABET.find(second) + 1] += n
    usual = _log_chances(counts["ordinary"])
    return StringModel(tuple(_ratios(_log_chances(counts[sort]), usual) for sort in ("any", "digits")))


def _ratios(random: list[float], ordinary: list[float]) -> tuple[float, ...]:
    ratios = [r - o for r, o in zip(random, ordinary)]
    # A character that follows itself, as in ruled lines, is no sign of a random string.
    ratios[:: _WIDTH + 1] = [min(ratio, 0.0) for ratio in ratios[:: _WIDTH + 1]]
    return tuple(ratios)


def _log_chances(counts: list[int]) -> list[float]:
    """Logarithm of the chance of each character after each; even chances after those never seen."""
    found = []
    for start in range(0, len(counts), _WIDTH):
        after = counts[start : start + _WIDTH]
        total = sum(after)
        shares = [n / total if total else 1 / _WIDTH for n in after]
        found += [math.log((1 - EVEN_SHARE) * share + EVEN_SHARE / _WIDTH) for share in shares]
    return found
