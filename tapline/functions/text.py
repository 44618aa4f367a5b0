"""Render values and records as text.

Floats are written the way Java prints a ``float``: the shortest decimal that
reads back as the same 32-bit value, at least one digit after the point, plain
notation for magnitudes in [10^-3, 10^7) and ``d.dddE<n>`` otherwise; ``NaN``,
``Infinity`` and ``-Infinity`` by name.  Spark's own cast to string relies on the
JVM's ``Float.toString``, which before Java 19 is not always shortest, so the
digits are found here: the first precision (1 to 9 significant digits) whose
rounding of the exact value (half to even, so a tie takes the even digit) reads
back as the same float.

``shortest_float_texts`` does this for an array of floats.  ``with_float_text`` keeps
Spark's cast where it is sure to be shortest and searches only in the few rows with other values.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_FLOAT_DIGITS = 9  # any 32-bit float round-trips with 9 significant digits
EXPANSION_DIGITS = 17  # digits of the value's exact decimal expansion that are looked at


def _expansion(value: Column) -> tuple[Column, Column, Column]:
    """(sign, 17 significant digits, decimal exponent) of a finite non-zero float.

    A float widened to double is exact, and every tie between two candidates of
    at most 9 digits has at most 10 significant digits, so 17 digits of the
    double's decimal form decide the rounding exactly.
    """
    sci = F.when(value.isNotNull(), F.format_string(f"%.{EXPANSION_DIGITS - 1}E", value.cast(T.DoubleType())))
    mantissa = F.substring_index(sci, "E", 1)
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mantissa, r"[-.]", "")
    exponent = F.substring_index(sci, "E", -1).cast(T.IntegerType())
    return sign, digits, exponent


def _rounded(digits: Column, exponent: Column, precision: Column | int) -> tuple[Column, Column]:
    """(significand, exponent) of the expansion rounded half-even to ``precision`` digits."""
    p = F.lit(precision) if isinstance(precision, int) else precision
    head = F.substring(digits, F.lit(1), p).try_cast(T.LongType())
    rest = F.substring(digits, p + 1, F.lit(EXPANSION_DIGITS))
    half = F.rpad(F.lit("5"), F.lit(EXPANSION_DIGITS) - p, "0")
    # Equal-length digit strings compare as numbers.
    up = (rest > half) | ((rest == half) & (head % 2 == 1))
    bumped = head + F.when(up, F.lit(1)).otherwise(F.lit(0))
    carry = bumped == F.pow(F.lit(10), p).cast(T.LongType())
    significand = F.when(carry, F.pow(F.lit(10), p - 1).cast(T.LongType())).otherwise(bumped)
    return significand, exponent + F.when(carry, F.lit(1)).otherwise(F.lit(0))


def _fits(value: Column, sign: Column, digits: Column, exponent: Column, precision: Column) -> Column:
    """Whether the half-even rounding to ``precision`` digits reads back as ``value``."""
    significand, exp = _rounded(digits, exponent, precision)
    text = F.concat(
        sign, significand.cast(T.StringType()), F.lit("E"), (exp - (precision - 1)).cast(T.StringType())
    )
    return text.try_cast(T.FloatType()) == value


def _search_precision(value: Column, sign: Column, digits: Column, exponent: Column) -> Column:
    """The fewest digits that read back, by trying 1..9 (a fold that stops at the first fit)."""

    def step(found: Column, precision: Column) -> Column:
        return (
            F.when(found > 0, found)
            .when(_fits(value, sign, digits, exponent, precision), precision)
            .otherwise(F.lit(0))
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(MAX_FLOAT_DIGITS)), F.lit(0), step)


def _jvm_digit_count(value: Column) -> Column:
    """Significant digits in the JVM's own rendering of ``value``; it always reads back."""
    mantissa = F.substring_index(value.cast(T.StringType()), "E", 1)
    digits = F.regexp_replace(mantissa, r"[-.]", "")
    digits = F.regexp_replace(F.regexp_replace(digits, r"\A0+", ""), r"0+\z", "")
    return F.greatest(F.length(digits), F.lit(1))


def _shortest_precision(value: Column, sign: Column, digits: Column, exponent: Column) -> Column:
    """The fewest significant digits whose rounding reads back as ``value``.

    Reading back is monotone in the digit count (the nearest decimal with more
    digits is never farther), so if the JVM's rendering has ``k`` digits and
    ``k - 1`` do not read back, ``k`` is the answer.  Only when the JVM's digits
    are not shortest does the full search run.
    """
    k = _jvm_digit_count(value)
    return F.when(k == 1, k).when(
        ~_fits(value, sign, digits, exponent, k - 1), k
    ).otherwise(_search_precision(value, sign, digits, exponent))


def _shortest(digits: Column, exponent: Column, precision: Column) -> tuple[Column, Column]:
    """(significant digits without trailing zeros, exponent) at the chosen precision."""
    significand, exp = _rounded(digits, exponent, precision)
    return F.regexp_replace(significand.cast(T.StringType()), r"(?<=.)0+\z", ""), exp


def _layout(value: Column, sign: Column, digits: Column, exponent: Column) -> Column:
    """Java's layout of a float from its sign, significant digits and exponent."""
    n = F.length(digits)
    padded = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exponent + 1 - n, F.lit(0))))
    whole = F.substring(padded, F.lit(1), exponent + 1)
    fraction = F.substring(digits, exponent + 2, F.lit(1_000))
    plain_large = F.concat(whole, F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain = F.when(exponent >= 0, plain_large).otherwise(plain_small)
    tail = F.substring(digits, F.lit(2), F.lit(1_000))
    scientific = F.concat(
        F.substring(digits, F.lit(1), F.lit(1)),
        F.lit("."),
        F.when(tail == "", F.lit("0")).otherwise(tail),
        F.lit("E"),
        exponent.cast(T.StringType()),
    )
    magnitude = F.abs(value)
    finite = F.concat(
        sign,
        F.when((magnitude >= F.lit(1e-3)) & (magnitude < F.lit(1e7)), plain).otherwise(scientific),
    )
    return (
        F.when(value.isNull(), F.lit(None).cast(T.StringType()))
        .when(F.isnan(value), F.lit("NaN"))
        .when(value == F.lit(float("inf")), F.lit("Infinity"))
        .when(value == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(
            value == 0,
            F.when(value.cast(T.StringType()).startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")),
        )
        .otherwise(finite)
    )


def shortest_float_texts(values: Column) -> Column:
    """The texts of an array of floats, in Java's form.

    Each step is a lambda function over the results of the one before, so every piece is computed once
    and the plan holds the search once, for however many columns.
    """
    expanded = F.transform(
        values,
        lambda value: _named(
            value=value,
            **dict(zip(("sign", "digits", "exponent"), _expansion(F.when(~_is_special(value), value)))),
        ),
    )
    measured = F.transform(
        expanded,
        lambda x: _named(
            value=x["value"],
            sign=x["sign"],
            digits=x["digits"],
            exponent=x["exponent"],
            precision=_shortest_precision(x["value"], x["sign"], x["digits"], x["exponent"]),
        ),
    )
    cut = F.transform(
        measured,
        lambda x: _named(
            value=x["value"],
            sign=x["sign"],
            **dict(zip(("digits", "exponent"), _shortest(x["digits"], x["exponent"], x["precision"]))),
        ),
    )
    return F.transform(cut, lambda x: _layout(x["value"], x["sign"], x["digits"], x["exponent"]))


def _named(**parts: Column) -> Column:
    return F.struct(*(part.alias(name) for name, part in parts.items()))


def _is_special(value: Column) -> Column:
    return F.isnan(value) | value.isin(float("inf"), float("-inf")) | (value == 0)


# A text of so few significant digits is the only one of its length or less that reads back
# as the same float, so it is already the shortest.
ALWAYS_SHORTEST_DIGITS = 6


def with_float_text(df: DataFrame, columns: list[str], suffix: str = "__text") -> DataFrame:
    """``df`` plus, for each float column ``c``, a string column ``c + suffix``.

    The plain cast is kept where it has at most ``ALWAYS_SHORTEST_DIGITS`` digits, as nearly
    all scores and strengths do.  Only in rows with any other value are the shortest digits searched.
    """
    cast = {c: F.col(c).cast(T.StringType()) for c in columns}
    # With its point, a text of so many characters has no more digits than that.
    long = reduce(or_, (F.length(text) > ALWAYS_SHORTEST_DIGITS + 1 for text in cast.values()))
    searched = df.withColumn("_searched", F.when(long, shortest_float_texts(F.array(*columns))))
    return searched.select(
        *df.columns, *(F.coalesce(F.get("_searched", F.lit(i)), cast[c]).alias(c + suffix) for i, c in enumerate(columns))
    )


def record_text(prefix: str, texts: list[Column], null_text: str = "null") -> Column:
    """``prefix(t1,t2,...)`` from text columns; nothing quoted, a null written ``null``."""
    parts = [F.coalesce(t, F.lit(null_text)) for t in texts]
    return F.concat(F.lit(prefix + "("), F.concat_ws(",", *parts), F.lit(")"))
