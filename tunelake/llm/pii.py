"""PII detection using regex matching, checksum validation and context-based scoring.

All logic is in row-level Spark SQL expressions, so a scan needs no shuffle or Python UDF.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.patterns import find_matches, let, redact
from tunelake.llm.rows import text_or_empty

_SUPPORT, _DOUBT = 0.3, 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A match of `pattern` that passes `valid` gets a base confidence of `score`. A nearby
    `supporting` keyword raises it by 0.3, and a `doubting` keyword lowers it by 0.2. Both keyword
    fields are regex alternations.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    doubting: str = "example|sample|dummy"
    valid: Callable[[Column], Column] | None = None


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check that `value` contains 12 to 19 digits and that they pass the Luhn checksum."""

    def compute_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), compute_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_digits(value), is_valid)


def passes_mod_97(value: Column) -> Column:
    """Check that an IBAN has valid mod-97 check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    def is_valid(iban: Column) -> Column:
        rotated = F.concat(F.substring(iban, 5, 30), F.substring(iban, 1, 4))
        remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
        return F.length(iban).between(15, 34) & (remainder == 1)

    return let(F.replace(value, F.lit(" ")), is_valid)


def _has_valid_octets(value: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return F.coalesce(octet.try_cast("int") <= 255, F.lit(False))

    return F.forall(F.split(value, r"\."), is_valid_octet)


def _has_phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


# Patterns and context keywords for each kind of PII. The first five score high enough to meet the
# default threshold regardless of context; the last two require a supporting keyword.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        supporting="e-?mail|mailto|contact|write",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        supporting="ip|address|host|client|server",
        doubting="version|release|section",
        valid=_has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        supporting="card|credit|debit|visa|mastercard|amex|payment",
        doubting="order|invoice|tracking|isbn",
        valid=passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        supporting="phone|telephone|tel|mobile|call|fax",
        valid=_has_phone_length,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        score=0.8,
        supporting="iban|account|bank|transfer",
        valid=passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.3,
        supporting="ssn|social security|taxpayer",
        valid=_is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+.-].)(?<![0-9] .)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
        score=0.3,
        supporting="phone|telephone|tel|mobile|call|fax",
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
    context: int = 40,
) -> Column:
    """Return spans scoring at least `threshold`, as structs of `kind`, `start`, `end` and `score`.

    Spans are sorted by `start`, then by the order of `recognizers`; spans of different kinds may
    overlap. Context keywords are matched within `context` characters of a span.
    """

    def score_matches(order: int, recognizer: Recognizer) -> Column:
        def build_span(match: Column) -> Column:
            def has_keyword(keywords: str) -> Column:
                return match["around"].rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

            has_positive = has_keyword(recognizer.supporting)
            has_negative = has_keyword(recognizer.doubting)
            score = recognizer.score + _SUPPORT * has_positive - _DOUBT * has_negative
            return F.struct(
                match["start"].alias("start"),
                F.lit(order).alias("order"),
                match["end"].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.least(F.round(score, 6), F.lit(1.0)).alias("score"),
            )

        return F.transform(
            find_matches(text, recognizer.pattern, recognizer.valid, context),
            build_span,
        )

    candidates = F.concat(
        *(
            score_matches(order, recognizer)
            for order, recognizer in enumerate(recognizers)
        )
    )
    accepted = F.filter(candidates, lambda span: span["score"] >= threshold)
    return F.transform(F.sort_array(accepted), lambda span: span.dropFields("order"))


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add the detected PII `spans` and the `redacted` text to every row.

    Rows are processed independently, so duplicates get identical results. A null or empty text has
    no spans, and its redacted text is empty.
    """
    text = text_or_empty(text_column)
    docs_with_spans = docs.withColumn(
        "spans", find_pii_spans(text, recognizers, threshold)
    )
    return docs_with_spans.withColumn("redacted", redact(text, F.col("spans")))
