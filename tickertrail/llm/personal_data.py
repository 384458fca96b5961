"""Detect and redact personal data (PII) in pure Spark SQL, without a shuffle.

Each PII type has a regex that finds candidate spans, a validator (often a checksum) that confirms
them, and context keywords that boost the score of nearby spans. Types recognisable by format alone
have a base score above the default threshold; the others are only reported with a keyword nearby.

The patterns are written to run in linear time and constant stack space in Java's regex engine, even
on very long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    array_sort,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    explode,
    flatten,
    forall,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from tickertrail.llm.frames import pack_rows, sanitized_text, unpack_rows

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.3, 0.2
# Keywords that, just before a span, suggest it identifies an object rather than a person.
_NON_PII_KEYWORDS = (
    "build checksum commit digest invoice isbn order release serial sku version"
)
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


class PiiType(NamedTuple):
    """Detection rules for one type of PII."""

    name: str
    # Cheap prefilter regex, found in every text that matches ``pattern``, used to skip most texts.
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context_words: str


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits has a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    values = transform(split(reverse(digits), ""), luhn_value)
    return aggregate(values, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an uppercase alphanumeric IBAN has valid check digits (ISO 7064)."""

    def update_remainder(acc: Column, character: Column) -> Column:
        value = conv(character, 36, 10).try_cast("int")
        return (acc * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), F.left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: _digit_count_validator(min_digits, max_digits)(
        value
    ) & passes_luhn(_extract_digits(value))


def _is_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(value: Column) -> Column:
    n_groups, n_gaps = (
        regexp_count(value, lit(pattern)) for pattern in ("[^:]+", "::")
    )
    is_full = (n_gaps == 0) & (n_groups == 8)
    is_compressed = (n_gaps == 1) & n_groups.between(2, 7)
    return ~value.rlike(":::|^:[^:]|[^:]:$") & (is_full | is_compressed)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _has_letters_and_digits(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def _iban_pattern() -> str:
    """Build an IBAN regex that tries country-specific lengths, then falls back to any length.

    Matching the exact length first avoids consuming a trailing "BIC" or amount.
    """
    country_patterns = [
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*country_patterns, fallback_pattern])})\b"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CARD_KEYWORDS = "amex card carte credit debit karte mastercard tarjeta visa"
_PHONE_KEYWORDS = "call cell fax mobile phone tel telefon telephone"
_NETWORK_KEYWORDS = "address client host ip login server"
PII_TYPES = (
    PiiType(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.9,
        "contact email mail write",
    ),
    PiiType(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.7,
        _NETWORK_KEYWORDS,
    ),
    PiiType(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        _card_validator(16, 19),
        0.8,
        _CARD_KEYWORDS,
    ),
    PiiType(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _digit_count_validator(8, 15),
        0.7,
        _PHONE_KEYWORDS,
    ),
    PiiType(
        "iban",
        "[0-9]",
        _iban_pattern(),
        lambda value: passes_mod97(replace(value, lit(" "))),
        0.9,
        "account bank compte cuenta iban konto",
    ),
    PiiType(
        "short_card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        _card_validator(13, 15),
        0.3,
        _CARD_KEYWORDS,
    ),
    # The next two handle values adjacent to another number, where the patterns above overmatch.
    PiiType(
        "adjoining_card",
        "[0-9]",
        r"(?<=\d[ -])\d{16}(?!\d)|(?<!\d)\d{16}(?=[ -]\d)",
        passes_luhn,
        0.6,
        _CARD_KEYWORDS,
    ),
    PiiType(
        "adjoining_phone",
        "[0-9]",
        r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}\b(?=(?:[ ().-]*+\d){5})",
        _digit_count_validator(11, 13),
        0.6,
        _PHONE_KEYWORDS,
    ),
    PiiType(
        "local_phone",
        "[0-9]",
        r"(?<![\w+])(?<!\d[ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b",
        _digit_count_validator(10, 10),
        0.3,
        _PHONE_KEYWORDS,
    ),
    PiiType(
        "ssn",
        "[0-9]",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_ssn,
        0.4,
        "security social ssn",
    ),
    PiiType(
        "ipv6",
        ":",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{0,4}(?![\w:])",
        _is_ipv6,
        0.6,
        _NETWORK_KEYWORDS,
    ),
    PiiType(
        "secret",
        "[0-9]",
        r"(?<![\w-])[\w-]{20,}+",
        _has_letters_and_digits,
        0.3,
        "apikey bearer key password secret token",
    ),
)


def find_personal_data(
    docs: DataFrame, min_score: float = MIN_SCORE, kinds: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Add a ``spans`` array of (``kind``, ``start``, ``end``, ``score``), ordered by kind and start.

    Offsets are zero-based code points, end exclusive. Each type uses its leftmost non-overlapping
    matches, and a match that fails validation is not retried. Spans of different types may overlap.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so duplicates get the same result. An existing ``spans`` column is overwritten,
    and empty input gives empty output.
    """
    return unpack_rows(_with_spans(docs, min_score, kinds), spans=col("spans"))


def redact_personal_data(
    docs: DataFrame, min_score: float = MIN_SCORE, kinds: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Replace each span found by `find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans,
    including nulls, are unchanged.
    """
    sortable_spans = transform(
        "spans",
        lambda span: struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    redacted = _let(_redact_spans, array_sort(sortable_spans), split("text", ""))
    text = when(size("spans") > 0, redacted).otherwise(col("row.text"))
    return unpack_rows(_with_spans(docs, min_score, kinds), text=text)


def _with_spans(
    docs: DataFrame, min_score: float, kinds: Sequence[PiiType]
) -> DataFrame:
    hints = list(dict.fromkeys(kind.hint for kind in kinds))

    def detect_spans(text: Column) -> Column:
        def find_candidates(*has_hint: Column) -> Column:
            by_kind = [
                when(has_hint[hints.index(k.hint)], _find_scored_spans(text, k))
                for k in kinds
            ]
            return flatten(array_compact(array(*by_kind)))

        candidates = _let(find_candidates, *[text.rlike(hint) for hint in hints])
        return F.filter(candidates, lambda span: span["score"] >= min_score)

    # A generator is evaluated once per row, wherever the optimizer moves references to its output.
    spans = explode(array(_let(detect_spans, sanitized_text())))
    return pack_rows(docs, sanitized_text().alias("text"), spans.alias("spans"))


def _find_scored_spans(text: Column, kind: PiiType) -> Column:
    """Return one span per regex match, with a null score if the match fails validation.

    Offsets and context are both derived from the gaps between matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            value = matches[index]
            score = when(
                kind.is_valid(value), _context_score(kind, gaps[index], gaps[index + 1])
            )
            return struct(
                lit(kind.name).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                score.alias("score"),
            )

        end_deltas = transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return transform(
            _scan(end_deltas, lambda left, right: left + right), build_span
        )

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = split(text, kind.pattern)
        return when(
            size(matches) > 0,
            _let(lambda bound_gaps: build_spans(matches, bound_gaps), gaps),
        )

    return _let(build_spans_if_matched, regexp_extract_all(text, lit(kind.pattern), 0))


def _context_score(kind: PiiType, before: Column, after: Column) -> Column:
    def has_keyword(text: Column, keywords: str) -> Column:
        return text.rlike(
            rf"(?i)(?<!\p{{L}})({'|'.join(keywords.split())})(?!\p{{L}})"
        ).cast("int")

    before = F.right(before, lit(CONTEXT_CHARS))
    after = F.left(after, lit(CONTEXT_CHARS))
    boost = _SUPPORT * has_keyword(concat_ws(" ", before, after), kind.context_words)
    score = kind.score + boost - _DOUBT * has_keyword(before, _NON_PII_KEYWORDS)
    return F.round(least(score, lit(1.0)), 2)


def _redact_spans(spans: Column, characters: Column) -> Column:
    """Join ``characters``, replacing ``spans`` with placeholders. Spans must be sorted by start."""

    def slice_text(start: Column, end: Column) -> Column:
        return array_join(F.slice(characters, start + 1, end - start), "")

    def build_text(max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            is_disjoint = span["start"] >= max_ends[index]
            return when(
                is_disjoint,
                concat(slice_text(max_ends[index], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return _let(build_text, _scan(array_prepend(spans["end"], 0), greatest))


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (Hillis-Steele). Appending one by one would be quadratic."""

    def scan_step(totals: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            totals,
            lambda total, index: when(
                index >= stride, combine(totals[index - stride], total)
            ).otherwise(total),
        )

    def run_scan(bound_values: Column) -> Column:
        powers = sequence(lit(0), log2(size(bound_values) + 1).cast("int"))
        return aggregate(powers, bound_values, scan_step)

    return _let(run_scan, values)


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value only once however often ``body`` uses it."""
    names = [f"value_{index}" for index in range(len(values))]
    bindings = struct(*[value.alias(name) for value, name in zip(values, names)])
    return transform(array(bindings), lambda row: body(*[row[name] for name in names]))[
        0
    ]
