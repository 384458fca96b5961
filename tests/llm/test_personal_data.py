"""Tests for PII detection: spans against reference regexes, checksums, context and redaction.

All addresses, numbers and keys in this module are synthetic.
"""

import hashlib
import random
import re

from tests.llm.support import collect_by_id, documents, read_texts_by_id
from tickertrail.llm.personal_data import find_personal_data, redact_personal_data
from tickertrail.llm.queries import personal_data_spans


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value: str) -> bool:
    return (
        sum(
            sum(divmod(d << n % 2, 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def found(spark, texts: list[str]) -> list[list[tuple]]:
    rows = collect_by_id(find_personal_data(documents(spark, texts)))
    return [
        [
            (span.kind, text[span.start : span.end], span.score)
            for span in rows[doc_id].spans
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_query_matches_reference_regexes(spark, small_data, tmp_path):
    fragments = "a@b.c + _ . . - 1 0000000000025 256 10.0.0.1 😀 é x @".split()
    fragments += ["4111111111111111", "+49(30)123456"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=n % 40)) for n in range(600)
    ]
    documents(spark, [*texts, None]).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (small_data, str(tmp_path)):
        rows = collect_by_id(personal_data_spans(spark, data_dir))
        for doc_id, text in read_texts_by_id(data_dir).items():
            spans = find_reference_spans(text)
            counts = [
                sum(span.startswith(kind) for span in spans)
                for kind in REFERENCE_PII_RULES
            ]
            digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
            assert rows[doc_id][:6] == (doc_id, *counts, digest)
            assert rows[doc_id].spans.startswith(",".join(spans))


def test_validates_spans_with_checksums(spark):
    iban = "GB82 WEST 1234 5698 7654 32"
    card = "4111-1111-1111-1111"
    texts = [
        iban,
        iban.replace("82", "83"),
        card,
        card[:-1] + "2",
        "at 2001:db8::1 or 12:30:45",
    ]
    assert found(spark, texts) == [
        [("iban", iban, 0.9)],
        [],
        [("card", card, 0.8)],
        [],
        [("ipv6", "2001:db8::1", 0.6)],
    ]


def test_detects_adjacent_numbers(spark):
    phone = "+1 (555) 010-9999"
    card = "4111111111111111"
    [spans] = found(spark, [f"{phone} {card} {card[:-1]}2"])
    assert spans == [("adjoining_card", card, 0.6), ("adjoining_phone", phone, 0.6)]


def test_iban_span_ends_at_country_specific_length(spark):
    ibans = ["BE68 5390 0754 7034", "AT611904300234573201", "NO93 8601 1117 947"]
    cases = [
        (iban, suffix)
        for iban in ibans
        for suffix in ("", " BIC: GEBABEBB", " EUR 20", " 1500")
    ]
    spans = found(spark, [iban + suffix for iban, suffix in cases])
    detected = [
        [value for kind, value, _ in doc_spans if kind == "iban"] for doc_spans in spans
    ]
    assert detected == [[iban] for iban, _ in cases]


def test_context_words_adjust_score(spark):
    key = "0123456789abcdef0123456789abcdef"
    cases = {
        f'token = "{key}"': [("secret", key, 0.6)],
        f"see {key}": [],
        f"token {'far ' * 12} {key}": [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "SSN: 666-45-6789": [],
        "378282246310005 (Amex)": [("short_card", "378282246310005", 0.6)],
        "call (555) 010-9999": [("local_phone", "(555) 010-9999", 0.6)],
        "call +1 (555) 010-9999": [("phone", "+1 (555) 010-9999", 1.0)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
    }
    assert found(spark, list(cases)) == list(cases.values())


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 50_000,
        "é a@b.c" * 20_000,
    ]
    spans = found(spark, texts)
    assert [len(doc_spans) for doc_spans in spans] == [0, 0, 0, 1, 20_000]
    assert {value for _, value, _ in spans[4]} == {"a@b.c"}


def test_redacts_overlapping_spans_once(spark):
    texts = ["😀 a@b.org, x@10.0.0.1.net and 10.0.0.2", "10.0.0.3 ok", "clean", None]
    rows = collect_by_id(redact_personal_data(documents(spark, texts)))
    expected = ["😀 [EMAIL], [EMAIL] and [IP]", "[IP] ok", "clean", None]
    assert [rows[doc_id].text for doc_id in range(4)] == expected


def test_query_plan_has_no_python_udf_or_shuffle(spark, small_data, capsys):
    personal_data_spans(spark, small_data).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
