"""Test all-or-nothing decoding of pages and responses. The malformed bodies are synthetic."""

from tests.support import at, make_input_df, make_response, to_sorted_rows
from tickertrail.plans.price_audits import validate_responses
from tickertrail.sources.responses import EMPTY, MALFORMED, OK, decode_responses
from tickertrail.sources.tables import VersionedTable

# (body, expected post count) pairs. A count of None marks a malformed page.
PAGE_CASES = [
    ("[]", 0),
    (' [\n{"id": 1}\n] ', 1),
    ('[{}, {"id": null, "text": null, "entities": null, "other": [1, {}]}]', 2),
    ('[{"id": 1, "entities": {"symbols": [null, {}, {"text": null}]}}]', 1),
    (None, None),
    ("", None),
    ("null", None),
    ('{"id": 1}', None),
    ('[{"id": 1}, {"id": 2', None),
    ('[{"id": 1}] trailing', None),
    ('[{"id": 1}],[{"id": 2}]', None),
    ('[{"id": 1}]]}', None),
    ('[{"id":1}]],"x":[1', None),
    ('[{"id":1}],[]],"x":[1', None),
    ("[{'id': 1}]", None),
    ("[null]", None),
    ("[1]", None),
    ('[{"id": "1"}]', None),
    ('[{"id": 1.5}]', None),
    ('[{"id": 99999999999999999999}]', None),
    ('[{"id": 1, "text": 5}]', None),
    ('[{"id": 1, "created_at": {}}]', None),
    ('[{"id": 1, "entities": []}]', None),
    ('[{"id": 1, "entities": {"symbols": ["A"]}}]', None),
    ('[{"id": 1, "entities": {"symbols": [{"text": 3}]}}]', None),
]

RESPONSE_CASES = [
    (
        b'{"candles": [{"datetime": 1, "open": 1, "close": 1.5e0, "high": null, "x": "y"}]}',
        OK,
    ),
    (b'\n{"candles":\n[{}, {"datetime": -1}]}\n', OK),
    (b'{"candles": [{"datetime": 9223372036854775807}]}', EMPTY),
    (b"{}", EMPTY),
    (b'{"error": "busy"}', EMPTY),
    (b'{"candles": null}', EMPTY),
    (b'{"candles": []}', EMPTY),
    (b'{"candles": [{"open": 1}], "corrupt": "an unused field"}', EMPTY),
    (None, MALFORMED),
    (b"", MALFORMED),
    (b" ", MALFORMED),
    (b"null", MALFORMED),
    (b"<html>", MALFORMED),
    (b'[{"candles": []}]', MALFORMED),
    (b'{"candles": [], "symbol": "\xff"}', MALFORMED),
    (b'{"candles": [{"datetime": 1}]', MALFORMED),
    (b'{"candles": [{"datetime": 1}]}{}', MALFORMED),
    (b'{"candles": ""}', MALFORMED),
    (b'{"candles": {"datetime": 1}}', MALFORMED),
    (b'{"candles": [{"datetime": 1}, null]}', MALFORMED),
    (b'{"candles": [{"datetime": 1.5}]}', MALFORMED),
    (b'{"candles":[{"datetime":1}]}],"x":[1', MALFORMED),
    (b'{"candles":[{"datetime":1}]},{}],"x":[1', MALFORMED),
    (b'{"candles":[{"datetime":1}]}],"closed":true} <html>', MALFORMED),
    (b'{}],"documents":[{"candles":[{"datetime":1}]}', MALFORMED),
    (b'{"candles": [{"datetime": 1, "open": "1"}]}', MALFORMED),
    (b'{"candles": [{"datetime": 1, "open": NaN}]}', MALFORMED),
]


def test_responses_are_classified(spark):
    rows = [make_response(i, "A", body) for i, (body, _) in enumerate(RESPONSE_CASES)]
    decoded_df = decode_responses(make_input_df(spark, "quote_responses", rows))
    statuses = dict(to_sorted_rows(decoded_df.select("response_id", "status")))
    assert [
        (body, statuses[i]) for i, (body, _) in enumerate(RESPONSE_CASES)
    ] == RESPONSE_CASES


def test_response_with_only_out_of_range_timestamps_is_empty(spark):
    body = (
        b'{"candles": [{"datetime": 1609718400000000}, {"datetime": -62135596800001}]}'
    )
    decoded_df = decode_responses(
        make_input_df(spark, "quote_responses", [make_response(1, "A", body)])
    )
    assert to_sorted_rows(validate_responses(decoded_df)) == [
        (1, "A", EMPTY, 0, None, None)
    ]
