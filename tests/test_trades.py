"""Tests for message and frame parsing. All inputs, including malformed ones, are synthetic."""

import json

from tests.support import (
    INF,
    NAN,
    T0_MS,
    assert_rows,
    at,
    create_df,
    create_trade_log,
    trade_message,
    collect_sorted_rows,
    table,
)
from tickstream.jobs.audit import quarantine_rejects
from tickstream.operators.frames import count_by_shape, extract_trade_records
from tickstream.operators.messages import with_message_fields
from tickstream.operators.trades import (
    parse_finite_trades,
    parse_valid_trades,
    with_verdict,
)

VALID_MESSAGE = (
    '{"e":"trade","E":1700000000123,"s":"AAA","t":7,"p":"1.50","q":"0.25",'
    '"T":1700000000120,"m":true}'
)

VALIDATION_CASES = [
    (VALID_MESSAGE, "valid"),
    (trade_message(symbol=""), "valid"),
    (trade_message(price=0), "valid"),
    (trade_message(extra={"p": "-1", "e": "other"}), "valid"),
    (None, "not_object"),
    ("", "not_object"),
    ("junk", "not_object"),
    ("5", "not_object"),
    ("null", "not_object"),
    (VALID_MESSAGE[:-1], "not_object"),
    (VALID_MESSAGE + " trailing", "not_object"),
    (f"[{VALID_MESSAGE}]", "not_object"),
    (VALID_MESSAGE + ',"x":1', "not_object"),
    (f'5,"value":{VALID_MESSAGE}', "not_object"),
    (VALID_MESSAGE + ',"well_formed":true} junk', "not_object"),
    (VALID_MESSAGE + "] junk", "not_object"),
    (VALID_MESSAGE.replace('"', "'"), "not_object"),
    ("{}", "not_trade"),
    (trade_message(e="TRADE"), "not_trade"),
    (trade_message(symbol=None, price="junk"), "no_symbol"),
    (trade_message(price="abc"), "bad_price"),
    (trade_message(price="0x1p3"), "bad_price"),
    (trade_message(price=-1), "bad_price"),
    (trade_message(price=True), "bad_price"),
    (trade_message(price=None, E=None), "bad_price"),
    (trade_message(E=None), "bad_time"),
    (trade_message(E=str(T0_MS)), "bad_time"),
    (trade_message(E=T0_MS + 0.5), "bad_time"),
    (trade_message(E=2**70), "bad_time"),
]


def test_verdict_reports_first_failed_validation_rule(spark):
    log_df = create_trade_log(spark, [message for message, _ in VALIDATION_CASES])
    assert_rows(
        with_verdict(log_df).select("record_value", "verdict"), VALIDATION_CASES
    )
    assert_rows(
        parse_valid_trades(log_df).select("log_offset"), [(0,), (1,), (2,), (3,)]
    )


def test_parses_supported_price_formats(spark):
    prices = {
        " 6 ": 6.0,
        "5f": 5.0,
        "1e3": 1e3,
        2.5: 2.5,
        "nan": NAN,
        "Infinity": INF,
        "inf": INF,
    }
    log_df = create_trade_log(
        spark, [trade_message(price=raw_price) for raw_price in prices]
    )
    assert_rows(
        parse_valid_trades(log_df).select("log_offset", "price"),
        list(enumerate(prices.values())),
    )
    assert parse_finite_trades(log_df).count() == 4


def test_event_time_is_in_milliseconds_and_quantity_is_optional(spark):
    log_df = create_trade_log(
        spark, [trade_message(0.123, q="?"), trade_message(E=1_700_000_000, q=2)]
    )
    assert_rows(
        parse_valid_trades(log_df).select("event_time", "qty"),
        [(at(0.123), None), (at((1_700_000_000 - T0_MS) / 1000), 2.0)],
    )


def test_fast_path_extraction_matches_json_parsing(spark):
    standard_messages = [
        VALID_MESSAGE,
        VALID_MESSAGE.replace('"t":7', f'"t":{2**70}'),
        VALID_MESSAGE.replace("AAA", "t"),
    ]

    def extract_fields(messages, expect_fast_path):
        df = with_message_fields(
            create_df(spark, "text string", [(m,) for m in messages]), "text"
        )
        assert collect_sorted_rows(df.select("is_usual").distinct()) == [
            (expect_fast_path,)
        ]
        return df.drop("text", "is_usual")

    assert_rows(
        extract_fields(standard_messages, True),
        extract_fields([f" {m}" for m in standard_messages], False),
    )


def test_quarantine_keeps_every_rejected_record_unchanged(spark, tmp_path):
    log_df = create_trade_log(
        spark, [VALID_MESSAGE, "junk", None, trade_message(price="?")]
    )
    counts_df = quarantine_rejects(log_df.union(log_df), str(tmp_path / "rejects"))
    assert_rows(
        counts_df.select("verdict", "messages", "first_logged_at", "last_logged_at"),
        [
            ("valid", 2, at(0), at(0)),
            ("not_object", 4, at(1), at(2)),
            ("bad_price", 2, at(3), at(3)),
        ],
    )
    rejected_df = with_verdict(log_df.union(log_df)).filter("verdict <> 'valid'")
    assert_rows(spark.read.parquet(str(tmp_path / "rejects")), rejected_df)


def create_feed_frames(spark, payloads):
    return table(
        spark,
        "feed_frames",
        [(i, at(i), payload) for i, payload in enumerate(payloads)],
    )


FRAMES = [
    f'{{"stream":"aaa@trade","data":{VALID_MESSAGE}}}',
    f'[5, {trade_message(symbol="B")}, {{"data": {VALID_MESSAGE}}}, {json.dumps(VALID_MESSAGE)}, {trade_message(e="quote")}]',
    trade_message(symbol=12, price=2, E="soon"),
    '{"data": 5, "e": "trade", "s": "C"}',
    json.dumps({"data": VALID_MESSAGE}),
    f'{{"data": {{"data": {VALID_MESSAGE}}}}}',
    trade_message(symbol=""),
    trade_message(symbol={"nested": 1}),
    "[]",
    '"text"',
    "",
    VALID_MESSAGE[:30],
    VALID_MESSAGE + ',"x":1',
    f'[{VALID_MESSAGE}],"x":1',
    '1,"x":2',
]


def test_frames_are_unwrapped_only_one_level(spark):
    records_df = extract_trade_records(create_feed_frames(spark, FRAMES))
    assert_rows(
        records_df.select(
            "frame_id", "element_no", "record_key", "event_ms", "price_text"
        ),
        [
            (0, 0, "AAA", T0_MS + 123, "1.50"),
            (1, 1, "B", T0_MS, "100"),
            (2, 0, "12", None, None),
            (3, 0, "C", None, None),
        ],
    )


def test_records_preserve_all_fields_and_values(spark):
    message = {
        "e": "trade",
        "E": 1.5,
        "s": "Æ測",
        "p": 1e-7,
        "x": {"deep": [None, 2**70, "\n"]},
    }
    payloads = [json.dumps(frame) for frame in (message, [message], {"data": message})]
    values = collect_sorted_rows(
        extract_trade_records(create_feed_frames(spark, payloads)).select(
            "record_value"
        )
    )
    assert [json.loads(value) for (value,) in values] == [message] * 3


def test_shape_counts_account_for_every_frame(spark):
    assert_rows(
        count_by_shape(create_feed_frames(spark, FRAMES)),
        [
            ("envelope", 2, 2, 1),
            ("array", 2, 5, 1),
            ("bare", 5, 5, 2),
            ("scalar", 1, 0, 0),
            ("unreadable", 5, 0, 0),
        ],
    )
