"""Test the JSON and CSV decoders against Python's standard library. All payloads, valid or malformed, are synthetic."""

import csv
import io
import itertools
import json
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit, timestamp_seconds

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.tables import add_rows, build_landed_records, message, read_rows
from tradewind.plans.collecting import ingest_lines
from tradewind.schemas import (
    BEHAVIOR_TOPIC,
    DOUBLE,
    INT,
    CSV_SCHEMAS,
    ORDERS_TOPIC,
    PAYMENTS_TOPIC,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP_NTZ,
    make_schema,
)
from tradewind.sinks.home import JobHome
from tradewind.sources.csv_files import read_csv, write_csv
from tradewind.sources.csv_records import (
    LINEAGE_COLUMNS,
    validate_lines,
    select_malformed_lines,
    parse_valid_records,
)
from tradewind.sources.kafka import to_topic_messages
from tradewind.sources.messages import decode
from tradewind.sources.tables import read_table
from tradewind.streaming.consumers import dead_letter_queue


def decode_payloads(spark, payloads, fields):
    messages_df = spark.createDataFrame(
        [message(ORDERS_TOPIC, payload) for payload in payloads],
        TABLE_SCHEMAS["topic_messages"],
    )
    return decode(messages_df, {ORDERS_TOPIC: fields}).orderBy("message_id").collect()


def create_seller_lines_df(spark, lines):
    return spark.createDataFrame(
        build_landed_records("sellers", "sellers.csv", lines),
        TABLE_SCHEMAS["csv_records"],
    )


def test_accepts_only_strict_json_objects(spark):
    invalid_json = [
        b"",
        b" ",
        b"{} x",
        b"{},{}",
        b"{}]",
        b'{"a":1,}',
        b'{"a":NaN}',
        b'{"a":01}',
        b"{'a':1}",
        b"{a:1}",
    ]
    invalid_json += [
        b'{"a":"\t"}',
        b"\xef\xbb\xbf{}",
        b'{"a":"\xc3"}',
        b"{}/**/",
        b"1,2",
        b'"',
    ]
    non_objects = [None, b"null", b"17", b'"{"', b"[{}]"]
    rows = decode_payloads(
        spark, [*invalid_json, *non_objects, b" \r\n{}\n"], ["status"]
    )
    error_kinds = [
        row.payload_problem and row.payload_problem.error_kind for row in rows
    ]
    assert error_kinds == ["deserialization"] * len(invalid_json) + [
        "processing"
    ] * len(non_objects) + [None]


@pytest.mark.parametrize(
    ("field", "readable", "mistyped"),
    [
        (
            "quantity",
            {"-0": 0, "2147483647": 2**31 - 1},
            ["2147483648", "1.0", "1e2", '"1"', "true", "9" * 25],
        ),
        (
            "order_total",
            {"1": 1.0, "1e2": 100.0, "0.1": 0.1, "9" * 25: 1e25},
            ['"1.5"', '"NaN"', "[1]", "false"],
        ),
        ("order_total", {"1e308": 1e308}, ["1e400", "-1e400", "9" * 400, '""']),
        ("status", {'"s"': "s"}, ['{"a": 1, "a": 2}', '"x", "status": 1']),
        (
            "status",
            {'""': "", '"17"': "17", r'"\"a\"\n"': '"a"\n'},
            ["17", "-1e999", "true", "{}", '["a"]'],
        ),
    ],
)
def test_enforces_json_field_types(spark, field, readable, mistyped):
    rows = decode_payloads(
        spark,
        [f'{{"{field}": {text}}}'.encode() for text in [*readable, "null", *mistyped]],
        [field],
    )
    expected = [(value, None) for value in [*readable.values(), None]] + [
        (None, field)
    ] * len(mistyped)
    assert [(row[field], row.mistyped_field) for row in rows] == expected


def test_decoding_fuzzed_payloads_matches_stdlib_json(spark):
    rng = random.Random(11)
    valid_payload = '{"status": "1e3", "trace": [{"a": "\\n"}, true, -1.5], "quantity": 12, "order_total": 3.5, "note": "x"}'

    def mutate_payload():
        start = rng.randrange(len(valid_payload))
        return (
            valid_payload[:start]
            + rng.choice(["", *'{}[]",:\\0.e- \n'])
            + valid_payload[start + rng.choice([0, 1, 1, 5]) :]
        )

    def decode_with_stdlib(payload):
        try:
            event = json.loads(payload)
        except ValueError:
            return "deserialization", None, None
        field_types = [("status", str), ("quantity", int)]
        return None, *(
            event[name] if type(event.get(name)) is field_type else None
            for name, field_type in field_types
        )

    payloads = sorted({mutate_payload() for _ in range(5000)})
    rows = decode_payloads(
        spark,
        [payload.encode() for payload in payloads],
        ["status", "quantity", "order_total"],
    )
    actual = [
        (
            row.payload_problem and row.payload_problem.error_kind,
            row.status,
            row.quantity,
        )
        for row in rows
    ]
    assert dict(zip(payloads, actual)) == {
        payload: decode_with_stdlib(payload) for payload in payloads
    }


def test_matches_top_level_keys_case_sensitively_and_uses_last_duplicate(spark):
    payloads = [
        b'{"Status": "a"}',
        b'{"trace": {"status": "a"}}',
        b'{"status": 1, "status": "b"}',
    ]
    assert [row.status for row in decode_payloads(spark, payloads, ["status"])] == [
        None,
        None,
        "b",
    ]


def test_duplicate_key_in_extra_field_does_not_mask_type_mismatch(spark, data_dir):
    add_rows(
        data_dir,
        topic_messages=[
            message(ORDERS_TOPIC, b'{"status":17,"order_total":1,"x":{"a":1,"a":2}}')
        ],
    )
    dead_letters_df = dead_letter_queue(spark, data_dir).select(
        "consumer_group", "error_kind"
    )
    assert collect_sorted_rows(dead_letters_df) == [
        (consumer_group, "processing")
        for consumer_group in ("analytics", "fraud", "inventory")
    ]


def test_reports_payloads_exceeding_parser_limits(spark):
    oversized_fields = [
        '"x": ' + "[" * 1200 + "]" * 1200,
        '"x": ' + "1" * 1200,
        '"' + "x" * 60_000 + '": 1',
    ]
    valid_fields = '"x": "' + r"\n" * 100_000 + '", "status": "17"'
    *rejected_rows, valid_row = decode_payloads(
        spark,
        [f"{{{body}}}".encode() for body in [*oversized_fields, valid_fields]],
        ["status"],
    )
    assert all(
        "exceeds the parser's limit" in row.payload_problem.error
        for row in rejected_rows
    )
    assert (valid_row.status, valid_row.payload_problem) == ("17", None)


def error_kind(consumer_group, row):
    """Return the expected error kind for a message, or None if it is valid or the group does not consume its topic."""
    required_fields = {
        ("analytics", BEHAVIOR_TOPIC): "action product_id category device country",
        ("analytics", ORDERS_TOPIC): "status order_total",
        ("inventory", ORDERS_TOPIC): "status quantity product_id category warehouse_id",
        ("fraud", ORDERS_TOPIC): "status",
        ("fraud", PAYMENTS_TOPIC): "status",
    }.get((consumer_group, row["topic"]))
    if required_fields is None:
        return None
    try:
        event = (
            None if row["msg_value"] is None else json.loads(row["msg_value"].decode())
        )
    except ValueError:
        return "deserialization"
    if not isinstance(event, dict):
        return "processing"
    if row["topic"] == PAYMENTS_TOPIC and event.get("status") in (
        "initiated",
        "success",
    ):
        required_fields += " amount account_age_days user_id payment_id order_id"
    allowed_types = {
        "quantity": [int],
        "account_age_days": [int],
        "amount": [int, float],
        "order_total": [int, float],
    }
    return (
        None
        if all(
            type(event.get(name)) in allowed_types.get(name, [str])
            for name in required_fields.split()
        )
        else "processing"
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_dead_letter_queue_matches_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for row, consumer_group in itertools.product(
        read_rows(data_dir, "topic_messages"), ["analytics", "inventory", "fraud"]
    ):
        if expected_kind := error_kind(consumer_group, row):
            original_message = (row["msg_value"] or b"empty").decode(errors="replace")
            expected.append(
                (
                    consumer_group,
                    row["message_id"],
                    row["topic"],
                    row["offset_no"],
                    expected_kind,
                    original_message,
                )
            )

    started_at = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    dead_letters_df = dead_letter_queue(spark, data_dir)
    assert_same_rows(dead_letters_df.drop("error", "failed_at"), expected)
    finished_at = datetime.now(UTC).replace(tzinfo=None)
    assert all(
        dead_letter.error and started_at <= dead_letter.failed_at <= finished_at
        for dead_letter in dead_letters_df.collect()
    )


special_char_text = st.text(alphabet='ab ,"\\\n\té', max_size=6)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            special_char_text,
            st.integers(-(2**31), 2**31 - 1),
            special_char_text,
            special_char_text,
        ),
        min_size=30,
    )
)
def test_parses_stdlib_csv_writer_output(spark, records):
    lines = []
    for fields, quoting in zip(
        records, itertools.cycle([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    ):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    parsed_df = parse_valid_records(
        create_seller_lines_df(spark, lines), "sellers"
    ).drop(*LINEAGE_COLUMNS)
    assert_same_rows(
        parsed_df,
        [[None if field == "" else field for field in fields] for fields in records],
    )


def test_malformed_lines_report_expected_reasons(spark):
    expected_reasons = {
        None: "the line is missing",
        "": "1 fields instead of 4",
        "s,1,city,QA,": "5 fields instead of 4",
        's,1,"city,QA': "misplaced or unclosed quotes",
        's,1,ci"ty,QA': "misplaced or unclosed quotes",
        's,1,"city" ,QA': "misplaced or unclosed quotes",
        **{
            f"s,{zip_code},,": "seller_zip_code_prefix is no int"
            for zip_code in [" 1", "+1", "1.0", "1\n", 2**31]
        },
        ",,,": None,
        's,"007","' + '""x,' * 100_000 + '",QA': None,
    }
    malformed_df = select_malformed_lines(
        validate_lines(create_seller_lines_df(spark, expected_reasons), ["sellers"]),
        ["sellers"],
    )
    assert collect_sorted_rows(
        malformed_df.select("line_text", "reason")
    ) == collect_sorted_rows(case for case in expected_reasons.items() if case[1])


def test_every_malformed_line_has_a_reason(spark, odd_dir):
    validated_df = validate_lines(
        read_table(spark, odd_dir, "csv_records"), list(CSV_SCHEMAS)
    )
    reasons = {
        row.reason
        for row in select_malformed_lines(validated_df, list(CSV_SCHEMAS)).collect()
    }
    assert None not in reasons and "timestamp is no timestamp_ntz" in reasons


def test_csv_round_trip_preserves_values(spark, tmp_path):
    alphabet = [
        "a",
        " ",
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        "#",
        "\t",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    texts = [
        None,
        "x" * 200_000,
        *(
            "".join(chars)
            for size in range(4)
            for chars in itertools.product(alphabet, repeat=size)
        ),
    ]
    numbers = itertools.cycle([None, 0.1, 12345678.91, 1e21, -0.00001])
    rows = [
        (text, next(numbers), datetime(2025, 3, 9, 2, 30, 0, index), text)
        for index, text in enumerate(texts)
    ]
    schema = make_schema(first=STRING, number=DOUBLE, time=TIMESTAMP_NTZ, last=STRING)

    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "csv"), schema)
    ) == collect_sorted_rows(rows)
    assert not any("E" in file.read_text() for file in (tmp_path / "csv").glob("*.csv"))


def test_read_csv_handles_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'\xef\xbb\xbfname,size\r\n"a\r\nb",1\r\n')
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), make_schema(name=STRING, size=INT), "\r\n")
    ) == [("a\r\nb", 1)]


@pytest.mark.parametrize(
    "text", ["name,size\na,two\n", "name,size\na,1,2\n", "size,name\n1,1\n"]
)
def test_read_csv_raises_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), make_schema(name=STRING, size=INT)).collect()


def test_read_csv_with_missing_ok_returns_empty_df_for_missing_path(spark, tmp_path):
    result_df = read_csv(
        spark, str(tmp_path / "nothing"), make_schema(size=INT), missing_ok=True
    )
    assert (result_df.dtypes, result_df.count()) == ([("size", "int")], 0)


def test_ingestion_preserves_line_numbers_across_input_splits(
    spark, tmp_path, home, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    landing_dir = tmp_path / "landing" / "partner"
    landing_dir.mkdir(parents=True)
    for file_name in ("sellers-b.csv", "geolocation-a.csv"):
        (landing_dir / file_name).write_text(
            "".join(f"line {line_no}\r\n" for line_no in range(1, 501))
        )
        lines_df = ingest_lines(JobHome(spark, home), str(landing_dir.parent))

    actual = [
        (row.file_kind, row.line_no, row.line_text)
        for row in lines_df.orderBy("record_id").collect()
    ]
    assert actual == [
        (file_kind, line_no, f"line {line_no}")
        for file_kind in ("sellers", "geolocation")
        for line_no in range(1, 501)
    ]


def test_converts_kafka_records_to_topic_messages_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    kafka_df = spark.createDataFrame([(b"k", b"{}", ORDERS_TOPIC, 2, 7)], schema)
    messages_df = to_topic_messages(
        kafka_df.withColumn("timestamp", timestamp_seconds(lit(60)))
    )
    assert (
        messages_df.schema.simpleString()
        == TABLE_SCHEMAS["topic_messages"].simpleString()
    )
    assert collect_sorted_rows(messages_df.drop("message_id")) == [
        (ORDERS_TOPIC, 2, 7, datetime(1970, 1, 1, 0, 1), b"k", b"{}")
    ]
