"""Test CSV ingestion, message parsing and publishing to the topic."""

import json
import random
import uuid

import pytest

from meteo_spark.schemas import READING_COLUMNS
from meteo_spark.session import temporary_settings
from meteo_spark.sources import csv_files
from meteo_spark.sources.datasets import read_polls
from meteo_spark.sources.messages import parse_messages, readings
from meteo_spark.sources.topic import FolderTopic, records_to_messages
from meteo_spark.streaming import publish
from tests.tables import (
    at,
    csv_file,
    make_df,
    messages,
    nest_fields,
    reading,
    collect_tuples,
)


def test_csv_fields_are_mapped_by_per_file_header(spark):
    lines = [
        *csv_file(
            1, "AA", "time,temperature_2m (°C),rain (mm)", "2000-01-01T00:00,1.5,2"
        ),
        *csv_file(
            2, "BB", "rain (mm),unknown,time", '3,"x,2000-01-01T01:00', "n/a,,never"
        ),
    ]
    parsed_df = csv_files.delivered_rows(make_df(spark, "csv_lines", lines))
    result_df = parsed_df.select("city", "time", "temperature_2m_c", "rain_mm")
    assert set(result_df.collect()) == {
        ("AA", at("2000-01-01 00:00"), 1.5, 2.0),
        ("BB", at("2000-01-01 01:00"), None, 3.0),
        ("BB", None, None, None),
    }


def test_every_finite_number_is_loaded(spark):
    cells = ["1e100", "-1.7e308", "1" + "0" * 250, "1e-400", "1.8e308", "-1e999"]
    lines_df = make_df(
        spark,
        "csv_lines",
        csv_file(1, "AA", "rain (mm),is_day ()", *(f"{cell},1" for cell in cells)),
    )
    rows = (
        csv_files.delivered_rows(lines_df)
        .orderBy("line_no")
        .select("rain_mm", "is_day")
        .collect()
    )
    assert rows == [(value, 1) for value in (1e100, -1.7e308, 1e250, 0, None, None)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = ["time", *(f"line {line_no}" for line_no in range(2, 400))]
    (tmp_path / "long.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "short.csv").write_text("time\n\nlast")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = csv_files.read_city_files(
            spark, [("AA", f"{tmp_path}/long.csv"), ("BB", f"{tmp_path}/short.csv")]
        )
    expected = [("AA", line_no, line) for line_no, line in enumerate(lines, 1)]
    expected += [("BB", 1, "time"), ("BB", 2, ""), ("BB", 3, "last")]
    assert sorted(lines_df.select("city", "line_no", "line_text").collect()) == expected


def test_infers_csv_schema_and_prepares_observations(spark, tmp_path):
    path = tmp_path / "town.csv"
    header = "time,cloud_cover (%),rain (mm),snowfall (cm),et0_fao_evapotranspiration (mm),note"
    path.write_text(
        f"{header}\n2024-03-31T02:00,80,1,n/a,0.1,kept\n2024-03-31T03:00,,2,0.5,0.1,too",
        encoding="utf-8",
    )
    raw_df = csv_files.read_csv(spark, str(path))
    assert [dtype for _, dtype in raw_df.dtypes] == [
        "timestamp_ntz",
        "int",
        "int",
        "string",
        "double",
        "string",
    ]

    prepared_df = csv_files.prepare_observations(raw_df, "AA")
    assert "et0_fao_evapotranspiration" not in prepared_df.columns
    result_df = prepared_df.select(
        "time",
        "cloud_cover_percent",
        "rain_mm",
        "snowfall_cm",
        "is_day",
        "note",
        "city",
    )
    assert collect_tuples(result_df) == [
        (at("2024-03-31 02:00"), 80, 1.0, None, None, "kept", "AA"),
        (at("2024-03-31 03:00"), None, 2.0, 0.5, None, "too", "AA"),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payload = reading(
        "Lešt",
        "2025-01-01 00:00",
        temp_c="n/a",
        humidity={"value": 5},
        wind_kph=7,
        localtime_epoch=2**33,
    )
    [row] = readings(make_df(spark, "topic_messages", messages(payload))).collect()
    non_null = {name: row[name] for name in READING_COLUMNS if row[name] is not None}
    assert non_null == dict(
        location_name="Lešt",
        last_updated="2025-01-01 00:00",
        wind_kph=7,
        localtime_epoch=2**33,
    )


@pytest.mark.parametrize("columns", [READING_COLUMNS, ["location_name"]])
def test_json_object_detection_matches_python_on_fuzzed_messages(spark, columns):
    # Fuzz a synthetic message: truncate it at every length, append trailing text, and delete or replace single bytes.
    rng = random.Random(5)
    payload = reading(
        "Town", "2025-01-01 00:00", lat=1.5, temp_c=-2.5, condition_text="Fog", uv=None
    )
    fuzzed = [payload[:end] for end in range(len(payload) + 1)]
    suffixes = (
        b" \n",
        b"}",
        b"]",
        b"]}",
        b",{}",
        b',"x":1',
        b',"complete":true} junk',
        b'],"x":[1',
        b",{}]}",
        payload,
    )
    fuzzed += [payload + suffix for suffix in suffixes] + [
        b"[" + payload + b"]",
        b"null",
        b"1," + payload,
    ]
    for position in range(len(payload)):
        replacements = [
            b"",
            *(bytes([byte]) for byte in rng.sample(b"{}[]\",:\\x0 '", 4)),
        ]
        fuzzed += [
            payload[:position] + replacement + payload[position + 1 :]
            for replacement in replacements
        ]

    def is_json_object(value):
        try:
            return isinstance(json.loads(value), dict)
        except ValueError:
            return False

    parsed = parse_messages(
        make_df(spark, "topic_messages", messages(*fuzzed)), columns
    ).collect()
    assert [
        row.message_value
        for row in parsed
        if (row.reading is not None) != is_json_object(row.message_value)
    ] == []


def drop_null_fields(document):
    return {
        name: drop_null_fields(value) if isinstance(value, dict) else value
        for name, value in document.items()
        if value is not None
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_published_messages_match_api_responses(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    polls = [
        row.asDict(recursive=True) for row in read_polls(spark, data_dir).collect()
    ]
    responses = {
        poll["poll_id"]: drop_null_fields(poll["response"])
        for poll in polls
        if poll["status_code"] == 200 and poll["response"] is not None
    }
    published = publish.run_publish_readings(spark, data_dir).collect()

    assert {
        row.poll_id: json.loads(row.message_value) for row in published
    } == responses
    assert (
        len({uuid.UUID(row.message_key) for row in published})
        == len(published)
        == len(responses)
    )
    for row in published:
        location, current = (
            responses[row.poll_id].get(section, {})
            for section in ("location", "current")
        )
        assert row[3:] == (
            location.get("name"),
            current.get("last_updated"),
            current.get("temp_c"),
        )
        assert str(uuid.UUID(row.message_key)) == row.message_key
    assert set(publish.run_encoded_messages(spark, data_dir).collect()) == {
        row[1:3] for row in published
    }


def test_republishing_reuses_keys_at_new_offsets(spark, tmp_path):
    poll = {
        "polled_at": at("2025-01-10"),
        "asked_name": "Town",
        "status_code": 200,
        "response": nest_fields(temp_c=1.0),
    }
    polls_df = make_df(
        spark, "api_polls", [poll | {"poll_id": 1}, poll | {"poll_id": 2}]
    )
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        publish.publish_readings(polls_df, topic)
    published = records_to_messages(topic.records(spark)).collect()
    assert len({row.message_key for row in published}) == 2
    assert len({(row.shard_id, row.message_offset) for row in published}) == 4
