"""Small input tables covering edge cases: nulls, ties, duplicates and boundary values.

All data is synthetic, including the corrupted lines and messages.
"""

import random
from datetime import timedelta

from meteo_spark.schemas import CSV_COLUMNS, LOADED_COLUMNS
from tests.tables import (
    at,
    city,
    csv_file,
    hours_from,
    messages,
    nest_fields,
    observation,
    reading,
    write_tables,
)

# These periods span the Unix epoch, a leap day, midsummer, both daylight-saving transitions and year boundaries.
_PERIOD_START_DATES = (
    "1969-12-30",
    "1979-12-30",
    "1999-12-30",
    "2000-02-27",
    "2000-06-29",
    "2024-03-30",
    "2024-10-26",
)
_FEED_START = "2024-12-31 18:00"
_LIVE_NAMES = ["Town AA"] * 4 + [
    "Town BB",
    "Town BB ",
    "town bb",
    "Town ZZ",
    "Lešt",
    "Les\u030ct",
    "",
    None,
]

_HEADER = (
    "time,temperature_2m (°C),cloud_cover (%),precipitation (mm),wind_speed_10m (km/h)"
)


def _cities():
    return [
        city("AA", 45.0, 20.0, region_name="Plain", country="Inland"),
        city("BB", 45.3, 20.2, region_name="Plain", country="Inland"),
        city("CC", 45.0, 20.0, country="Inland"),
        city("DD", 44.6, 19.7, region_name="Hills"),
        city("EE", 45.1, None, region_name="Hills", country="Inland"),
        city("01", -16.5, 179.9, country="Islands"),
        city("NA", -16.4, -179.8, country="Islands"),
        city("ZZ", 45.01, 20.01),
        city("LE", location_name="Lešt"),
    ]


def _observations(rng):
    def random_measures():
        values = {
            column.name: rng.choice([0, 1, 1, None]) for column in LOADED_COLUMNS[1:]
        }
        return values | {
            "temperature_2m_c": rng.choice(
                [-12.5, -0.5, 0.0, 3.25, 4.0, 18.0, 29.75, 30.0, 41.5, None]
            ),
            "precipitation_mm": rng.choice([0.0] * 12 + [0.5, 1.0, 9.5, -0.25, None]),
            "cloud_cover_percent": rng.choice([0, 50, 51, 100, 101, None]),
            "wind_direction_10m": rng.choice(
                [0, 22, 23, 180, 337, 338, 360, 361, -1, None]
            ),
            "wind_speed_10m_kmh": rng.choice([0.0, 9.75, 10.0, 35.5, -1.0, None]),
            "wind_speed_100m_kmh": rng.choice(
                [0.0, 5.0, 70.0, rng.randrange(800) / 8, None]
            ),
            "sunshine_duration_s": rng.choice([0.0, 1800.0, 3600.0, 7200.0, None]),
        }

    rows = []
    for code in ("AA", "BB", "CC", "DD", "EE", "01", "NA", "XX"):
        for start in (*_PERIOD_START_DATES, "2024-12-30"):
            for hour in hours_from(start, 96):
                if rng.random() < (0.75 if code in ("AA", "BB", "CC", "DD") else 0.1):
                    seconds = (
                        rng.choice([0, 0, 0, 1, 1799, 3599]) if code == "AA" else 0
                    )
                    rows.append(
                        observation(
                            code, hour + timedelta(seconds=seconds), **random_measures()
                        )
                    )
        rows += [observation(code, None, **random_measures()) for _ in range(3)]
    rows += rng.choices(rows, k=200) + [
        row | random_measures() for row in rng.choices(rows, k=100)
    ]
    rows += [observation("NN", hour) for hour in hours_from("2000-01-31 22:00", 4)]
    rows += [
        observation("TT", None, **random_measures()),
        observation("SS", "2000-07-01", **random_measures()),
    ]
    return rows + [rows[0]] * 500


def _csv_lines():
    return [
        *csv_file(
            1,
            "AA",
            _HEADER,
            "2000-01-01T00:00,1.5,60,0.5,10",
            "2000-01-01T00:00,1.5,60,0.5,10",
            " 2024-03-31T02:30 , -2 , +7 ,.5, 1e1",
            "",
            "   ",
            _HEADER,
            "2025-01-05T00:00,NaN,NaN,,",
            "2025-01-05T01:00,n/a,--,1d,Infinity",
            "2025-01-05T02:00,0x1p3,50.0,1.2.3,5.",
            "2025-01-05T03:00,1,3000000000,1,1",
            "2025-02-30T00:00,1,1,1,1",
            "2025-01-05T24:00,1,1,1,1",
            "2025-01-05,1,1,1,1",
            "2025-01-05T04:00,2",
            "2025-01-05T05:00,1,1,1,1,surplus,",
            ",,,,",
            "transfer interrupted " + "." * 5000,
        ),
        *csv_file(
            2,
            "AA",
            "mixing_height (m),wind_speed_10m (km/h),et0_fao_evapotranspiration (mm),time,rain (mm), snowfall (cm)",
            "high,3.5,n/a,2000-01-01T00:00,,1",
            "low,4.5,0.1,1965-05-01T12:00,,2",
            delivered_at="2025-01-15",
        ),
        *csv_file(3, "BB", _HEADER),
        *csv_file(
            9, "01", _HEADER, "2000-01-01T05:00,9,9,9,9", "2000-01-01T05:00,8,8,8,8"
        ),
        *csv_file(10, "01", _HEADER, "2000-01-01T05:00,,7,7,7"),
        *csv_file(11, "QQ", "temperature_2m (°C)", "4.5", "5"),
        *csv_file(12, "QQ", "the header is lost", "2000-01-01T00:00,1.5")[1:],
        *csv_file(
            13,
            "DD",
            ",".join(column.header for column in CSV_COLUMNS),
            *(
                "2025-01-06T00:00" + f",{cell}" * 42
                for cell in ("1", " 2 ", "1.5", "NaN", "", "#", '"3"', "\t4")
            ),
            "2025-01-06T01:00,1,2",
            "2025-01-06T02:00" + ",7" * 30_000,
        ),
    ]


def _live_fields(rng):
    return {
        "region": rng.choice(["Plain", "", None]),
        "country": "Inland",
        "lat": rng.choice([45.0, 45.2, -16.45, 89.9, None]),
        "lon": rng.choice([20.0, 180.0, -160.0]),
        "temp_c": rng.choice([-3.5, 0, 2.25, None]),
        "wind_kph": rng.choice([5.0, 20.0, 20.0, 31.5, None]),
        "precip_mm": rng.choice([0.0, 0.25, 1.5, None]),
        "pressure_mb": rng.choice([1000.0, 1002.0, 1003.9, 1004.0, 1009.0, None]),
        "gust_kph": rng.choice([rng.randrange(600) / 8, None]),
        "humidity": rng.choice([55, None]),
        "condition_text": rng.choice(['Rain, "heavy"', None]),
    }


def _topic_messages(rng):
    rows = []
    for offset in range(400):
        name = rng.choice(_LIVE_NAMES)
        event_time = at(
            rng.choice([_FEED_START] * 9 + ["2024-03-30 20:00"])
        ) + timedelta(minutes=5 * rng.randrange(240))
        arrived_at = event_time + timedelta(
            minutes=rng.choice([0, 1, 2, 11, 45, 70, 400])
        )
        [row] = messages(
            reading(name, f"{event_time:%Y-%m-%d %H:%M}", **_live_fields(rng)),
            arrived_at=arrived_at,
        )
        rows.append(row | {"shard_id": offset % 2, "message_offset": offset})
    rows += [row | {"shard_id": 2} for row in rows[:40]]
    valid = reading("Town AA", "2025-01-01 00:00", temp_c=1.0)
    malformed = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b"{}",
        b"<html></html>",
        b'{"error": {"code": 1006}}',
        b"\xff\xfe",
    ]
    malformed += [
        valid[:-1],
        valid[:40],
        valid + b" junk",
        valid + valid,
        b"[" + valid + b"]",
        b'{"location": "here"}',
    ]
    edge_cases = [
        reading("Town AA", text)
        for text in ("2025-02-30 10:00", "2025-01-01", "2025-01-01 9:05", "", None)
    ]
    edge_cases += [
        reading(
            "Town BB",
            "2025-01-01 00:15",
            temp_c="n/a",
            wind_kph="NaN",
            humidity="55",
            precip_mm=2,
        )
    ]
    return rows + messages(*malformed, *edge_cases, b"\n " + valid + b"\n", shard_id=3)


def _api_polls(rng):
    rows = []
    for poll_id in rng.sample(range(1000), 150):
        name = rng.choice(["Town AA", "Town AA", "town aa", "Lešt"])
        time = rng.choice(hours_from("2025-01-10", 40, 0.25))
        payload = nest_fields(
            location_name=name,
            last_updated=f"{time:%Y-%m-%d %H:%M}",
            **_live_fields(rng),
        )
        outcomes = [
            (200, payload),
            (200, payload),
            (200, {}),
            (200, None),
            (503, None),
            (429, payload),
        ]
        status, response = rng.choice(outcomes)
        rows.append(
            dict(
                poll_id=poll_id,
                polled_at=time,
                asked_name=name,
                status_code=status,
                response=response,
            )
        )
    return rows


def write_edge_case_tables(folder):
    rng = random.Random(7)
    return write_tables(
        folder,
        cities=_cities(),
        observations=_observations(rng),
        csv_lines=_csv_lines(),
        topic_messages=_topic_messages(rng),
        api_polls=_api_polls(rng),
    )
