"""Small input tables covering edge cases. All names, response bodies and malformed values are synthetic."""

import json
import random
from datetime import datetime, timedelta

from airtally.schema import FEED_MEASURES, MEASURES, READING_COLUMNS
from tests.support import DEFAULT_MEASURE_VALUES

# The evening before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 9, 20)
HEADER = ",".join(READING_COLUMNS)

LOCATIONS = [
    ("Arden", 10.0, 179.9, 720),
    ("Brill", 10.1, -179.9, -690),
    ("Ka'Lo-Vek 7B", 10.1, -179.9, None),
    ("Éstor", 10.1, -179.5, 345),
    ("North A", 89.9, 0.0, 0),
    ("North B", 89.9, 180.0, 0),
    ("Nowhere", 141.0, 20.0, 60),
    ("Silent, Upper", -0.0004, -12.0, 0),
    ("Lone", -0.25, -8.0, 0),
]

CITY_ALIASES = [
    ("Old Arden", "Arden"),
    ("Oldest Arden", "Old Arden"),
    ("Ping", "Pong"),
    ("Pong", "Ping"),
    ("Pang", "Ping"),
    ("Same", "Same"),
    ("Was Same", "Same"),
    ("brill", "Arden"),
]

FEEDS = [
    (
        "weather",
        "https://weather.example/hourly",
        [*FEED_MEASURES["weather"], None, "time"],
    ),
    (
        "air_quality",
        "https://air.example/hourly",
        [*FEED_MEASURES["air_quality"], "ozone"],
    ),
    ("pollen", "https://pollen.example/hourly", []),
]

_CITY_NAME_VARIANTS = [
    *["Arden"] * 6,
    *(
        "  ARDEN\t",
        "old  arden",
        "OLDEST ARDEN",
        "brill",
        "Brill",
        "ka'lo-VEK 7b",
        "éSTOR",
    ),
    *("Ardne", "ping", "Pong", "ШЕЛ", "", "  ", None),
]
_INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "2024",
        "2024-03-10",
        "2024-02-30T00:00",
        "2024-03-10T24:00",
        "0000-01-01T00:00",
    ),
    *(
        "2024-03-10T01:00Z",
        "2024-03-10T01:00+04:30",
        " 2024-03-10T01:00",
        "2024-03-10T01:00\n",
    ),
    *("2024-03-10T01:00:60", "2024-03-10T01:00:00.1234567", "2024-03-10T01:00:00."),
]
_EDGE_CASE_NUMBERS = [
    *(
        None,
        None,
        None,
        "",
        " ",
        "NaN",
        "inf",
        "-Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        "12,5",
    ),
    *(
        "1e999",
        "\t3",
        "3\n",
        "１２",
        "1 2",
        "-",
        ".",
        "-999.0",
        "2000",
        " 1.25e+01 ",
        "+.5",
        "7.",
        "-0",
    ),
]


def make_edge_case_tables() -> dict[str, list]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "raw_readings": _make_raw_readings(rng),
        "published_readings": _make_published_readings(rng),
        "feed_responses": _make_feed_responses(rng),
        "csv_uploads": _make_csv_uploads(),
        "locations": LOCATIONS,
        "city_aliases": CITY_ALIASES,
        "feeds": FEEDS,
        "feed_replies": _make_feed_replies(rng),
    }


def make_response_body(feed: str, timestamps: list, **arrays) -> str:
    """Build a feed's JSON response body, using default values for omitted measure arrays."""
    defaults = {
        name: [DEFAULT_MEASURE_VALUES[name]] * len(timestamps)
        for name in FEED_MEASURES[feed]
    }
    units = {"time": "iso8601", FEED_MEASURES[feed][0]: "µ", FEED_MEASURES[feed][1]: 5}
    return json.dumps(
        {"hourly_units": units, "hourly": {**defaults, **arrays, "time": timestamps}}
    )


def _make_hourly_timestamps(*offsets: float) -> list[str]:
    return [(START + timedelta(hours=h)).isoformat(timespec="minutes") for h in offsets]


def _make_raw_readings(rng: random.Random) -> list[dict]:
    def sample_value(name: str) -> str | None:
        typical_value = f"{DEFAULT_MEASURE_VALUES[name] * rng.uniform(0.9, 1.05) + rng.random():.1f}"
        return rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.35 else typical_value

    rows = []
    for _ in range(260):
        timestamp = START + timedelta(hours=rng.randrange(60))
        if rng.random() < 0.25:
            timestamp += timedelta(
                microseconds=rng.choice([1, 1_800_000_000, 3_599_999_999])
            )
        raw_timestamp = (
            rng.choice(_INVALID_TIMESTAMPS)
            if rng.random() < 0.1
            else timestamp.isoformat(rng.choice("T "))
        )
        rows.append(
            {"city": rng.choice(_CITY_NAME_VARIANTS), "timestamp": raw_timestamp}
            | {m: sample_value(m) for m in MEASURES}
        )
    rows += rng.sample(rows, 40)

    constant_values = {
        name: str(number) for name, number in DEFAULT_MEASURE_VALUES.items()
    } | {"ozone": None}
    flatline_rows = [
        {"city": "North A", "timestamp": t, **constant_values}
        for t in _make_hourly_timestamps(*range(9), *range(20, 32))
    ]
    (
        flatline_rows[5]["pm10"],
        flatline_rows[6]["pm2_5"],
        flatline_rows[14]["temperature_2m"],
    ) = (None, "600", "20.000")
    rows += flatline_rows
    rows += [{"city": "Lone", "timestamp": _make_hourly_timestamps(6.5)[0]}]
    rows += [
        {"city": "North B", "timestamp": t, "pm2_5": t[-2:]}
        for t in _make_hourly_timestamps(-4200.5, 0, 3, 6.5)
    ]
    rows += [
        {"city": "Ancient", "timestamp": t, "pm10": "-9", "pm2_5": "-5"}
        for t in ("1969-12-31T21:15", "1970-01-01T02:15")
    ]
    rng.shuffle(rows)
    return [row | {"ingest_seq": 2**60 + 3 * i} for i, row in enumerate(rows)]


def _make_published_readings(rng: random.Random) -> list[dict]:
    rows = []
    for city in (
        "Arden",
        "arden",
        "Brill",
        "Ka'Lo-Vek 7B",
        "Éstor",
        "North A",
        "North B",
        "Nowhere",
    ):
        start_hour = rng.randrange(-250, -200)
        pm25_level = rng.uniform(55, 90)
        for hour in range(start_hour, start_hour + rng.randrange(120, 300)):
            if rng.random() < 0.06 or (city == "Brill" and -170 < hour < -130):
                continue
            pm25_level = max(pm25_level + rng.gauss(0, 4) + (75 - pm25_level) / 30, 0)
            for minutes in (0, 20, 59.9999) if city == "Arden" else (0,):
                measures = {
                    name: default + rng.random()
                    for name, default in DEFAULT_MEASURE_VALUES.items()
                } | {
                    "temperature_2m": round(rng.uniform(24, 46), 1),
                    "relative_humidity_2m": rng.choice([5.0, 12.0, 40.0, 86.0, 100.0]),
                    "precipitation": (
                        0.0 if city == "Brill" else rng.choice([0.0, 0.0, 1.0, 1.1])
                    ),
                    "surface_pressure": 1000.1,
                    "pm2_5": 999.9 if rng.random() < 0.01 else round(pm25_level, 1),
                    "ozone": 0.0,
                }
                timestamp = START + timedelta(hours=hour, minutes=minutes)
                rows.append({"city": city, "timestamp": timestamp, **measures})
    rows.append(
        {
            "city": "Lone",
            "timestamp": datetime(1969, 12, 31, 23, 30),
            **DEFAULT_MEASURE_VALUES,
        }
    )
    rows.append(
        {
            "city": 'O\'Neil, "Ш"\n',
            "timestamp": START + timedelta(hours=6.5),
            **DEFAULT_MEASURE_VALUES,
        }
    )
    return rows


def _make_feed_responses(rng: random.Random) -> list[tuple]:
    def make_well_formed_body(feed: str) -> str:
        timestamps = _make_hourly_timestamps(*rng.sample(range(12), 9), 3, 3) + [
            None,
            "pending",
            "",
        ]
        values = [
            None,
            "n/a",
            "NaN",
            "7.5",
            " 8 ",
            True,
            -999,
            0,
            12,
            33.25,
            990.5,
            [1],
            {"a": 1},
        ]
        return make_response_body(
            feed,
            timestamps,
            **{m: rng.choices(values, k=len(timestamps)) for m in FEED_MEASURES[feed]},
        )

    valid_body = make_response_body("air_quality", _make_hourly_timestamps(0, 1))
    edge_case_bodies = [
        *(
            None,
            "",
            "null",
            "5",
            "[]",
            f"[{valid_body}]",
            "<html>502</html>",
            valid_body[:-1],
            valid_body[:60],
        ),
        *(
            valid_body + " trailing",
            valid_body + "}",
            valid_body.replace('"', "'"),
            f" \n{valid_body}\n",
        ),
        *(
            valid_body + ',"x":1',
            '{"reason":"r"},"x":1',
            f"{valid_body},{valid_body}",
            f'{valid_body}],"x":[1',
        ),
        *(
            '{"hourly": null}',
            '{"hourly": {}}',
            '{"hourly": [1]}',
            '{"hourly": {"time": "x"}}',
        ),
        json.dumps({"hourly": json.dumps({"time": []})}),
        *(
            '{"error": true, "reason": "\\u00dcber \\"limit\\""}',
            '{"reason": 5}',
            '{"reason": "cut", ',
        ),
        '{"reason": "broken inside", "hourly": {"time": [oops]}}',
        '{"hourly": {"time": [], "pm10": 7}, "reason": "not an array", "hourly_units": 3}',
        '{"hourly": {"time": []}, "misfit": "x", "ended": false}',
        make_response_body("air_quality", _make_hourly_timestamps(0, 1), pm10=[1.0]),
        make_response_body(
            "air_quality",
            _make_hourly_timestamps(0, 1),
            pm10=None,
            temperature_2m="other feed",
            dust=[1],
        ),
    ]
    rows = []
    for run in range(3):
        for city in ("Arden", " old arden", "Brill", "Unlisted"):
            run_at = START + timedelta(hours=4.5 * run)
            rows += [
                (run_at, city, "weather", None),
                (run_at, city, "pollen", valid_body),
            ]
            rows += [
                (run_at, city, feed, make_well_formed_body(feed))
                for feed in FEED_MEASURES
            ]
    rows += [
        (run_at, "Brill", "air_quality", None),
        (run_at, "Lone", "weather", make_well_formed_body("weather")),
    ]
    rows += [
        (run_at, "Nowhere", "pollen", valid_body),
        (run_at, "Éstor", "unheard of", valid_body),
    ]
    for i, body in enumerate(edge_case_bodies):
        rows += [
            (START, f"Case {i}", "weather", make_well_formed_body("weather")),
            (START, f"Case {i}", "air_quality", body),
        ]
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::7]


def _make_feed_replies(rng: random.Random) -> list[tuple]:
    status_sequences = [
        [200, 400],
        [None, 429, 200],
        [502, 200],
        [200],
        [400, 200],
        [None, 500, 429, 200],
        [503],
        [],
    ]
    rows = []
    for (lat, lon), statuses in zip(
        dict.fromkeys(location[1:3] for location in LOCATIONS), status_sequences
    ):
        for feed, endpoint, variables in FEEDS[:2]:
            query_string = f"latitude={lat}&longitude={lon}&hourly={','.join(filter(None, variables))}&past_days=30"
            for status in statuses:
                arrays = {
                    name: rng.choices([None, -999, 0.5, 1.5, 30], k=9)
                    for name in FEED_MEASURES[feed]
                }
                body = make_response_body(
                    feed,
                    _make_hourly_timestamps(*rng.choices(range(14), k=9)),
                    **arrays,
                )
                rows.append(
                    (
                        f"{endpoint}?{query_string}",
                        status,
                        body if status in (200, None) else "refused",
                    )
                )
    return [(3 * i, *row) for i, row in enumerate(rows)][::-1]


def _make_csv_uploads() -> list[tuple]:
    format_line = "{},{},20,50,0,5,1000,{},30,15,40".format
    csv_body = "\n".join(
        format_line(" old ARDEN", t, i)
        for i, t in enumerate(_make_hourly_timestamps(*range(60), *range(30)))
    )
    contents = [
        *(None, "", "﻿", "\n" + HEADER, HEADER, HEADER + "\n", "city,time\nArden,x"),
        f"{HEADER}, PM10\n{format_line('Arden', 'x', 1)},2",
        f"{HEADER}\n{csv_body}",
        f"{HEADER}\n{csv_body[: len(csv_body) // 2]}",
        f"﻿{HEADER}\r\n\r\n{format_line('Brill', 'x', 1)}\r\n{HEADER}\r\n \r\n{format_line('a', 'b', 3)},\r\n",
        '" Timestamp ","a,b",Wind Speed 10M,x  y,CITY,\nt,,"",,"Silent, Upper"\nt\n,,,,,,\n""',
        'city,timestamp,ozone\n"say ""hi"", twice","open, quote\n"a"b,c"d,""""\nlone\rreturn,\\,x\r',
        "city,timestamp,,\na,b",
    ]
    return [
        (100 - 3 * i, "same name.csv", content) for i, content in enumerate(contents)
    ]
