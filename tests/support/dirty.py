"""Generators for small input tables with the data quality issues found in upstream sources.

All data is synthetic, including the deliberately corrupted archives, files and API responses.
"""

import csv
import json
import random
import zipfile
from datetime import date, datetime, timedelta

from routebeat.sources.schemas import OPTIONAL_COLUMNS, TIMETABLE_COLUMNS
from tests.support.tables import csv_text, zip_bytes

NAMES = [
    "Centro",
    "centro",
    " Centro",
    "Sé",
    "Se\u0301",
    'a "b", c\nd',
    "back\\slash",
    "\U0001f68c",
    "\uff5a",
    "9",
    "10",
]
INTEGERS = [
    "1.0",
    " 1",
    "01",
    "+1",
    "0.5",
    "-0.5",
    "1e0",
    "2",
    "-1",
    "3a",
    "\u0661",
    "1\t",
    "1d",
    "4294967297",
    "1e400",
    "",
    None,
]
DATES = [
    "20260231",
    "2025-06-01",
    " 20250601",
    "00000101",
    "00010101",
    "99991231",
    "15821010",
    "20260601",
    None,
]
TIME_STRINGS = [
    "5:00:00",
    "05:00",
    "25:30:00",
    "49:00:00",
    "-1:30:00",
    "6:0:0:0",
    "06:60:61",
    " 7:00:00.4",
    "a:b:c",
    "",
    None,
]
HEADWAYS = ["0", "-300", "600.5", "6e2", "often", "1", "99999999999", None]
COORDINATES = [
    "0",
    " -11.405 ",
    "-11.4049996",
    "-23,5",
    "NaN",
    "Infinity",
    "1e400",
    "95",
    ".5",
    "5.",
    "0x10",
    "1f",
    None,
]
PERIODS = [
    ("20250101", "20261231"),
    ("20250601", "20260531"),
    ("20251215", "20260210"),
    ("20260305", "20260615"),
    ("20251105", "20251105"),
    ("20260101", "20250101"),
    ("20240101", "20241231"),
]
STATIONS = ["A1", "A12", "B2", "", "a1"]


def _generate_timetable(rng, error_rate):
    """Generate one feed's six tables, corrupting values and duplicating rows with probability `error_rate`."""

    def maybe_corrupt(value, dirty_values):
        return rng.choice(dirty_values) if rng.random() < error_rate else value

    def maybe_corrupt_id(value):
        return maybe_corrupt(
            value, [None, f" {value}", value.lower(), f"0{value}", f"{value[0]}0"]
        )

    def generate_frequencies(trip):
        hours = sorted(rng.sample(range(4, 27), 4))
        for start, end in zip(hours, hours[1:]):
            headway = maybe_corrupt(
                str(rng.choice([300, 420, 600, 2400, 7200])), HEADWAYS
            )
            yield maybe_corrupt_id(trip), maybe_corrupt(
                f"{start:02}:00:00", TIME_STRINGS
            ), maybe_corrupt(f"{end:02}:10:00", TIME_STRINGS), headway

    def generate_stop_times(trip):
        first = rng.randrange(len(stops) - 3)
        for sequence, stop in enumerate(
            rng.choices(stops[first : first + 4], k=rng.randrange(5))
        ):
            time = maybe_corrupt("06:00:00", TIME_STRINGS)
            yield maybe_corrupt_id(trip), time, maybe_corrupt(
                time, [None]
            ), maybe_corrupt_id(stop), maybe_corrupt(str(sequence * 4), INTEGERS)

    def generate_weekday_flags():
        return [
            maybe_corrupt(flag, INTEGERS)
            for flag in rng.choice(["1111100", "0000011", "1111111", "0000001"])
        ]

    stops, routes, services = (
        [f"{prefix}{i}" for i in range(n)]
        for prefix, n in [("S", 30), ("R", 14), ("C", 7)]
    )
    trips = [f"T{i}" for i in range(32)]
    tables = {
        "stops": [
            (
                maybe_corrupt_id(stop),
                maybe_corrupt(stop, [*NAMES, None]),
                *(
                    maybe_corrupt(f"{rng.uniform(-11.42, -11.39):.6f}", COORDINATES)
                    for _ in "xy"
                ),
            )
            for stop in stops
        ],
        "routes": [
            (
                maybe_corrupt_id(route),
                rng.choice([*NAMES, None]),
                maybe_corrupt(route, NAMES),
                maybe_corrupt(rng.choice("012337"), INTEGERS),
            )
            for route in routes
        ],
        "trips": [
            (
                maybe_corrupt_id(rng.choice(routes)),
                maybe_corrupt_id(rng.choice(services)),
                maybe_corrupt_id(trip),
                None,
                maybe_corrupt("0", INTEGERS),
                None,
            )
            for trip in trips
        ],
        "stop_times": [
            stop_time for trip in trips for stop_time in generate_stop_times(trip)
        ],
        "calendar": [
            (
                maybe_corrupt_id(service),
                *generate_weekday_flags(),
                *(maybe_corrupt(bound, DATES) for bound in period),
            )
            for service, period in zip(services, PERIODS)
        ],
        "frequencies": [
            row for trip in trips[3:] for row in generate_frequencies(trip)
        ],
    }
    return {
        table: rows + [row for row in rows if rng.random() < error_rate]
        for table, rows in tables.items()
    }


def _generate_edition_files(rng, timetable):
    """Serialize the tables as GTFS files with randomized columns and CSV dialects."""
    files = {}
    for table, rows in timetable.items():
        header = [
            column
            for column in TIMETABLE_COLUMNS[table]
            if column not in OPTIONAL_COLUMNS or rng.random() < 0.8
        ]
        header = rng.sample([*header, "stop_desc"], len(header) + 1)
        records = [
            {"stop_desc": rng.choice(NAMES), **dict(zip(TIMETABLE_COLUMNS[table], row))}
            for row in rows
        ]
        cells = [[record[column] for column in header] for record in records]
        cells = [row[:-1] if row[-1] is None else row for row in cells]
        dialect = {
            "quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            "lineterminator": rng.choice(["\n", "\r\n"]),
        }
        files[f"{table}.txt"] = (
            rng.choice(["", "\ufeff"])
            + csv_text(header, cells, **dialect)
            + rng.choice(["", "\n\n"])
        )
    return files


def _generate_archives(rng, timetables):
    def build_archive(timetable):
        return zip_bytes(
            {"notes/": "", "empty.txt": "", **_generate_edition_files(rng, timetable)},
            rng.choice(codecs),
        )

    codecs = [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
    valid_files = _generate_edition_files(rng, timetables[1])
    fewer_routes = {
        **timetables[2],
        "routes": timetables[2]["routes"][3:],
        "trips": timetables[2]["trips"][5:],
    }
    duplicate_archive = build_archive(timetables[2])
    invalid_archives = [
        None,
        b"",
        b"<html>Not found</html>",
        duplicate_archive[:-30],
        duplicate_archive[:200] + bytes(20) + duplicate_archive[220:],
        zip_bytes({}),
        zip_bytes({f"feed/{name}": text for name, text in valid_files.items()}),
        zip_bytes({**valid_files, "trips.txt": ""}),
        zip_bytes({**valid_files, "stops.txt": "stop_id,Stop_Name\n1,a\n"}),
        zip_bytes(
            {
                **valid_files,
                "routes.txt": "route_id,route_short_name,route_type\n1,Sé,3\n".encode(
                    "latin-1"
                ),
            }
        ),
        zip_bytes(
            {
                **valid_files,
                "frequencies.txt": valid_files["frequencies.txt"] + "1,2,3,4,5,6\n",
            }
        ),
    ]
    downloads = [
        (2, 1, duplicate_archive),
        (2, 2, duplicate_archive),
        (2, 4, build_archive(timetables[2])),
        (
            2,
            4,
            build_archive(
                {**timetables[2], "frequencies": timetables[2]["frequencies"][9:]}
            ),
        ),
        (2, 3, build_archive(fewer_routes)),
        (3, 1, build_archive(timetables[3])),
        (3, 2, build_archive(_generate_timetable(rng, 0.1))),
        (4, 1, build_archive(dict.fromkeys(TIMETABLE_COLUMNS, ()))),
        (7, 1, build_archive(_generate_timetable(rng, 0))),
        *((rng.choice([1, 2, 8]), 9, content) for content in invalid_archives),
    ]
    return [
        (i, feed_id, datetime(2026, 5, day), content)
        for i, (feed_id, day, content) in enumerate(downloads, start=1)
    ]


def _generate_readings(rng):
    rows = []
    for day in (date(2025, 5, 29) + timedelta(days=i) for i in range(372)):
        cutoff = datetime(day.year, day.month, day.day, 4) + timedelta(days=1)
        for hour in ("0000 UTC", "1200 UTC"):
            rain, temperature = rng.choice([0.0, 0.0, 0.0, 0.2, 14.6]), round(
                rng.uniform(8, 33), 1
            )
            rows.append(
                (day, hour, "A1", "SP", rain, temperature, cutoff - timedelta(hours=5))
            )
            for _ in range(rng.randrange(4)):
                measures = [
                    rng.choice([value, value + 1, None, float("nan"), float("-inf")])
                    for value in (rain, temperature)
                ]
                received_at = cutoff + timedelta(
                    microseconds=rng.choice([-1, 0, 10**12])
                )
                rows.append(
                    (
                        day,
                        rng.choice([hour, hour, None]),
                        rng.choice(STATIONS[2:]),
                        "RJ",
                        *measures,
                        received_at,
                    )
                )
    return [
        *rows,
        (date(2024, 1, 1), "0000 UTC", "OLD", "SP", 0.0, 20.0, datetime(2024, 1, 1)),
    ]


def _generate_station_file(rng, station):
    preamble = rng.choice(
        [
            ["REGIÃO:;SE", "UF:; SP ", f"CODIGO (WMO):;{station}"],
            [
                "Código (WMO):;X",
                "código (wmo):;",
                f" CODIGO:; {station}",
                "no separator",
            ],
            [],
        ]
    )
    columns = [
        rng.choice(["Hora UTC", "HORA (UTC)", "Vento"]),
        rng.choice(["PRECIPITAÇÃO TOTAL (mm)", "precipitacao total, horário"]),
        rng.choice(["TEMPERATURA DO AR - BULBO SECO (°C)", "Temperatura do ar"]),
        "TEMPERATURA DO AR - BULBO ÚMIDO",
    ]
    rng.shuffle(columns)
    days = [
        "2025/06/01",
        "2025-06-02",
        "2026/05/31",
        "2025/05/31",
        "2026/06/01",
        "2026/02/30",
        "01/06/2025",
        "",
    ]
    values = [
        "0",
        ",2",
        "1,5",
        " 21.4 ",
        "-3",
        "-9999",
        "-9999.0",
        "-9999,0",
        "null",
        "",
        "n/d",
        "1,2,3",
    ]
    lines = []
    for _ in range(25):
        cells = [
            rng.choice(["0000 UTC", "0300 UTC", ""] if "UTC" in column else values)
            for column in columns
        ]
        lines.append(
            ";".join(
                [rng.choice(days), *cells, "surplus"][: rng.choice([1, 3, 5, 5, 6])]
            )
        )
    text = rng.choice(["\n", "\r\n", "\r"]).join(
        [*preamble, ";".join([rng.choice(["Data", " DATA"]), *columns]), *lines]
    )
    return text.encode(rng.choice(["utf-8", "latin-1"]))


def _generate_weather_files(rng):
    def build_yearly_archive():
        members = {
            f"2025/X_{station}_{i}.{rng.choice(['csv', 'CSV'])}": station
            for i, station in enumerate(STATIONS[1:] * 2)
        }
        return zip_bytes(
            {
                "A12.txt": "",
                **{
                    name: _generate_station_file(rng, station)
                    for name, station in members.items()
                },
            }
        )

    days = (date(2025, 6, 1) + timedelta(days=i) for i in range(365))
    clean_csv = "".join(
        f"{day};1200 UTC;{rng.choice([0, 0, 8])};{rng.randrange(10, 30)}\n"
        for day in days
    )
    downloads = [
        ("2025.zip", 2, build_yearly_archive()),
        ("2025.zip", 1, build_yearly_archive()),
        ("2025.zip", 3, build_yearly_archive()[:-9]),
        ("2026.ZIP", 1, build_yearly_archive()),
        ("none.zip", 1, zip_bytes({"readme.txt": ""})),
        ("null.zip", 1, None),
        (
            "clean.csv",
            1,
            f"CODIGO:;A1\nData;Hora;Precipitacao;Temperatura do ar\n{clean_csv}".encode(),
        ),
        ("loose.csv", 1, _generate_station_file(rng, "B2")),
        ("loose.csv", 1, _generate_station_file(rng, "B2")),
        ("loose.csv", 2, b"UF:;SP\nData;Hora;Precipitacao\n2025/06/01;0000 UTC;1"),
        ("headless.txt", 1, b"UF:;SP\n2025/06/01;0000 UTC;1;2"),
        ("empty.csv", 1, b""),
        ("null.csv", 1, None),
    ]
    return [
        (i, name, datetime(2026, 6, day), content)
        for i, (name, day, content) in enumerate(downloads, start=1)
    ]


def _generate_payloads(rng):
    def build_response():
        values = [
            "1200",
            " 35 ",
            "+7",
            "-4",
            "0",
            "...",
            "-",
            "X",
            "",
            "12.345",
            "1e3",
            str(2**63),
            None,
        ]
        municipalities = [
            {
                "NN": "Município",
                "D1C": rng.choice(["1", "2", "3", "03", None]),
                "D1N": rng.choice([*NAMES, None]),
                "V": value,
            }
            for value in values
        ]
        elements = [
            {"V": "Valor"},
            *municipalities,
            {"d1c": "1", "v": "5", "MN": "Pessoas"},
            {},
        ]
        return json.dumps(
            elements, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    invalid_bodies = [
        None,
        "",
        "Error",
        "null",
        '{"V": "1"}',
        "[]",
        "[{}]",
        "[{}, 1]",
        "[{}, null]",
        "[{}, [{}]]",
        "[{}, {}] x",
    ]
    invalid_bodies += ["[{}, {'V': '1'}]", "[{}, {}],[]", build_response()[:-5]]
    responses = [
        ("SP", 2, build_response()),
        ("SP", 1, build_response()),
        ("RJ", 1, build_response()),
        ("RJ", 1, build_response()),
    ]
    responses += [(rng.choice(["SP", "AC"]), 3, body) for body in invalid_bodies]
    return [
        (i, state, datetime(2026, 5, day), body)
        for i, (state, day, body) in enumerate(responses, start=1)
    ]


def _generate_requests(rng):
    requests = [
        (
            i,
            rng.randint(1, 7),
            rng.choice([*NAMES, None, "unknown"]),
            rng.randint(1, 7),
            rng.randint(1, 12),
            rng.choice([0.0, 12.5, -1.0, float("nan"), float("inf")]),
            rng.choice([5.0, 31.5, float("nan"), float("-inf")]),
            datetime(2026, 6, rng.randint(1, 30)),
        )
        for i in range(60)
    ]
    return requests + requests[::7]


def tables(seed):
    """Generate rows for every input table. Feed 1 and the archive of the new feed 7 contain only clean data."""
    rng = random.Random(seed)
    timetables = {
        feed_id: _generate_timetable(rng, error_rate)
        for feed_id, error_rate in {1: 0, 2: 0.08, 3: 0.2, 4: 0.35, 5: 0}.items()
    }
    timetables[9] = {"stops": timetables[1]["stops"][:2]}
    rows = {
        f"gtfs_{table}": [
            (feed_id, *row)
            for feed_id, timetable in timetables.items()
            for row in timetable.get(table, [])
        ]
        for table in TIMETABLE_COLUMNS
    }
    feed_registry = [
        (1, "A1", "1"),
        (2, "B2", "1"),
        (3, "", "2"),
        (4, None, None),
        (6, "NONE", "4"),
        (7, "A1", "3"),
    ]
    return {
        **rows,
        "feeds": [
            (feed_id, f"Feed {feed_id}", station, municipality)
            for feed_id, station, municipality in feed_registry
        ],
        "feed_archives": _generate_archives(rng, timetables),
        "weather_hours": _generate_readings(rng),
        "weather_files": _generate_weather_files(rng),
        "population_payloads": _generate_payloads(rng),
        "demand_scenarios": _generate_requests(rng),
    }
