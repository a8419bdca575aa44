"""Small input tables with a high proportion of edge cases. All values are synthetic."""

import json
import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.plans.datasets import DATASETS, Dataset
from tripmart.sources.dimensions import CALENDAR_COLUMNS, ZONE_COLUMNS
from tripmart.sources.inputs import STAGED_RECORD_COLUMNS, ZONE_CHANGE_COLUMNS

_COLUMNS = {
    **{dataset.raw_table: dataset.raw_columns for dataset in DATASETS},
    "staged_records": STAGED_RECORD_COLUMNS,
    "taxi_zone_dim": ZONE_COLUMNS,
    "date_dim": CALENDAR_COLUMNS,
    "zone_changes": ZONE_CHANGE_COLUMNS,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -2.5,
    2.5,
    1.5,
    99.0,
    1e9,
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "y",
    " Y ",
    'a "b", c',
    "two\nlines",
    "straße",
    "null",
    "\\",
    "𝒳",
    "ｚ",
]
_EDGE_CASE_LOCATION_IDS = [None, 0, -1, 8, 9, 2**53 + 1, 2**53]
# Covers midnight, both New York DST transitions, a month end and implausible timestamps.
_TIMESTAMPS = [
    datetime(2023, 3, 11, 23, 59, 59, 999999),
    datetime(2023, 3, 12),
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 19, 8, 0, 0, 1),
    datetime(2023, 3, 31, 23, 30),
    datetime(2023, 4, 2, 17),
    datetime(2023, 11, 5, 1, 30),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 30),
    datetime(2043, 1, 1),
    datetime(1500, 2, 28),
]
_DURATIONS_SECONDS = [
    0,
    0.000001,
    600,
    600,
    1800,
    1800,
    3600,
    3600.000001,
    86400,
    86400.000001,
    -60,
]
# March is delivered three times, and some source months share an ingest date.
_DELIVERIES = [
    (date(2023, 3, 1), date(2023, 5, 1)),
    (date(2023, 3, 1), date(2023, 6, 1)),
    (date(2023, 3, 1), date(2023, 12, 9)),
    (date(2023, 4, 1), date(2023, 6, 1)),
    (date(2023, 11, 1), date(2023, 12, 1)),
    (date(1969, 12, 1), date(2023, 5, 1)),
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        **{dataset.raw_table: _generate_trips(rng, dataset) for dataset in DATASETS},
        "staged_records": _generate_staged_records(rng),
        "taxi_zone_dim": _generate_zones(rng),
        "date_dim": _generate_calendar(),
        "zone_changes": _generate_zone_changes(rng),
    }


def write(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to ``output_dir``; those missing from ``tables`` are written empty."""
    for name, columns in _COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)


def _random_value(
    rng: random.Random, typical: list, edge_cases: list, edge_case_rate: float = 0.12
) -> object:
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical)


def _generate_trip(rng: random.Random, dataset: Dataset) -> dict:
    timestamp = rng.choice(_TIMESTAMPS)
    trip = {}
    for name in dataset.trip_columns:
        dtype = dataset.raw_columns[name]
        if dtype == "timestamp_ntz":
            trip[name] = _random_value(rng, [timestamp], _EDGE_CASE_TIMESTAMPS, 0.06)
            timestamp += timedelta(seconds=rng.choice(_DURATIONS_SECONDS))
        elif name.endswith("locationid"):
            trip[name] = _random_value(
                rng, [1, 1, 1, 2, 3, 4, 5], _EDGE_CASE_LOCATION_IDS
            )
        elif name == "hvfhs_license_num":
            typical = ["HV0002", "HV0003", "HV0003", "HV0004", "HV0005"]
            trip[name] = _random_value(
                rng, typical, [None, "", "hv0003", "HV0003 ", "HV0009"]
            )
        elif name in ("ratecodeid", "payment_type", "trip_type"):
            trip[name] = _random_value(
                rng, [1.0, 2.0], [*_EDGE_CASE_NUMBERS, 6.0, 2.0**63, -(2.0**63)]
            )
        elif dtype == "double":
            trip[name] = _random_value(
                rng, [0.1, 0.2, 5.0, 10.0, 20.0, 20.01, 55.55], _EDGE_CASE_NUMBERS
            )
        elif dtype == "string":
            trip[name] = _random_value(rng, ["Y", "N"], _EDGE_CASE_STRINGS, 0.3)
        else:
            typical = [60, 600, 601, 86400] if name == "trip_time" else [1, 2]
            trip[name] = _random_value(rng, typical, [None, 0, -7, 86401])
    return trip


def _generate_trips(rng: random.Random, dataset: Dataset) -> list[dict]:
    trips = [_generate_trip(rng, dataset) for _ in range(400)]
    amount_col = dataset.payments[0]
    amended = [
        {**trip, amount_col: rng.choice(_EDGE_CASE_NUMBERS)} for trip in trips[:80]
    ]
    reversals = [
        {**trip, amount_col: -trip[amount_col]}
        for trip in trips[40:120]
        if trip[amount_col]
    ]
    rows = [
        *trips,
        *amended,
        *reversals,
        *reversals[:20],
        *trips[:150],
        *trips[:2] * 40,
    ]
    rows = [
        dict(row, source_month=month, ingest_date=day)
        for row, (month, day) in zip(rows, rng.choices(_DELIVERIES, k=len(rows)))
    ]
    # November is redelivered with no valid rows.
    return [
        *rows,
        {"source_month": date(2023, 11, 1), "ingest_date": date(2023, 12, 5)},
    ]


def _generate_zone_attributes(rng: random.Random) -> dict:
    return {
        "borough": _random_value(rng, ["North", "South"], [None, "", "north"], 0.3),
        "zone_name": _random_value(rng, ["Quay"], _EDGE_CASE_STRINGS, 0.4),
        "service_zone": rng.choice(["Core", None]),
    }


def _generate_zones(rng: random.Random) -> list[dict]:
    locations = [1, 2, 2, 3, 3, 3, 4, 5, 6, None, None, -1, 2**53 + 1]
    keys = rng.sample(range(-3, 30), len(locations))
    return [
        {"taxi_zone_key": key, "locationid": location, **_generate_zone_attributes(rng)}
        for key, location in zip(keys, locations)
    ]


def _generate_calendar() -> list[dict]:
    days = [date(2023, 3, 5) + timedelta(days=offset) for offset in range(30)]
    dates_by_key = {int(f"{day:%Y%m%d}"): day for day in [*days, date(2023, 11, 5)]}
    dates_by_key.update(
        {20230313: date(2023, 3, 12), 20230320: None, 1: None, 2: date(1969, 12, 31)}
    )
    return [
        {
            "date_key": key,
            "full_date": day,
            "day_name": day and f"{day:%A}",
            "is_holiday": key < 3,
        }
        for key, day in dates_by_key.items()
    ]


def _generate_zone_changes(rng: random.Random) -> list[dict]:
    days = [
        None,
        date(2023, 3, 12),
        date(2023, 3, 13),
        date(2023, 4, 1),
        date(2023, 11, 5),
    ]
    changes = [
        {
            "locationid": rng.choice([None, 1, 2, 3, 8, 9, 2**53]),
            "effective_date": rng.choice(days),
            **_generate_zone_attributes(rng),
        }
        for _ in range(60)
    ]
    changes += [
        {"locationid": location, "effective_date": days[2]} for location in (0, 4)
    ]
    return [
        dict(change, change_id=change_id) for change_id, change in enumerate(changes)
    ]


def _generate_payload(
    rng: random.Random, dataset: Dataset, damaged: bool
) -> str | None:
    # The invalid values and malformed payloads are synthetic test data.
    valid_values = {
        "timestamp_ntz": ["2023-03-12 02:30:00", "2024-02-29T23:59:59.999999", None],
        "string": ["1", "", " y ", "null", 'dépôt "7"', 3, 1.5, True, None],
        "decimal(38,0)": [
            1,
            2,
            "2",
            2.5,
            -2.5,
            0.4,
            "1.25e1",
            10**24 + 1,
            20230312,
            None,
        ],
        "double": [1, -0.5, "7.25", "1e3", 1e300, None],
    }
    invalid_numbers = [
        "",
        "NaN",
        "Infinity",
        "1,204",
        "1d",
        " 1",
        "0x1F",
        True,
        [1],
        {},
        "1e999",
    ]
    invalid_values = {
        "timestamp_ntz": [
            "2023-02-29 10:00:00",
            "2023-03-12",
            "2023-03-12 01:00:00Z",
            1675209600,
        ],
        "string": valid_values["string"],
        "decimal(38,0)": [*invalid_numbers, 10**38],
        "double": invalid_numbers,
    }
    fields = {}
    for name, dtype in dataset.table_columns.items():
        field_name = _random_value(rng, [name], [name.lower(), "OTHER", "straße"], 0.05)
        fields[field_name] = _random_value(
            rng, valid_values[dtype], invalid_values[dtype], 0.03 if damaged else 0
        )
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    malformed = [
        None,
        "",
        "null",
        "[]",
        f"[{text}]",
        text[:-9],
        f"{text} x",
        text + text,
    ]
    return _random_value(rng, [text] * 9 + ["{}"], malformed, 0.2 if damaged else 0)


def _generate_staged_records(rng: random.Random) -> list[dict]:
    suffixes = [
        "/a.parquet",
        "/sub/b.parquet.bak",
        "/parquet/c.dat",
        "/D.PARQUET",
        "_old/e.parquet",
    ]
    return [
        {
            "file_path": f"etl/spark/output/{dataset.output_folder}{suffix}",
            "row_no": row_no,
            "run_date": date(2023, 6, run),
            "payload": _generate_payload(rng, dataset, damaged=(run + index) % 2 == 1),
        }
        for index, dataset in enumerate(DATASETS)
        for run in (1, 2, 3, 4)
        for suffix in suffixes
        for row_no in range(1, 12 + run)
    ]
