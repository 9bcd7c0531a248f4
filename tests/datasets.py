"""Input tables for the tests. All stations, trips and corrupted station names are synthetic."""

import random
from datetime import date

from spokeflow.sources.inputs import (
    DOCK_STATUS,
    LANDMARKS,
    RULE_VALUES,
    RULES,
    STATIONS,
    TRIPS,
    UPDATES,
)
from tests.support import to_epoch_micros, make_station, make_trip, update

NO_BREAK_SPACE, WIDE_SPACE, COMBINING_ACUTE, BICYCLE = map(
    chr, (0xA0, 0x3000, 0x301, 0x1F6B2)
)

STATION_LIST = [
    make_station(1, "Alder Road, North ", 10, 46.800, -27.400),
    make_station(2, "Birch Lane, North", 20, 46.810, -27.400),
    make_station(3, "Cedar Gate, Park, West", 0, 46.800, -27.450),
    make_station(4, "Depot", 5),
    make_station(5, "Elm Row, South", None, 46.750, -27.400),
]

HANDCRAFTED_TABLES = {
    STATIONS: STATION_LIST,
    TRIPS: [
        make_trip(1, "2023-01-01 08:00", 60, 1, 2),
        make_trip(2, "2022-01-01 08:10", 300, 1, 1),
        make_trip(
            3, "2022-01-02 08:20", 900, 99, 2, start_station_name=" ALDER ROAD, NORTH "
        ),
        make_trip(
            4, "2022-06-15 08:00", 901, None, 3, start_station_name="birch lane, north"
        ),
        make_trip(5, "2022-06-15 08:30", 1800, 98, 4, start_station_name="Closed Dock"),
        make_trip(
            6,
            "2022-06-30 23:50",
            2700,
            2,
            97,
            start_station_name="Alder Road, North",
            end_station_name="depot",
        ),
        make_trip(7, "2022-06-16 17:00", 3600, 4, None),
        make_trip(8, "2022-06-16 17:05", 14400, 3, 1),
        make_trip(9, "2022-06-17 09:00", 14401, 1, 2),
        make_trip(10, "2023-01-02 10:00", 59, 1, 2),
        make_trip(11, "2022-06-18 10:00", None, 1, 2),
        make_trip(12, "2022-06-19 10:00", 86401, 2, 1),
    ],
}

_EDGE_CASE_STATIONS = [
    make_station(-7, "Minus Mews, North", 12, 46.801, -27.401),
    make_station(1, "Hub, Centre", 40, 46.800, -27.400),
    make_station(2, "\tHub, Centre\n", 20, 46.800, -27.400),
    make_station(3, "HUB, centre", 10, 46.802, -27.402),
    make_station(
        4,
        f"{WIDE_SPACE}Évora Yard,{NO_BREAK_SPACE}Åsby{NO_BREAK_SPACE}",
        10,
        46.803,
        -27.399,
    ),
    make_station(5, "Two, Commas , Here", 0, 0.0, 0.0),
    make_station(6, "No comma", None, 46.79, None),
    make_station(7, "Empty area,", 5, 91.0, -27.4),
    make_station(8, None, 15, 46.81, -27.41),
    make_station(9, "  ", 8, 46.78, -27.38),
    make_station(10, f'{BICYCLE} "Quoted"\r\nSt. Mary`s, North', -3, 0.0, -27.4),
    make_station(11, "Long " * 700 + "Walk, South", 25, float("nan"), -27.4),
    make_station(12, "Ab", 8, 46.77, -27.44)
    | {"install_date": date(2024, 2, 2), "removal_date": date(2024, 2, 3)},
    make_station(2**40, "Far Id, South", 8, 46.76, -27.42),
]
_DURATIONS = [
    None,
    -60,
    0,
    59,
    60,
    89,
    90,
    150,
    299,
    300,
    900,
    901,
    1800,
    2700,
    3600,
    3601,
    14400,
    14401,
    86401,
]
_EDGE_CASE_START_TIMES = [
    None,
    0,
    1,
    -1,
    to_epoch_micros("1969-12-28 23:30"),
    to_epoch_micros("2020-02-29 23:00"),
    to_epoch_micros("2016-01-01"),
]


def _generate_endpoint(rng: random.Random, station: dict, side: str) -> dict:
    name = station["name"] or "Unnamed"
    edit_pos = rng.randrange(len(name))
    name_variants = [
        name.upper(),
        f"{NO_BREAK_SPACE} {name.lower()}\t",
        name[:edit_pos] + name[edit_pos + rng.randint(1, 4) :],
        name[:edit_pos] + BICYCLE * rng.randint(1, 4) + name[edit_pos:],
        name.replace("É", "E" + COMBINING_ACUTE),
        name + " see notes" * 300,
        "",
        None,
    ]
    recorded_id = (
        station["id"]
        if rng.random() < 0.8
        else rng.choice([None, -1, 300_000 + rng.randrange(30)])
    )
    return {
        f"{side}_station_id": recorded_id,
        f"{side}_station_name": rng.choice([name] * 6 + name_variants),
    }


def _generate_messy_trip(
    rng: random.Random, stations: list[dict], rental_id: int, last_day: str
) -> dict:
    days_back = rng.choice([rng.randrange(5), rng.randrange(400), rng.randrange(2500)])
    second_of_day = (
        rng.choice([8, 8, 23, rng.randrange(24)]) * 60 + rng.choice([0, 15, 30, 45, 55])
    ) * 60
    start_micros = (
        to_epoch_micros(last_day)
        + (second_of_day - days_back * 86_400) * 1_000_000
        + rng.choice([0, 0, 0, 250_001])
    )
    duration = rng.choice(
        [rng.choice(_DURATIONS), 300 * rng.randint(1, 8), rng.randint(60, 2000)]
    )
    row = make_trip(
        rental_id,
        rng.choice(_EDGE_CASE_START_TIMES) if rng.random() < 0.03 else start_micros,
        duration,
    )
    row["bike_id"] = rng.choice([1, rng.randrange(2, 30), rng.randrange(2, 30)])
    for side in ("start", "end"):
        row |= _generate_endpoint(
            rng,
            rng.choice([stations[1], rng.choice(stations), rng.choice(stations)]),
            side,
        )
    if row["end_date"] and rng.random() < 0.05:
        row["end_date"] += rng.choice([1, -(10**10), 40 * 86_400 * 10**6])
    return row | {
        column: None
        for column in ("rental_id", "bike_id", "end_date")
        if rng.random() < 0.03
    }


def _generate_messy_reading(rng: random.Random, reading_id: int) -> dict:
    read_at_micros = to_epoch_micros("2024-02-01") + rng.randrange(200) * 1_800_000_000
    return {
        "reading_id": reading_id,
        "station_id": rng.choice([1, 1, 1, 2, 12, 12, 999, None]),
        "read_at": rng.choice([read_at_micros] * 20 + [0, None]),
        **{
            column: rng.choice([0, 0, 0, 3, 3, 3, 3, -1, None])
            for column in ("bikes", "free_docks")
        },
    }


def generate_messy_tables(seed: int = 1, size: int = 3000) -> dict[str, list[dict]]:
    """Generate all input tables at a small scale, with many nulls, duplicates, ties, boundary values and skewed bike and station keys."""
    rng = random.Random(seed)
    stations = _EDGE_CASE_STATIONS + [
        make_station(
            n,
            f"Street {n}, Area {n % 7}",
            rng.choice([5, 10, 20]),
            46.8 + n % 5 / 400,
            -27.4 + n // 5 / 400,
        )
        for n in range(20, 45)
    ]
    trips = [
        _generate_messy_trip(rng, stations, rng.randrange(size * 5), "2024-02-29")
        for _ in range(size)
    ]
    trips += rng.choices(trips, k=size // 20)
    rental_ids = [row["rental_id"] for row in rng.sample(trips, 40)] + list(
        range(-20, 0)
    )
    updates = [
        update(
            n,
            _generate_messy_trip(rng, stations, rng.choice(rental_ids), "2024-04-02"),
            f"2024-0{rng.randint(3, 5)}-1{n % 9}",
        )
        for n in range(150)
    ]
    updates += rng.choices(updates, k=15)
    rng.shuffle(updates)
    landmark_coords = [
        (46.8, -27.4),
        (46.805, -27.385),
        (47.5, -28.0),
        (-46.8, 152.6),
        (0.0, 0.0),
    ]
    rules = [
        ("a", "not_null", "bike_id", None, None, 0.9),
        ("a", "between", "duration", None, None, None),
        ("a", "unique", "rental_id", None, None, 0.5),
        ("b", "between", "duration", 60, 3600, 0.99),
        ("b", "between", "start_date", 1, None, 0.5),
        ("b", "unique", "bike_id", None, None, None),
        ("c", "in_set", "start_station_id", None, None, 0.2),
        ("c", "in_set", "end_station_id", None, None, 0.0),
        ("d", "not_null", "start_station_name", None, None, None),
        ("d", "not_null", "Bike_Id", None, None, None),
        ("e", "NOT_NULL", "bike_id", None, None, None),
    ]
    rule_fields = (
        "rule_id",
        "suite_name",
        "rule_type",
        "column_name",
        "min_value",
        "max_value",
        "mostly",
    )
    readings = [_generate_messy_reading(rng, n) for n in range(size // 4)]
    return {
        TRIPS: trips,
        UPDATES: updates,
        STATIONS: stations,
        DOCK_STATUS: readings + readings[::9],
        LANDMARKS: [
            dict(number=n, name=f"Sight {n}", latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate(landmark_coords)
        ],
        RULES: [
            dict(zip(rule_fields, (rule_id, *rule)))
            for rule_id, rule in enumerate(rules)
        ],
        RULE_VALUES: [
            {"rule_id": 6, "station_id": value} for value in (1, 1, None, 20, -1)
        ],
    }
