"""Generate seeded random tables of dirty data that satisfy only the key constraints.

All data is synthetic, including the corrupted documents and CSV lines. The results are skewed: one driver, one
constructor and one race each account for a large share of the rows.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta

from gridbook import schemas
from tests.building import (
    BASE_TIME,
    make_result_element,
    make_csv_lines,
    make_document,
    make_message,
    make_page,
    make_race,
    make_race_element,
    result,
)

_NAMES = [
    "Ada",
    "ada",
    " Ada",
    "Ada ",
    "Adda",
    "Éa",
    "Éa",
    "Ａ",
    "𐐜a",
    'A "B", C',
    "a.b",
    "NULL",
    "",
    None,
]
_STATUSES = [
    "Finished",
    "FINISHED ",
    "Not finished",
    "+1 Lap",
    "+2 laps",
    "+1 Lap\n",
    "Lapped",
    "Engine",
    " engine ",
]
_STATUSES += ["Box lap", 'Spun,\r\n"twice" \\', "", " ", None]
_NUMBERS = ["1", "2", "3", "7", "07", "0", "3.0", "2.5", "-4", "1e3", "NaN", "R"]
_NUMBERS += ["5\n", " 5", "٣", "12345678901", "", None]
_DATES = [
    "2020-02-29",
    "2021-07-04",
    "2021-02-29",
    "2020-1-5",
    "2020-01-05T10:00",
    "soon",
    "",
    None,
]
_DRIVER_IDS = [f"d{n}" for n in range(24)] + ["D1", "d1 ", "𐐜", "Ａ"]
_TEAM_IDS = [f"t{n}" for n in range(7)]
_RACE_IDS = [
    series * 1_000_000 + year * 100 + round_no
    for series in (1, 2)
    for year in (2022, 2023, 2024)
    for round_no in (1, 2, 3, 9, 10, 11)
]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    birth_dates = [date(2000, 1, 1), date(2000, 1, 1), date(1999, 5, 5), None]
    return {
        "drivers": [
            {
                "driver_id": key,
                "forename": rng.choice(_NAMES),
                "surname": rng.choice(["Lee", "Lee", "Le", "LEE", None]),
                "date_of_birth": rng.choice(birth_dates),
            }
            for key in [*_DRIVER_IDS, "idle"]
        ],
        "constructors": [
            {"constructor_id": key, "name": rng.choice(_NAMES)}
            for key in [*_TEAM_IDS, "idle"]
        ],
        "races": [
            _random_race(rng, race_id) for race_id in [*_RACE_IDS[1:], 3_2024_01]
        ],
        "results": [
            _random_result(rng, race_id, position)
            for race_id in _RACE_IDS
            for position in range(
                1, 130 if race_id == _RACE_IDS[5] else rng.randint(1, 14)
            )
        ],
        "result_feed": _random_feed(rng),
        "api_pages": [_page(rng, page_id) for page_id in rng.sample(range(1000), 160)],
        "csv_lines": [
            line for file_id in range(16) for line in _random_csv_file(rng, file_id)
        ],
    }


def _random_race(rng: random.Random, race_id: int) -> dict:
    row = make_race(
        race_id,
        rng.choice([*_NAMES, "GP"]),
        circuit_id=rng.choice(["ring", "ring", "park", "oval", None]),
    )
    return {**row, "date": rng.choice([row["date"]] * 6 + [date(2023, 7, 1), None])}


def _random_result(rng: random.Random, race_id: int, position: int) -> dict:
    position_choices = [position] * 6 + [1, 2, 0, -3, None]
    return result(
        race_id,
        position,
        rng.choice(["d0"] * 14 + _DRIVER_IDS + ["ghost", None]),
        rng.choice(["t0"] * 4 + _TEAM_IDS + ["nil", None]),
        number=rng.choice([7, 44, None]),
        grid=rng.choice([0, 1, 1, 2, 5, 9, None]),
        position=rng.choice(position_choices),
        position_order=rng.choice(position_choices),
        position_text=rng.choice(
            [str(position)] * 5 + ["R", "D", "1\n", " 2", "٣", "", None]
        ),
        points=rng.choice([0.0, 0.0, 0.0, 1.0, 1.0, 0.5, 25.0, -1.0, None]),
        laps=rng.choice([0, 3, 10, 11, 50, None]),
        status=rng.choice(_STATUSES),
    )


def _random_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(5000), 300):
        row = _random_result(
            rng, rng.choice(_RACE_IDS[:1] + _RACE_IDS[-8:]), rng.randint(1, 16)
        )
        publish_offset = rng.choice([0, 30, 60, 61, 120, 151, 10_080, 50_000, 170_000])
        messages.append(
            make_message(
                message_id,
                row,
                publish_offset,
                publish_offset + rng.choice([0, 0, 5, 41_000]),
            )
        )
    return rng.sample(messages + messages[:40], 340)


def _random_element(rng: random.Random, entity: str) -> object:
    driver_id = rng.choice(_DRIVER_IDS[:12] + ["", None])
    if entity == "drivers":
        fields = {
            "driverId": driver_id,
            "permanentNumber": rng.choice(_NUMBERS),
            "dateOfBirth": rng.choice(_DATES),
        }
        fields |= {
            "givenName": rng.choice(_NAMES),
            "familyName": "Lee",
            "Licence": {"grade": "A"},
            "Url": "x",
        }
    elif entity == "constructors":
        constructor_id = rng.choice(["red", "blu", "Red", "", None])
        fields = {
            "constructorId": constructor_id,
            "name": rng.choice(_NAMES),
            "base": None,
        }
    else:
        season = rng.choice([2023, 2024, 2024, 2024, 24])
        round_no = rng.choice([1, "01", 2, 10, 11, 100, "TBC"])
        fields = make_race_element(
            season, round_no, raceName=rng.choice(_NAMES), date=rng.choice(_DATES)
        )
        fields["Circuit"] = rng.choice([{"circuitId": "ring"}, {}, None, "ring"])
        fields["Results"] = rng.choice(
            [[_random_result_element(rng) for _ in range(rng.randint(0, 9))]] * 8
            + [None, "none"]
        )
    return rng.choice(
        [{name: value for name, value in fields.items() if rng.random() < 0.95}] * 20
        + [None, {}, 7]
    )


def _random_result_element(rng: random.Random) -> object:
    numeric_fields = {
        name: rng.choice(_NUMBERS) for name in ("number", "grid", "laps", "points")
    }
    element = make_result_element(
        rng.choice(_NUMBERS[:4] * 4 + _NUMBERS),
        rng.choice(_DRIVER_IDS[:3] + [None]),
        **numeric_fields,
    )
    return rng.choice(
        [{**element, "status": rng.choice(_STATUSES)}] * 20
        + [{**element, "Driver": "d1"}, None]
    )


def _page(rng: random.Random, page_id: int) -> dict:
    entity = rng.choice([*schemas.ENTITIES, "results"])
    elements = [_random_element(rng, entity) for _ in range(rng.randint(0, 5))]
    total = rng.choice(_NUMBERS)
    body = make_document(
        entity,
        elements,
        total,
        indent=rng.choice([None, 2]),
        ensure_ascii=rng.random() < 0.5,
    )
    invalid_bodies = [
        body[:-1],
        body[: len(body) // 2],
        body + "}",
        body + body,
        body + " x",
        body.replace('"', "'"),
    ]
    invalid_bodies += [
        f"[{body}]",
        make_document(entity, {}),
        make_document(entity, None),
        '{"MRData": 3}',
    ]
    invalid_bodies += ["<html>", "null", " ", "", None]
    return make_page(
        page_id,
        entity,
        (
            rng.choice(invalid_bodies)
            if rng.random() < 0.25
            else rng.choice([body, f" {body}\n"])
        ),
        season=rng.choice([2017, 2022, 2023, 2024]),
        series_id=rng.choice([1, 1, 1, 5]),
        page_no=rng.randint(0, 2),
        fetched_at=BASE_TIME + timedelta(minutes=rng.choice([0, 10, 59, 60, 200])),
        http_status=rng.choice([200] * 12 + [500, None]),
    )


def _random_csv_file(rng: random.Random, file_id: int) -> list[dict]:
    entity = schemas.ENTITIES[file_id % 4]
    id_values = {
        "driver_id": _DRIVER_IDS[:8] + [""],
        "constructor_id": _TEAM_IDS + [""],
        "race_id": [*map(str, _RACE_IDS[:4]), f"{_RACE_IDS[0]}.0", "first", ""],
        "result_id": [f"r{n}" for n in range(50)] + [""],
    }
    values_by_type = {schemas.DATE: _DATES, schemas.TEXT: _NAMES}
    numeric_values = rng.choice(
        [_NUMBERS[:6], _NUMBERS[:9] + ["NaN"], [n for n in _NUMBERS if n != "5\n"]]
    )
    values_by_column = {
        schemas.CSV_HEADERS.get(field.name, field.name): id_values.get(field.name)
        or values_by_type.get(field.dataType, numeric_values)
        for field in schemas.RAW_TABLES[entity]
        if rng.random() < 0.93
    } | {"extra, odd": _DATES[:2]}
    header = rng.sample(list(values_by_column), len(values_by_column))
    rows = [
        [rng.choice(values_by_column[name]) for name in header]
        for _ in range(0 if file_id == 15 else 20)
    ]
    lines = [
        _format_csv_line(rng.choice([row] * 12 + [row[:-1], [*row, "x"], []]))
        for row in rows
    ]
    return make_csv_lines(file_id, entity, _format_csv_line(header), *lines)


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()
