"""A synthetic championship dataset in which each row distinguishes between two interpretations of a metric."""

from __future__ import annotations

from tests.building import make_race, result

_RESULTS = [
    # race_id, position, driver_id, constructor_id, grid, position_text, points, status
    (203001, 1, "ada", "red", 2, "1", 25.0, "Finished"),
    (203001, 2, "ben", "blu", 1, "2", 18.0, "+1 Lap"),
    (203001, 3, "cy", "red", 3, "R", 0.0, "Engine"),
    (203002, 1, "ben", "blu", 1, "1", 12.5, "Finished"),
    (203002, 2, "cy", "red", 0, "2", 9.0, "Finished"),
    (203002, 3, "dee", "blu", 2, "3", 7.5, "Lapped"),
    (203003, 1, "ada", "red", 1, "1", 25.0, "Finished"),
    (203003, 2, "ghost", "nil", 3, "2", 18.0, "Gearbox"),
    (203003, 3, "ben", "blu", 2, "D", None, "Disqualified"),
    (203101, 1, "ben", "red", 2, "1", 25.0, "Finished"),
    (203101, 2, "ada", "blu", 1, "2", 18.0, "Finished"),
    (209901, 1, "cy", "red", 1, "1", 25.0, "Finished"),
]
_DRIVERS = {
    "ada": ("Ada", "Alder"),
    "ben": ("Ben", "Birch"),
    "cy": ("Cy", "Cédre"),
    "dee": ("Dee", None),
    "eve": ("Eve", "Elm"),
}
_TEAMS = {"red": "Redline", "blu": "Bluewing", "idl": "Idle"}
_RACES = {
    203001: "North GP",
    203002: "South GP",
    203003: "Jubilee GP",
    203004: "East GP",
    203101: "North GP",
}


def make_small_championship() -> dict[str, list[dict]]:
    return {
        "drivers": [
            {"driver_id": driver_id, "forename": forename, "surname": surname}
            for driver_id, (forename, surname) in _DRIVERS.items()
        ],
        "constructors": [
            {"constructor_id": constructor_id, "name": name}
            for constructor_id, name in _TEAMS.items()
        ],
        "races": [make_race(race_id, name) for race_id, name in _RACES.items()],
        "results": [
            result(
                *entry,
                grid=grid,
                position_text=position_text,
                points=points,
                status=status,
            )
            for *entry, grid, position_text, points, status in _RESULTS
        ],
    }
