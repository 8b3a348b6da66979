"""Generate a synthetic league with far more data quality issues than real feeds. All names, IDs and stats are fictional.

Values have low cardinality, so duplicate keys and ties are common. One skewed ID has a third of the box-score lines.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from scorebook.functions.text import POSITION_CODES
from scorebook.settings import PLACEHOLDER_PLAYER_ID
from scorebook.sources.schemas import BOX_SCORE_STATS, COLUMNS
from tests.support import append_source_file, make_game_line

PLAYERS = [
    PLACEHOLDER_PLAYER_ID,
    *(f"P{number}" for number in range(2, 40)),
    "p2",
    "P2 ",
    "",
    "P_2",
    "Ｐ2",
    "𝐏2",
]
TEAMS = [*(f"TEAM{number}" for number in range(1, 7)), "TEAM1 ", "team2"]
POSITIONS = [*POSITION_CODES, *["Pitcher"] * 8, "pitcher", "SS", "", "Catcher "]
NAMES = ["Ann", "ann", " Ann", "", "Zoë", "Zoë", 'O"Neil, Jr', "ヴェス"]
YEARS = [
    *[2020, 2022, 2023, 2024] * 4,
    2012,
    2018,
    2019,
    2025,
    2026,
    0,
    -5,
    1,
    9999,
    10000,
    2**31 - 1,
]
# Start dates of the game date ranges. Some ranges cross a year boundary or the bounds of the calendar.
FIRST_DAYS = [date(year, 5, 1) for year in (2020, 2022, 2023, 2024)] * 3 + [
    date(2012, 5, 1),
    date(2014, 9, 5),
    date(2023, 12, 10),
]
FILES_PER_TABLE = 3

_NON_NULLABLE_COLUMNS = {"loaded_at", "change_id", "changed_at", "is_deleted"}


def write_messy_league(output_dir: Path, seed: int = 7) -> str:
    """Write each source table in random row order across several files and return the directory path."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp() -> datetime:
        day = datetime.combine(
            choice([*FIRST_DAYS, date(2024, 1, 1), date(2024, 7, 1)]),
            datetime.min.time(),
        )
        return day + choice(
            [
                timedelta(0),
                timedelta(microseconds=choice([-1, 1])),
                timedelta(hours=rng.randrange(900)),
            ]
        )

    def make_player_row() -> dict:
        return {
            "player_id": choice(PLAYERS[:-2]),
            "first_name": choice(NAMES),
            "last_name": choice(NAMES[:3]),
            "position": choice(POSITIONS),
            "birth_date": choice(
                [
                    date(1900, 1, 1),
                    date(1990, 12, 31),
                    date(1996, 2, 29),
                    date(2030, 1, 1),
                ]
            ),
            "height": choice([0, 70, 75, 190]),
            "weight": choice([160, 200, 240]),
            "throws": choice(["Right", "R", "Left "]),
            "bats": choice(["Right", "Switch"]),
        }

    def make_salary_row() -> dict:
        amount = choice([0, -250_000, 90_000, 90_000, 2**31 + 1, rng.randrange(10**7)])
        return {
            "player_id": choice(PLAYERS),
            "year": choice(YEARS),
            "salary": amount,
            "team_id": choice(TEAMS),
        }

    def make_team_row(team_id: str) -> dict:
        return {
            "team_id": team_id,
            "team_name": choice(["Anvils", "Newts", "Voles"]),
            "city": choice(["Northby", ""]),
            "state": "QA",
            "league": choice(["National", "American", "NL", "american"]),
            "division": choice(["East", "West", "West "]),
        }

    def make_game_rows(game_number: int) -> list[dict]:
        day = choice(FIRST_DAYS) + timedelta(days=rng.randrange(45))
        teams = rng.sample(TEAMS, choice([2, 2, 2, 1, 3]))
        load_timestamps = [make_timestamp(), make_timestamp()]
        return [
            make_game_line(
                choice([PLACEHOLDER_PLAYER_ID, choice(PLAYERS), choice(PLAYERS)]),
                day if rng.random() < 0.97 else choice(FIRST_DAYS),
                **{stat: choice([-1, 0, 0, 1, 1, 2, 3, 5]) for stat in BOX_SCORE_STATS}
                | {
                    "at_bats": choice([-1, 0, 1, 2, 4, 4, 5, 6]),
                    "innings_pitched": choice(
                        [0, 0, 0.1, 2, 4, 5.7, 6, 6.2, 9, -1.1, -2.5]
                    ),
                },
                game_id=f"G{game_number}",
                opponent_team_id=choice(teams),
                loaded_at=choice(load_timestamps),
            )
            for _ in range(18)
        ]

    def make_change_row(change_id: int, values: dict) -> dict:
        return {
            "change_id": change_id,
            "changed_at": make_timestamp(),
            "is_deleted": rng.random() < 0.25,
            **values,
        }

    def inject_nulls(row: dict) -> dict:
        retained_fields = {
            name: value
            for name, value in row.items()
            if name in _NON_NULLABLE_COLUMNS or rng.random() > 0.04
        }
        return {"loaded_at": make_timestamp()} | retained_fields

    tables = {
        "raw_game_stats": [
            row for number in range(500) for row in make_game_rows(number)
        ],
        "raw_players": [make_player_row() for _ in range(70)],
        "raw_salaries": [make_salary_row() for _ in range(500)],
        "raw_teams": [make_team_row(choice(TEAMS[:-1])) for _ in range(10)],
        "salary_changes": [
            make_change_row(change_id, make_salary_row()) for change_id in range(300)
        ],
        "player_changes": [
            make_change_row(change_id, make_player_row() | {"first_name": "Ann"})
            for change_id in range(500)
        ],
    }
    # Guarantee duplicate keys for the placeholder player and the featured team, regardless of the seed.
    guaranteed_rows = {
        "raw_players": [
            make_player_row()
            | {"player_id": PLACEHOLDER_PLAYER_ID, "position": "Pitcher"}
            for _ in range(2)
        ],
        "raw_teams": [make_team_row("TEAM1") for _ in range(2)],
    }
    for table in COLUMNS:
        rows = [
            inject_nulls(row) for row in tables.get(table, [])
        ] + guaranteed_rows.get(table, [])
        rows += rng.sample(rows, len(rows) // 12)
        rng.shuffle(rows)
        for part in range(FILES_PER_TABLE):
            append_source_file(output_dir, table, rows[part::FILES_PER_TABLE])
    return str(output_dir)
