"""Player season stats split by team."""

from datetime import date

from scorebook.analysis.splits import player_team_splits
from tests.support import make_game_line, collect_sorted_rows, salary

MAY, JUNE, JULY = (date(2024, month, 1) for month in (5, 6, 7))


def make_game_lines(
    game_id: str, game_date: date, hits: int, *opponents: str
) -> list[dict]:
    """Build one game line per opponent, assigning the first to P1 and the rest to P2."""
    return [
        make_game_line(
            "P2" if index else "P1",
            game_date,
            game_id=game_id,
            opponent_team_id=team_id,
            hits=hits,
        )
        for index, team_id in enumerate(opponents)
    ]


def test_traded_player_stats_are_split_by_team(spark, sources):
    lines = [
        *make_game_lines("G1", MAY, 1, "C", "A") * 2,
        make_game_line("P1", None, game_id="G1", opponent_team_id="D", hits=32),
        *make_game_lines("G2", JUNE, 2, "B", "A"),
        *make_game_lines("G3", JULY, None, "A", "B"),
        *make_game_lines("one side", JULY, 8, "A"),
        *make_game_lines("three sides", JULY, 16, "A", "B", "C"),
    ]
    salaries = [salary(amount=5, team_id="A")] * 2 + [
        salary(amount=None, team_id="B"),
        salary(amount=9, team_id=None),
    ]
    splits_df = player_team_splits(
        spark, sources(raw_game_stats=lines, raw_salaries=salaries)
    )
    columns = (
        "year",
        "team_id",
        "game_lines",
        "first_date",
        "last_date",
        "hits",
        "salary",
    )
    assert collect_sorted_rows(splits_df.where("player_id = 'P1'"), *columns) == [
        (None, None, 1, None, None, 32, None),
        (2024, None, 2, JULY, JULY, 24, None),
        (2024, "A", 3, MAY, JUNE, 4, 10),
        (2024, "B", 1, JULY, JULY, 0, None),
    ]
    assert sum(row.game_lines for row in splits_df.collect()) == len(lines)
