"""Baseball formulas used in the warehouse. All arguments and return values are Spark SQL expressions.

Published rates are integers: they are computed as doubles and rounded half away from zero. They treat innings as
plain decimals, so 6.2 means six and two tenths; use ``innings_to_outs`` to interpret the tenths digit as thirds.
"""

# The largest double below 0.5. Adding exactly 0.5 would incorrectly round this value itself up to 1.
_ALMOST_HALF = "0.49999999999999994D"

QUALITY_START = "(innings_pitched >= 6 AND earned_runs <= 3)"
INNINGS_IN_THIRDS = "(abs(innings_pitched) % 1 <= 0.2)"

# Game score starts at 50. Innings and strikeouts add points; hits, walks and earned runs subtract points.
_GAME_SCORE_INTEGER_TERMS = (
    "50 + strikeouts_pitched - 2 * (hits_allowed + walks_allowed) - 4 * earned_runs"
)
GAME_SCORE = f"CAST(2 * innings_pitched + CAST({_GAME_SCORE_INTEGER_TERMS} AS decimal(16,0)) AS decimal(18,1))"


def round_half_up(value: str) -> str:
    """Round a double half away from zero, avoiding the per-row BigDecimal allocation of ``round``."""
    return f"bigint(({value}) + signum({value}) * {_ALMOST_HALF})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    return f"if({denominator} > 0, double({numerator}) / double({denominator}), NULL)"


def batting_average(hits: str, at_bats: str) -> str:
    """Return hits per at bat."""
    return round_half_up(safe_divide(hits, at_bats))


def on_base_percentage(hits: str, walks: str, at_bats: str) -> str:
    """Return times on base per plate appearance, or null for a player with no at bats."""
    ratio = f"try_divide(double({hits}) + {walks}, double({at_bats}) + {walks})"
    return f"if({at_bats} > 0, {round_half_up(ratio)}, NULL)"


def over_nine_innings(stat: str, innings: str) -> str:
    """Return ``stat * 9 / innings``, which is the earned run average when ``stat`` is earned runs."""
    return round_half_up(safe_divide(f"double({stat}) * 9", innings))


def per_inning_times_nine(stat: str, innings: str) -> str:
    """Return ``(stat / innings) * 9``. Dividing first can round differently from ``over_nine_innings`` near .5."""
    return round_half_up(f"{safe_divide(stat, innings)} * 9")


def cost_per(salary: str, stat: str) -> str:
    """Return dollars per unit of ``stat``, or null unless both inputs are positive."""
    return f"if({salary} > 0, {round_half_up(safe_divide(salary, stat))}, NULL)"


def innings_to_outs(innings: str) -> str:
    """Convert innings to outs, treating the tenths digit as thirds of an inning: 6.2 innings is 20 outs."""
    return f"(3 * bigint({innings}) + bigint({innings} * 10) % 10)"
