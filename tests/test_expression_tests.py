"""Tests for user-defined boolean expression checks on models."""

import pytest
from scorebook.quality.expressions import dq_model_expression_tests, expression_test
from scorebook.quality.runs import dq_staging_tests
from scorebook.sinks.folders import list_superseded_folders
from tests.support import make_player, collect_sorted_rows, salary


def test_failing_rows_are_counted_and_stored_with_all_columns(spark, sources, target):
    tests = [
        expression_test("fct_player_salaries", "paid", "salary > 0"),
        expression_test("fct_player_salaries", "recent", "year > 2000"),
        expression_test("stg_teams", "named", "team_name IS NOT NULL"),
    ]
    source_dir = sources(
        raw_players=[make_player(), make_player()],
        raw_salaries=[salary(amount=amount) for amount in (5, -1, None)],
    )
    assert collect_sorted_rows(
        dq_model_expression_tests(spark, source_dir, tests=tests, target=target)
    ) == [
        ("fct_player_salaries", "paid", 6, 2, "warn"),
        ("fct_player_salaries", "recent", 6, 0, "pass"),
        ("stg_teams", "named", 0, 0, "pass"),
    ]
    audit_table = "audit.expression_fct_player_salaries_paid"
    assert (
        collect_sorted_rows(spark.table(audit_table), "full_name", "salary")
        == [("Test P1", -1)] * 2
    )

    dq_model_expression_tests(
        spark, sources(raw_salaries=[salary()]), tests=tests, target=target
    )
    assert spark.table(audit_table).isEmpty()


def test_expression_tests_preserve_other_audit_tables(spark, sources, target):
    source_dir = sources(raw_salaries=[salary(amount=None)])
    dq_staging_tests(spark, source_dir, target=target)
    positive_salary_test = expression_test("stg_salaries", "paid", "salary > 0")
    dq_model_expression_tests(
        spark, source_dir, tests=[positive_salary_test], target=target
    )
    assert spark.table("audit.not_null_stg_salaries_salary").count() == 1
    assert list_superseded_folders(spark, target) == []
