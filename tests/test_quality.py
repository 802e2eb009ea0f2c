"""Tests for the data quality gate and declarative checks, using hand-computed expected results."""

import pytest

from tests.support.rows import deliveries, create_df
from wardworks.quality import checks, gate, suite


def test_quality_gate_raises_specific_error_for_each_failure_mode(spark):
    with pytest.raises(gate.MissingTableError):
        gate.require_loadable(None)
    with pytest.raises(gate.EmptyTableError):
        gate.require_loadable(deliveries(spark))
    with pytest.raises(gate.NullKeyError, match="1 of 2"):
        gate.require_loadable(deliveries(spark, {}, {"sr_number": None}))
    assert gate.require_loadable(deliveries(spark, {}, {"sr_number": " "})) == 2


def test_each_check_kind_reports_failure_count_and_outcome(spark):
    rows = [
        ("a", 1, -87.95),
        ("a", 9, -87.92),
        ("a", 9, -87.96),
        ("b", None, None),
        (None, 1, None),
        (None, 1, None),
    ]
    tables = {
        "child": create_df(spark, rows, "key string, link int, x double"),
        "parent": create_df(spark, [(1,), (1,), (2,)], "id long"),
    }
    quality_checks = [
        checks.unique("child", "key", checks.WARN),
        checks.not_null("child", "key"),
        checks.refers_to("child", "link", "parent", "id"),
        checks.within_bounds("child", "x", -87.95, -87.5),
        checks.satisfies("child", "x", "order", "x < link"),
    ]
    report_df = checks.run_checks(tables, quality_checks).checkpoint()
    assert {
        row.check_kind: (row.failures, row.outcome) for row in report_df.collect()
    } == {
        "unique": (1, "warn"),
        "not_null": (2, "error"),
        "relationships": (2, "error"),
        "bounds": (1, "error"),
        "order": (0, "pass"),
    }
    assert checks.has_errors(report_df)
    assert not checks.has_errors(report_df.filter("severity = 'warn' OR failures = 0"))


def test_warehouse_suite_has_23_checks_including_4_warn_only():
    assert (
        len(
            {
                (check.table, check.column, check.kind)
                for check in suite.WAREHOUSE_CHECKS
            }
        )
        == 23
    )
    assert sum(check.severity == checks.WARN for check in suite.WAREHOUSE_CHECKS) == 4
