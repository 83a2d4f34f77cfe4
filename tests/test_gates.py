"""Test passing and failing cases for every rule in the staging and warehouse quality gates."""

from datetime import date

import pytest

from tests.rows import make_fact_rows, make_request
from wardhouse.operators.gates import (
    STAGING_RULES,
    WAREHOUSE_RULES,
    check_staging,
    check_warehouse,
    failed_rules,
)
from wardhouse.session import create_local_df

OTHER_DAY = "2025-01-20"


def test_staging_gate(spark):
    cases = {
        "sound": (["a", "", " a"], 3, ()),
        "empty": ([], 0, ("not_empty",)),
        "short": (["a", "b"], 3, ("count_matches",)),
        "repeated": (["a", "a"], 2, ("keys_unique",)),
        "keyless": (["a", None], 2, ("keys_filled", "keys_unique")),
    }
    keys = [(load, key) for load, (keys, *_) in cases.items() for key in keys]
    staged_df = create_local_df(spark, keys, "load string, unique_key string")
    expected_counts_df = create_local_df(
        spark,
        [(load, case[1]) for load, case in cases.items()],
        "load string, expected_rows bigint",
    )
    results = check_staging(staged_df, expected_counts_df, "load").collect()
    assert {row.load: failed_rules(row, STAGING_RULES) for row in results} == {
        load: cases[load][2] for load in cases
    }
    assert [row.load for row in results if row.passed] == ["sound"]


@pytest.mark.parametrize(
    ("staging_keys", "more_rows", "broken"),
    [
        (2, [make_request("c", OTHER_DAY)], ()),
        (0, [], ("not_empty", "day_count_matches")),
        (2, [make_request("c")], ("day_count_matches",)),
        (2, [make_request("a", OTHER_DAY)], ("keys_unique",)),
        (2, [make_request(None, OTHER_DAY)], ("keys_unique", "keys_filled")),
        (2, [make_request("c", None)], ("created_filled",)),
    ],
)
def test_warehouse_gate(spark, staging_keys, more_rows, broken):
    fact_df = make_fact_rows(spark, make_request("a"), make_request("b"), *more_rows)
    loads_df = create_local_df(
        spark, [(date(2025, 1, 15), staging_keys)], "run_day date, staging_keys bigint"
    )
    result = check_warehouse(fact_df, loads_df).first()
    assert failed_rules(result, WAREHOUSE_RULES) == broken
    assert result.passed == (not broken)
