"""Tests for migration reports and reruns. Migrated data is compared against SQL in other tests."""

import json

from tests.compare import assert_same_rows, collect_rows
from wattledger.plans.migration import legacy


def test_constraint_violations_are_reported_and_rerun_recreates_table(
    awkward, warehouse
):
    table = warehouse.table(legacy.COMMODITIES.target)
    table.write(awkward.commodities())

    report = legacy.migrate_table(awkward, warehouse, legacy.COMMODITIES)
    migrated_rows = collect_rows(table.read())
    assert report == legacy.MigrationReport(
        "dim_commodity_prices", rows=1, offending_rows=5
    )
    assert [row[2:] for row in migrated_rows] == [(90.5, 70.0, 0.86)]

    violations_df = warehouse.table(legacy.COMMODITIES.violations).read()
    assert_same_rows(
        violations_df.drop("legacy_row"),
        [
            (2, "repeated_key"),
            (2, "invalid_carbon_eur_per_tco2"),
            (3, "invalid_date"),
            (3, "invalid_date"),
            (4, "invalid_gas_p_per_therm"),
        ],
    )
    legacy_row = json.loads(violations_df.filter("market_id = 4").first().legacy_row)
    assert legacy_row == {
        "price_date": "2025-01-01",
        "gas_p_therm": None,
        "carbon_eur_mwh": "70",
    }

    assert legacy.migrate_table(awkward, warehouse, legacy.COMMODITIES) == report
    assert_same_rows(table.read(), migrated_rows)
