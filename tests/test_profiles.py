"""Test that approximate profiles stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from skyledger.operators.profiles import QUANTILES
from skyledger.plans import climate
from tests.comparison import run_partial_sql


def get_exact_results(query_name: str, data_dir: str) -> dict[tuple, tuple]:
    table = run_partial_sql(query_name, data_dir)
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def test_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    exact_by_group = get_exact_results("sorted_element_values", medium_dir)
    for row in climate.approx_value_quantiles(spark, medium_dir).collect():
        (values,) = exact_by_group.pop(row[:2])
        assert row.reading_count == len(values)
        tolerance = 0.002 * len(values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not exact_by_group


def test_coverage_is_within_five_percent(spark, medium_dir):
    exact_by_group = get_exact_results("exact_network_coverage", medium_dir)
    for row in climate.approx_network_coverage(spark, medium_dir).collect():
        reading_count, *exact_counts = exact_by_group.pop(row[:2])
        assert row.reading_count == reading_count
        for estimate, exact_count in zip(row[3:], exact_counts, strict=True):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert not exact_by_group
