"""Each query whose result SQL can state matches its DuckDB reference on the sample tables."""

import pytest

from braise.plans import fires, vegetation, weather
from tests.compare import assert_same_rows, duckdb_rows

QUERIES = {
    "weather_period_extract": weather.weather_period_extract,
    "weather_rows_per_year": weather.weather_rows_per_year,
    "weather_duplicate_audit": weather.weather_duplicate_audit,
    "weather_gap_report": weather.weather_gap_report,
    "weather_feature_panel": weather.weather_feature_panel,
    "tree_status_counts": vegetation.tree_status_counts,
    "tree_measure_parse_audit": vegetation.tree_measure_parse_audit,
    "species_tree_counts": vegetation.species_tree_counts,
    "plot_tree_statistics": vegetation.plot_tree_statistics,
    "fire_geocode": fires.fire_geocode,
    "fire_location_missing": fires.fire_location_missing,
    "fire_filter_audit": fires.fire_filter_audit,
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    root = f"{data_dir}/{sample}"
    df = QUERIES[name](spark, root)
    cols, rows = duckdb_rows(root, name)
    assert_same_rows(df.collect(), df.columns, rows, cols)
