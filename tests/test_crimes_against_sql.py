"""Every incident analysis against its reference SQL, run by DuckDB over the same tables."""

import pytest

from blotter.plans import crimes as C
from blotter.plans import enrich, quality, summary
from blotter.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_over

CASES = [
    (C.crimes_by_year, C.CRIMES_BY_YEAR_SQL),
    (C.arrests_by_year, C.ARRESTS_BY_YEAR_SQL),
    (C.crimes_by_community, C.CRIMES_BY_COMMUNITY_SQL),
    (C.crimes_by_block, C.CRIMES_BY_BLOCK_SQL),
    (C.top_blocks, C.TOP_BLOCKS_SQL),
    (C.lowest_blocks, C.LOWEST_BLOCKS_SQL),
    (C.crimes_by_location, C.CRIMES_BY_LOCATION_SQL),
    (C.most_dangerous_locations, C.MOST_DANGEROUS_LOCATIONS_SQL),
    (C.safest_locations, C.SAFEST_LOCATIONS_SQL),
    (C.top_theft_locations, C.TOP_THEFT_LOCATIONS_SQL),
    (C.arrests_by_type, C.ARRESTS_BY_TYPE_SQL),
    (C.top_arrest_types, C.TOP_ARREST_TYPES_SQL),
    (C.crimes_by_type_description, C.CRIMES_BY_TYPE_DESCRIPTION_SQL),
    (C.crimes_by_type_location, C.CRIMES_BY_TYPE_LOCATION_SQL),
    (C.types_in_year, C.TYPES_IN_YEAR_SQL),
    (C.top_types_in_year, C.TOP_TYPES_IN_YEAR_SQL),
    (C.violent_crimes_by_community, C.VIOLENT_CRIMES_BY_COMMUNITY_SQL),
    (C.block_by_year, C.BLOCK_BY_YEAR_SQL),
    (C.crimes_by_year_arrest, C.CRIMES_BY_YEAR_ARREST_SQL),
    (C.top_communities, C.TOP_COMMUNITIES_SQL),
    (C.blocks_in_community, C.BLOCKS_IN_COMMUNITY_SQL),
    (C.arrest_rate_by_year, C.ARREST_RATE_BY_YEAR_SQL),
    (C.arrest_rate_by_type, C.ARREST_RATE_BY_TYPE_SQL),
    (C.arrest_rate_by_community, C.ARREST_RATE_BY_COMMUNITY_SQL),
    (C.domestic_share_by_type, C.DOMESTIC_SHARE_BY_TYPE_SQL),
    (C.crimes_by_month_year, C.CRIMES_BY_MONTH_YEAR_SQL),
    (C.crimes_by_month, C.CRIMES_BY_MONTH_SQL),
    (C.monthly_type_trend, C.MONTHLY_TYPE_TREND_SQL),
    (C.type_by_month_in_year, C.TYPE_BY_MONTH_IN_YEAR_SQL),
    (C.block_by_month, C.BLOCK_BY_MONTH_SQL),
    (C.crimes_by_hour, C.CRIMES_BY_HOUR_SQL),
    (C.type_by_hour, C.TYPE_BY_HOUR_SQL),
    (C.crimes_by_weekday, C.CRIMES_BY_WEEKDAY_SQL),
    (C.crimes_by_weekday_year, C.CRIMES_BY_WEEKDAY_YEAR_SQL),
    (C.weekday_hour_matrix, C.WEEKDAY_HOUR_MATRIX_SQL),
    (C.processing_days_by_case, C.PROCESSING_DAYS_BY_CASE_SQL),
    (C.avg_processing_days_by_type, C.AVG_PROCESSING_DAYS_BY_TYPE_SQL),
    (C.processing_days_by_year_type, C.PROCESSING_DAYS_BY_YEAR_TYPE_SQL),
    (C.top_blocks_per_year, C.TOP_BLOCKS_PER_YEAR_SQL),
    (quality.crime_quality_by_year, quality.CRIME_QUALITY_BY_YEAR_SQL),
    (enrich.enrich_crime_dates, enrich.ENRICH_CRIME_DATES_SQL),
    (summary.incident_counts_by_dimension, summary.INCIDENT_COUNTS_BY_DIMENSION_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, fn, sql, which):
    from tests.conftest import data_root
    tables = f"{data_root()}/{which}"
    crimes = read_table(spark, tables, "crimes")
    assert_same_rows(fn(crimes), duck_over(tables), sql)


def test_sql_functions_match_sql(spark, sf01):
    crimes = read_table(spark, sf01, "crimes")
    assert_same_rows(enrich.crime_sql_functions(spark, crimes), duck_over(sf01), enrich.CRIME_SQL_FUNCTIONS_SQL)


def test_laws(spark, sf01):
    crimes = read_table(spark, sf01, "crimes")
    total = crimes.count()
    assert sum(r["n"] for r in C.crimes_by_year(crimes).collect()) == total
    assert sum(r["n"] for r in C.crimes_by_community(crimes).collect()) == total
    by_year = {r["year"]: r["n"] for r in C.crimes_by_year(crimes).collect()}
    arrests = {r["year"]: r["n"] for r in C.arrests_by_year(crimes).collect()}
    pairs = C.crimes_by_year_arrest(crimes).collect()
    summed = {}
    for r in pairs:
        summed[r["year"]] = summed.get(r["year"], 0) + r["n"]
    assert summed == by_year
    assert {r["year"]: r["n"] for r in pairs if r["arrest"] == "TRUE"} == arrests
    weekday = {r["weekday"]: r["n"] for r in C.crimes_by_weekday(crimes).collect()}
    folded = {}
    for r in C.crimes_by_weekday_year(crimes).collect():
        folded[r["weekday"]] = folded.get(r["weekday"], 0) + r["n"]
    assert folded == weekday
    months = {r["month"]: r["n"] for r in C.crimes_by_month(crimes).collect()}
    folded = {}
    for r in C.crimes_by_month_year(crimes).collect():
        folded[r["month"]] = folded.get(r["month"], 0) + r["n"]
    assert folded == months


def test_results_do_not_depend_on_partitioning(spark, sf01):
    crimes = read_table(spark, sf01, "crimes")
    a = sorted(C.crimes_by_month_year(crimes).collect())
    b = sorted(C.crimes_by_month_year(crimes.repartition(7, "block")).collect())
    assert a == b


def test_one_scan_summary_agrees_with_single_counts(spark, sf01):
    crimes = read_table(spark, sf01, "crimes")
    rows = summary.incident_counts_by_dimension(crimes).collect()
    blocks = {r["key"]: r["n_with_id"] for r in rows if r["dimension"] == "block"}
    assert blocks == {r["block"]: r["n"] for r in C.crimes_by_block(crimes).collect()}
    locations = {r["key"]: r["n_with_location"] for r in rows if r["dimension"] == "location_desc"}
    assert locations == {r["location_desc"]: r["n"] for r in C.crimes_by_location(crimes).collect()}
    pairs = {(r["key"], r["arrest"]): r["n"] for r in rows if r["dimension"] == "year_arrest"}
    assert pairs == {(r["year"], r["arrest"]): r["n"] for r in C.crimes_by_year_arrest(crimes).collect()}
    plan = summary.incident_counts_by_dimension(crimes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Expand" in plan
