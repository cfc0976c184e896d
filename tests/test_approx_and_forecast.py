"""Approximate statistics within their stated error, and the forecast against numpy.polyfit."""

import numpy as np

from blotter.functions.dates import days_between
from blotter.plans.forecast import crime_rate_forecast
from blotter.sources.tables import read_table


def test_forecast_matches_polyfit(spark):
    # Made-up yearly counts: community 5 has no incident in 2012 (counted as 0); '05' is community 5.
    rows = []
    for year, n5, n7 in [(2010, 10, 3), (2011, 12, 3), (2012, 0, 4), (2013, 16, 6)]:
        date = f"3/5/{year % 100} 10:00"
        rows += [("5" if i % 2 else "05", str(year), date) for i in range(n5)] + [("7", str(year), date)] * n7
    # A community that is no number, and years that the date doesn't confirm.
    rows += [("x", "2011", "3/5/11 10:00"), ("7", "junk", "3/5/11 10:00"), ("7", "9999", "3/5/11 10:00")]
    crimes = spark.createDataFrame(rows, "community string, year string, crime_date string")
    got = {(r["community"], r["year"]): (r["predicted_n"], r["trend"]) for r in crime_rate_forecast(crimes, 2).collect()}
    years = np.array([2010, 2011, 2012, 2013])
    for community, counts in [("5", [10, 12, 0, 16]), ("7", [3, 3, 4, 6])]:
        slope, intercept = np.polyfit(years - 2010, np.array(counts, dtype=float), 1)
        for year in (2014, 2015):
            predicted, trend = got[(community, year)]
            assert abs(trend - slope) < 1e-9
            assert abs(predicted - max(0.0, intercept + slope * (year - 2010))) < 1e-9
    assert set(got) == {(c, y) for c in ("5", "7", "x") for y in (2014, 2015)}
    left_out = {r["community"]: r["left_out"] for r in crime_rate_forecast(crimes, 1).collect()}
    assert left_out == {"5": 0, "7": 2, "x": 0}
    assert crime_rate_forecast(crimes.where("year = 'junk'")).count() == 0
    errors = {r["community"]: r["backtest_error"] for r in crime_rate_forecast(crimes, 1).collect()}
    for community, counts in [("5", [10, 12, 0, 16]), ("7", [3, 3, 4, 6])]:
        slope, intercept = np.polyfit(np.array([0, 1, 2]), np.array(counts[:3], dtype=float), 1)
        assert abs(errors[community] - abs(max(0.0, intercept + slope * 3) - counts[3])) < 1e-9
