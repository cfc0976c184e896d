"""Where incidents cluster: near repeats of burglaries, and hot spots of all incidents.

Both lay a grid over the map, so that an incident only ever meets those of the
neighbouring cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import with_incident_day
from blotter.functions.text import plain_decimal
from blotter.plans import sql_parts as S

#: A near repeat follows within so many days and feet.
REPEAT_DAYS, REPEAT_FEET = 28, 1320
#: Half a mile, in feet.
CELL_FEET = 2640
NEIGHBOURS = [-1, 0, 1]


def located(crimes: DataFrame, *columns: str) -> DataFrame:
    """Incidents with both coordinates, as the numbers ``x`` and ``y`` beside the given columns."""
    placed = crimes.select(*columns, plain_decimal("x_coordinate").alias("x"), plain_decimal("y_coordinate").alias("y"))
    return placed.where("x is not null and y is not null")


def near_repeats(incidents: DataFrame, days: int = REPEAT_DAYS, feet: float = REPEAT_FEET) -> DataFrame:
    """``(id, followers, days_to_next)`` for every id of ``incidents(id, day, x, y)``.

    ``followers`` is how many other ids have a row at most ``days`` days after and
    ``feet`` feet from one of the id's own rows, and ``days_to_next`` the fewest days
    between such rows (null without any).  Rows of one day follow each other.

    Ids with the same days and places count as one group, so a spot with very many
    incidents is compared once for each of its days, not once for each pair.  Groups
    meet in cells as large as the limits: each is sent to the cells that may hold its
    followers.
    """
    places = incidents.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_set(F.struct("day", "x", "y"))).alias("places"))
    groups = places.groupBy("places").agg(F.count(F.lit(1)).alias("n"))
    rows = groups.select("places", "n", F.explode("places").alias("at")).select(
        "places", "n", F.unix_date("at.day").alias("day"), "at.x", "at.y")
    cells = {"cell_x": F.floor(F.col("x") / feet), "cell_y": F.floor(F.col("y") / feet), "cell_day": F.floor(F.col("day") / days)}
    later = rows.withColumns(cells)
    first = rows.select(F.col("places").alias("own"), *[F.col(c).alias(f"{c}_0") for c in ("day", "x", "y")])
    reach = {"cell_x": NEIGHBOURS, "cell_y": NEIGHBOURS, "cell_day": [0, 1]}
    for name, steps in reach.items():
        first = first.withColumn(f"{name}_step", F.explode(F.array(*[F.lit(step) for step in steps])))
    first = first.withColumns({
        "cell_x": F.floor(F.col("x_0") / feet) + F.col("cell_x_step"), "cell_y": F.floor(F.col("y_0") / feet) + F.col("cell_y_step"),
        "cell_day": F.floor(F.col("day_0") / days) + F.col("cell_day_step")}).drop(*[f"{name}_step" for name in reach])
    gap = F.col("day") - F.col("day_0")
    across, along = F.col("x") - F.col("x_0"), F.col("y") - F.col("y_0")
    pairs = first.join(later, list(reach)).where(gap.between(0, days) & (across * across + along * along <= float(feet) ** 2))
    # Two groups of one place each meet once.  Others may meet several times and are told apart, to be counted once.
    several = F.when((F.size("own") > 1) | (F.size("places") > 1), F.col("places"))
    itself = (F.col("own") == F.col("places")) & (F.col("n") == 1)
    met = pairs.groupBy("own", several.alias("other")).agg(
        F.sum("n").alias("all"), F.max("n").alias("once"), F.min(F.when(~itself, gap)).alias("gap"))
    counted = met.groupBy("own").agg((F.sum(F.when(F.col("other").isNull(), F.col("all")).otherwise(F.col("once"))) - 1).alias("followers"),
                                     F.min("gap").cast("int").alias("days_to_next"))
    return places.join(counted, F.col("places") == F.col("own")).select("id", "followers", "days_to_next")


def near_repeat_burglaries(crimes: DataFrame) -> DataFrame:
    """For every burglary, the burglaries that followed close by within four weeks."""
    burglaries = located(crimes.where("primary_type = 'BURGLARY'"), "id", "crime_date")
    # The days are told apart before rows without one go, which keeps the date rule in one place.
    dated = with_incident_day(burglaries, "crime_date", "day").groupBy("id", "day", "x", "y").agg(F.count("day").alias("dated"))
    return near_repeats(dated.where("dated > 0").drop("dated"))


_PLAIN = r"regexp_full_match({}, '-?[0-9]+(\.[0-9]+)?')"
_LOCATED = f"{_PLAIN.format('x_coordinate')} AND {_PLAIN.format('y_coordinate')}"

NEAR_REPEAT_BURGLARIES_SQL = f"""
WITH burglaries AS (
  SELECT DISTINCT id, {S.incident_day('crime_date')} AS day, x_coordinate::DOUBLE AS x, y_coordinate::DOUBLE AS y
  FROM crimes WHERE primary_type = 'BURGLARY' AND {_LOCATED})
SELECT a.id, count(DISTINCT b.id) AS followers, min(date_diff('day', a.day, b.day))::INT AS days_to_next
FROM burglaries a LEFT JOIN burglaries b
  ON a.id <> b.id AND date_diff('day', a.day, b.day) BETWEEN 0 AND 28 AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1320 ** 2
WHERE a.day IS NOT NULL GROUP BY a.id
"""


def crime_hotspots(crimes: DataFrame, cell: float = CELL_FEET) -> DataFrame:
    """``(cell_x, cell_y, n, z)``: incidents per cell of the map, and how far its surroundings exceed chance.

    ``z`` is the Getis-Ord Gi* statistic of a cell and its up to eight neighbours, over
    the cells that hold an incident, to four decimals: above 2 or so, a hot spot.  It is
    null where all cells are alike or every cell is a neighbour.

    Each cell sends its count to the cells around it, so no table is joined with itself.
    """
    placed = located(crimes).select(F.floor(F.col("x") / cell).alias("cell_x"), F.floor(F.col("y") / cell).alias("cell_y"))
    cells = placed.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in NEIGHBOURS for y in NEIGHBOURS])
    sent = cells.withColumn("step", F.explode(steps))
    around = sent.groupBy((F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y")).agg(
        F.max(F.when((F.col("step.x") == 0) & (F.col("step.y") == 0), F.col("n"))).alias("n"),
        F.sum("n").alias("near"), F.count(F.lit(1)).alias("w")).where("n is not null")
    n = F.col("n").cast("decimal(38,0)")
    cell_count, total, squares = cells.agg(F.count(F.lit(1)), F.sum("n"), F.sum(n * n)).first()
    total, squares = int(total or 0), int(squares or 0)
    # The formula times the number of cells: whole numbers up to the square roots.
    spread = F.sqrt(F.lit(float(cell_count * squares - total * total))) * F.sqrt(
        (cell_count * F.col("w") - F.col("w") * F.col("w")) / F.lit(float(max(cell_count - 1, 1))))
    excess = F.col("near") * float(cell_count) - F.col("w") * float(total)
    return around.select("cell_x", "cell_y", "n", F.when(spread > 0, F.round(excess / F.nullif(spread, F.lit(0.0)), 4)).alias("z"))


CRIME_HOTSPOTS_SQL = f"""
WITH cells AS (
  SELECT floor(x_coordinate::DOUBLE / 2640)::BIGINT AS cell_x, floor(y_coordinate::DOUBLE / 2640)::BIGINT AS cell_y, count(*) AS n
  FROM crimes WHERE {_LOCATED} GROUP BY ALL),
totals AS (SELECT count(*)::DOUBLE AS cells, avg(n) AS mean, stddev_pop(n) AS deviation FROM cells),
around AS (
  SELECT a.cell_x, a.cell_y, a.n, sum(b.n)::DOUBLE AS near, count(*)::DOUBLE AS w
  FROM cells a JOIN cells b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 GROUP BY ALL)
SELECT cell_x, cell_y, n, CASE WHEN deviation > 0 AND cells > w
  THEN round((near - mean * w) / (deviation * sqrt((cells * w - w * w) / (cells - 1))), 4) END AS z
FROM around, totals
"""
