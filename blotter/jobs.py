"""Runnable jobs: each reads the tables it needs from a tables folder and returns its result.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
publish files take an optional output location; by default they write to a
fresh folder under the session's shared working folder (its checkpoint
folder), so repeated runs never collide.

Run one from the command line::

    python -m blotter crimes_by_year /data/tables --show 20
    python -m blotter types_in_year /data/tables --year 2015
    python -m blotter block_reports /data/tables --out /data/reports/blocks

Tables may be Parquet or delimited text (see ``blotter.sources.inputs``).

Streaming jobs (``blotter.streaming.jobs``) run the same way; ``--list``
prints every job with what it does.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import (approx, arrests, clustering, crimes as C, enrich, forecast, history, ingest, likes, loads,
                           quality, ratings as R, reports, source_files, spatial, summary, surges, weblog)
from blotter.operators.keyed import read_keyed, write_keyed
from blotter.session import new_output_dir
from blotter.sources.inputs import read_table


def _crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crimes")


def _out(spark: SparkSession, name: str, given: str | None) -> str:
    return given or new_output_dir(spark, name)


# -- incident counts and rankings --------------------------------------------

def crimes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per year value; rows with junk dates still count."""
    return C.crimes_by_year(_crimes(spark, tables_dir))


def arrests_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents whose arrest flag is exactly TRUE, per year."""
    return C.arrests_by_year(_crimes(spark, tables_dir))


def crimes_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per community text ('25' and '025' are different communities)."""
    return C.crimes_by_community(_crimes(spark, tables_dir))


def crimes_by_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a non-null id, per block."""
    return C.crimes_by_block(_crimes(spark, tables_dir))


def top_blocks(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 blocks with the most incidents."""
    return C.top_blocks(_crimes(spark, tables_dir), k=k)


def lowest_blocks(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 blocks with the fewest incidents."""
    return C.lowest_blocks(_crimes(spark, tables_dir), k=k)


def crimes_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per kind of location; the null group is present with 0."""
    return C.crimes_by_location(_crimes(spark, tables_dir))


def most_dangerous_locations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 kinds of location with the most incidents."""
    return C.most_dangerous_locations(_crimes(spark, tables_dir), k=k)


def safest_locations(spark: SparkSession, tables_dir: str, k: int = 11) -> DataFrame:
    """The 11 kinds of location with the fewest incidents (the null group, with 0, takes part)."""
    return C.safest_locations(_crimes(spark, tables_dir), k=k)


def top_theft_locations(spark: SparkSession, tables_dir: str,
                        primary_type: str = "THEFT", k: int = 15) -> DataFrame:
    """The 15 kinds of location where thefts happen most."""
    return C.top_theft_locations(_crimes(spark, tables_dir), primary_type=primary_type, k=k)


def arrests_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrests per incident type (the null type group has 0)."""
    return C.arrests_by_type(_crimes(spark, tables_dir))


def top_arrest_types(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The 15 incident types with the most arrests."""
    return C.top_arrest_types(_crimes(spark, tables_dir), k=k)


def crimes_by_type_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per joined 'type_description' text."""
    return C.crimes_by_type_description(_crimes(spark, tables_dir))


def crimes_by_type_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per joined 'type_location' text."""
    return C.crimes_by_type_location(_crimes(spark, tables_dir))


def types_in_year(spark: SparkSession, tables_dir: str, year: str = C.DEFAULT_YEAR) -> DataFrame:
    """Incidents per type within one year (year column, exact text; 2014 unless told)."""
    return C.types_in_year(_crimes(spark, tables_dir), year=year)


def top_types_in_year(spark: SparkSession, tables_dir: str, year: str = C.DEFAULT_YEAR, k: int = 15) -> DataFrame:
    """The 15 most common incident types of one year, 2014 unless told."""
    return C.top_types_in_year(_crimes(spark, tables_dir), year=year, k=k)


def violent_crimes_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arson, homicide and sexual assault incidents per (community, type)."""
    return C.violent_crimes_by_community(_crimes(spark, tables_dir))


def block_by_year(spark: SparkSession, tables_dir: str, block: str = C.DEFAULT_BLOCK) -> DataFrame:
    """Yearly incident counts for one block, '100XX W OHARE ST' unless told."""
    return C.block_by_year(_crimes(spark, tables_dir), block=block)


def arrest_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and arrest share per year."""
    return C.arrest_rate_by_year(_crimes(spark, tables_dir))


def arrest_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and arrest share per incident type."""
    return C.arrest_rate_by_type(_crimes(spark, tables_dir))


def arrest_rate_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, arrests and arrest share per community text."""
    return C.arrest_rate_by_community(_crimes(spark, tables_dir))


def domestic_share_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents, domestic incidents and domestic share per incident type."""
    return C.domestic_share_by_type(_crimes(spark, tables_dir))


def crimes_by_month_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per month name and full year from the incident date text."""
    return C.crimes_by_month_year(_crimes(spark, tables_dir))


def crimes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per month name across years."""
    return C.crimes_by_month(_crimes(spark, tables_dir))


def monthly_type_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per type, full year and month name."""
    return C.monthly_type_trend(_crimes(spark, tables_dir))


def type_by_month_in_year(spark: SparkSession, tables_dir: str,
                          primary_type: str = "CRIMINAL DAMAGE", year: str = C.DEFAULT_YEAR) -> DataFrame:
    """Monthly counts of one incident type in one year."""
    return C.type_by_month_in_year(_crimes(spark, tables_dir), primary_type=primary_type, year=year)


def block_by_month(spark: SparkSession, tables_dir: str, block: str = C.DEFAULT_BLOCK) -> DataFrame:
    """Monthly incident counts for one block, '100XX W OHARE ST' unless told."""
    return C.block_by_month(_crimes(spark, tables_dir), block=block)


def crimes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per hour label of the day ('9-10' and '09-10' stay apart)."""
    return C.crimes_by_hour(_crimes(spark, tables_dir))


def type_by_hour(spark: SparkSession, tables_dir: str, primary_type: str = "MOTOR VEHICLE THEFT") -> DataFrame:
    """Incidents of one type, MOTOR VEHICLE THEFT unless told, per hour label."""
    return C.type_by_hour(_crimes(spark, tables_dir), primary_type=primary_type)


def crimes_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per weekday of the leniently read incident day."""
    return C.crimes_by_weekday(_crimes(spark, tables_dir))


def crimes_by_weekday_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per weekday and year column."""
    return C.crimes_by_weekday_year(_crimes(spark, tables_dir))


def weekday_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per weekday and hour label."""
    return C.weekday_hour_matrix(_crimes(spark, tables_dir))


def processing_days_by_case(spark: SparkSession, tables_dir: str, year: str = C.DEFAULT_YEAR) -> DataFrame:
    """Days from incident to last update, summed per case number, for incidents of one year."""
    return C.processing_days_by_case(_crimes(spark, tables_dir), year=year)


def avg_processing_days_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean processing days per incident type, truncated toward zero."""
    return C.avg_processing_days_by_type(_crimes(spark, tables_dir))


def processing_days_by_year_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows, total and truncated mean processing days per year and type."""
    return C.processing_days_by_year_type(_crimes(spark, tables_dir))


def top_blocks_per_year(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five busiest blocks of each year, ranked 1 to 5."""
    return C.top_blocks_per_year(_crimes(spark, tables_dir), k=k)


def crime_quality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year data-quality counts: unreadable dates, missing times, nulls, odd flags, repeated ids."""
    return quality.crime_quality_by_year(_crimes(spark, tables_dir))


def incident_counts_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every single-key incident count from one scan of the incident table."""
    return summary.incident_counts_by_dimension(_crimes(spark, tables_dir))


# -- jobs that publish files -------------------------------------------------

def refresh_count_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Block, location, community and yearly reports refreshed from one scan of the incident table."""
    return summary.refresh_count_reports(spark, _crimes(spark, tables_dir),
                                         _out(spark, "refresh_count_reports", out_dir))


def crimes_by_year_arrest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Incidents per (year, arrest flag), also written as one file of labelled counts."""
    return reports.year_arrest_file(_crimes(spark, tables_dir), _out(spark, "crimes_by_year_arrest", out_path))


def blocks_in_community(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                        community: float = C.DEFAULT_COMMUNITY) -> DataFrame:
    """All blocks of one community (read as a number; 25 unless told), busiest first, written as one ordered file."""
    return reports.blocks_in_community_report(spark, _crimes(spark, tables_dir),
                                              _out(spark, "blocks_in_community", out_path), community)


def block_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blocks counted once, written as full, top-20 and bottom-20 CSV reports."""
    return reports.block_reports(spark, _crimes(spark, tables_dir), _out(spark, "block_reports", out_dir))


def location_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Locations counted once, written as full, top-10 and bottom-11 tab-separated reports."""
    return reports.location_reports(spark, _crimes(spark, tables_dir), _out(spark, "location_reports", out_dir))


def arrest_type_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arrests per type counted once, written as full and top-15 tab-separated reports."""
    return reports.arrest_type_reports(spark, _crimes(spark, tables_dir),
                                       _out(spark, "arrest_type_reports", out_dir))


def year_type_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      year: str = C.DEFAULT_YEAR) -> DataFrame:
    """Types within one year counted once, written as full and top-15 tab-separated reports."""
    return reports.year_type_reports(spark, _crimes(spark, tables_dir), _out(spark, "year_type_reports", out_dir), year)


def enrich_crime_dates(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every incident with its derived date fields, written as a Parquet table."""
    return enrich.write_enriched(spark, _crimes(spark, tables_dir), _out(spark, "enrich_crime_dates", out_path))


def crime_sql_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DateToMonth, TypeDescription and Upper applied to every incident through SQL."""
    return enrich.crime_sql_functions(spark, _crimes(spark, tables_dir))


def requests_by_ip(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Log lines per client address, written tab-separated."""
    log = read_table(spark, tables_dir, "access_log")
    return weblog.write_requests_by_ip(spark, log, _out(spark, "requests_by_ip", out_path))


# -- ratings -----------------------------------------------------------------

def users_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie raters per gender (the null group has 0)."""
    return R.users_by_gender(read_table(spark, tables_dir, "movie_users"))


def movies_with_multiple_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies with more than one rating row, with their row counts."""
    return R.movies_with_multiple_ratings(read_table(spark, tables_dir, "movie_ratings"))


def top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 movie titles with the highest mean rating."""
    return R.top_rated_movies(read_table(spark, tables_dir, "movies", with_order=True),
                              read_table(spark, tables_dir, "movie_ratings"))


def top_rated_movies_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 highest-rated titles when the catalog is read through a colon-free field pattern."""
    return R.top_rated_movies_regex(read_table(spark, tables_dir, "movies", with_order=True),
                                    read_table(spark, tables_dir, "movie_ratings"))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog movie with its number of ratings and mean rating."""
    return R.movie_rating_stats(read_table(spark, tables_dir, "movies", with_order=True),
                                read_table(spark, tables_dir, "movie_ratings"))


def rating_counts_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and mean rating per rater gender."""
    return R.rating_counts_by_gender(read_table(spark, tables_dir, "movie_users"),
                                     read_table(spark, tables_dir, "movie_ratings"))


def book_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog book with its rating counts and mean explicit rating."""
    return R.book_rating_stats(read_table(spark, tables_dir, "books"),
                               read_table(spark, tables_dir, "book_ratings"))


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each movie, the ten most liked by the same users."""
    return likes.similar_movies(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "movie_ratings"))


def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = likes.RECOMMENDED) -> DataFrame:
    """Ten movies for each user that they haven't rated, by the movies they like."""
    return likes.movie_recommendations(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "movie_ratings"), k)


# -- keyed loads -------------------------------------------------------------

def _load(spark, name, keyed: DataFrame, table: str | None) -> DataFrame:
    path = _out(spark, name, table)
    write_keyed(spark, keyed, path)
    return read_keyed(spark, path)


def load_crimes_keyed(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Keyed incident table: the latest revision of each id, keeping type and year."""
    return _load(spark, "load_crimes_keyed", loads.keyed_crimes(_crimes(spark, tables_dir)), table)


def load_movies(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Keyed movie catalog: the last row of each movie id in table order."""
    return _load(spark, "load_movies",
                 loads.keyed_movies(read_table(spark, tables_dir, "movies", with_order=True)), table)


def load_movie_users(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Keyed movie raters: the last row of each user id in table order."""
    return _load(spark, "load_movie_users",
                 loads.keyed_movie_users(read_table(spark, tables_dir, "movie_users", with_order=True)), table)


def load_movie_ratings(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Keyed movie ratings: the latest rating of each (user, movie)."""
    return _load(spark, "load_movie_ratings",
                 loads.keyed_movie_ratings(read_table(spark, tables_dir, "movie_ratings")), table)


def load_books(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Keyed book catalog: the last row of each book id in table order."""
    return _load(spark, "load_books", loads.keyed_books(read_table(spark, tables_dir, "books", with_order=True)),
                 table)


def load_book_users(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Keyed book readers: the last row of each user id in table order."""
    return _load(spark, "load_book_users",
                 loads.keyed_book_users(read_table(spark, tables_dir, "book_users", with_order=True)), table)


def load_book_ratings(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Keyed book ratings: the greatest rating of each (user, book id as written)."""
    return _load(spark, "load_book_ratings",
                 loads.keyed_book_ratings(read_table(spark, tables_dir, "book_ratings")), table)


# -- extracts, upserts and summaries -----------------------------------------

def ingest_crime_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract lines parsed into incident rows; quarantine and line counts are written beside them."""
    outputs = ingest.ingest_crime_lines(spark, read_table(spark, tables_dir, "crime_lines"),
                                        _out(spark, "ingest_crime_lines", out_dir))
    return outputs["incidents"]


def quarantine_crime_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Extract lines that cannot become incident rows, with the reason for each."""
    return ingest.quarantine_crime_lines(spark, read_table(spark, tables_dir, "crime_lines"),
                                         _out(spark, "quarantine_crime_lines", out_path))


def upsert_crime_updates(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Extract lines applied to the keyed incident table, written as its next version."""
    return ingest.upsert_crime_updates(spark, _crimes(spark, tables_dir),
                                       read_table(spark, tables_dir, "crime_lines"),
                                       _out(spark, "upsert_crime_updates", table))


def year_summary(spark: SparkSession, tables_dir: str,
                 keyed_table: str | None = None, summary_table: str | None = None) -> DataFrame:
    """Incidents per year over the keyed incident table, upserted into a yearly summary table."""
    keyed_path = _out(spark, "year_summary_keyed", keyed_table)
    ingest.ensure_keyed_crimes(spark, _crimes(spark, tables_dir), keyed_path)
    return ingest.year_summary(spark, keyed_path, _out(spark, "year_summary", summary_table))


def incident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of an incident's type and arrest flag, from the export through the later extracts."""
    return history.incident_history(_crimes(spark, tables_dir), read_table(spark, tables_dir, "crime_lines"))


def load_source_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incident, movie and book files loaded into lasting SQL tables, with what each holds."""
    return source_files.load_source_files(spark, tables_dir, _out(spark, "load_source_files", out_dir))


# -- places ------------------------------------------------------------------

def near_repeat_burglaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every burglary, how many followed within four weeks and a quarter of a mile."""
    return spatial.near_repeat_burglaries(_crimes(spark, tables_dir))


def crime_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-mile cells of the map with their incidents and how far these exceed chance."""
    return spatial.crime_hotspots(_crimes(spark, tables_dir))


# -- clustering --------------------------------------------------------------

def named_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector of violent-type counts per community."""
    return clustering.named_vectors(_crimes(spark, tables_dir))


def export_feature_matrix(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The wide community-by-violent-type matrix, written as headed CSV."""
    return clustering.export_feature_matrix(spark, _crimes(spark, tables_dir),
                                            _out(spark, "export_feature_matrix", out_path))


def kmeans_fit(spark: SparkSession, tables_dir: str, centers_path: str | None = None, k: int = 5) -> DataFrame:
    """Seeded k-means centres of the community vectors, saved, with the number of rounds."""
    return clustering.kmeans_fit_communities(spark, _crimes(spark, tables_dir),
                                             _out(spark, "kmeans_fit", centers_path), k)


def kmeans_assign(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each community vector assigned to the nearest seed centre."""
    return clustering.kmeans_assign_seeds(_crimes(spark, tables_dir), k)


def cluster_summary(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Size, centre and radius of each final k-means cluster."""
    return clustering.community_cluster_summary(_crimes(spark, tables_dir), k)


def community_clusters(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Each community's final cluster and distance; vectors, centres and assignments are written."""
    return clustering.community_clusters(spark, _crimes(spark, tables_dir),
                                         _out(spark, "community_clusters", out_dir), k)


# -- approximate statistics and forecasts ------------------------------------

def approx_distinct_blocks_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct blocks per community."""
    return approx.approx_distinct_blocks_by_community(_crimes(spark, tables_dir))


def processing_days_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of processing days per type."""
    return approx.processing_days_quantiles_by_type(_crimes(spark, tables_dir))


def approx_distinct_raters_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return approx.approx_distinct_raters_by_movie(read_table(spark, tables_dir, "movie_ratings"))


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct web clients per day."""
    return weblog.approx_distinct_clients(read_table(spark, tables_dir, "access_log"))


def crime_rate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted yearly incident counts per community from a least-squares trend."""
    return forecast.crime_rate_forecast(_crimes(spark, tables_dir))


def arrest_prediction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chance that each incident of 2015 ends in an arrest, learnt from the years before; the model is saved."""
    return arrests.arrest_prediction(spark, _crimes(spark, tables_dir), _out(spark, "arrest_prediction", out_dir))


def crime_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly incidents per community beside its past year's mean, with the weeks far above it flagged."""
    return surges.crime_surges(_crimes(spark, tables_dir))


def active_clients(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Estimated distinct web clients within a day, a week and a month, from stored daily summaries."""
    return weblog.active_clients(spark, read_table(spark, tables_dir, "access_log"), _out(spark, "active_clients", out_path))


def web_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web client's requests grouped into visits, split at pauses of more than half an hour."""
    return weblog.web_visits(read_table(spark, tables_dir, "access_log"))


def available_jobs() -> dict:
    """Every runnable job by name, batch and streaming."""
    from blotter.streaming import jobs as streams

    found = {}
    for module in (sys.modules[__name__], streams):
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__
                    and name not in ("main", "available_jobs")):
                found[name] = fn
    return found


#: Parameters by which a job takes the place of its outputs.
OUTPUTS = ("out_dir", "out_path", "table", "centers_path", "summary_table", "base")


def main(argv: list[str] | None = None) -> int:
    from blotter.session import build_session

    parser = argparse.ArgumentParser(description="Run one blotter job over a tables folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and what each does")
    parser.add_argument("--out", help="where to write; a new folder under the working folder unless given")
    parser.add_argument("--year")
    parser.add_argument("--block")
    parser.add_argument("--type", dest="primary_type")
    parser.add_argument("--community", type=float)
    parser.add_argument("-k", type=int, help="length of a ranking, or number of clusters")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name in sorted(known):
            print(f"{name:40s} {(known[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("give a job and a tables folder, or --list")
    job = known.get(args.job)
    if job is None:
        parser.error(f"unknown job {args.job}")
    takes = inspect.signature(job).parameters
    options = {name: value for name in ("year", "block", "primary_type", "community", "k")
               if (value := getattr(args, name)) is not None}
    output = next((name for name in OUTPUTS if name in takes), None)
    unknown = [name for name in options if name not in takes] + (["out"] if args.out and not output else [])
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    spark = build_session(master=args.master)
    if output:
        options[output] = _out(spark, args.job, args.out)
    job(spark, args.tables_dir, **options).show(args.show, truncate=False)
    if output:
        print(f"written to {options[output]}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
