"""Property tests of the parts that have no reference SQL, against brute-force versions."""

import csv
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.operators.aggregate import latest_by_key
from blotter.operators.kmeans import kmeans_fit, seed_centers
from blotter.sources.crime_lines import parse_crime_lines
from blotter.sources.tables import CRIME_COLUMNS

field_text = st.text(alphabet=st.sampled_from(list('ab ,"1/:') + ["\t"]), max_size=6)


@st.composite
def extract_lines(draw):
    # Made-up extract lines: quoted and bare fields, doubled quotes, commas, blanks and truncation.
    fields = []
    for _ in range(draw(st.integers(0, 24))):
        value = draw(field_text)
        if draw(st.booleans()) or any(c in value for c in ',"'):
            value = '"' + value.replace('"', '""') + '"'
        fields.append(value)
    line = ",".join(fields)
    if draw(st.integers(0, 9)) == 0:
        line = line[: draw(st.integers(0, len(line)))]
    return line


def brute_force(line):
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False), [])
    if fields and fields[0] == "ID":
        return "header", None, None
    if line.strip() == "":
        return "rejected", "empty", None
    if len(fields) < 21:
        return "rejected", "short", None
    if fields[0] == "":
        return "rejected", "no_id", None
    return "good", None, tuple(f if f != "" else None for f in fields[:21])


def _well_formed(line):
    """Lines whose quotes open only at field starts and close before a comma or the end.

    Python's csv module and Spark's parser disagree on stray quotes inside
    bare fields; extract files quote whole fields, so only those are compared.
    """
    in_quotes, start = False, True
    i = 0
    while i < len(line):
        c = line[i]
        if in_quotes:
            if c == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    i += 1
                else:
                    in_quotes = False
                    if i + 1 < len(line) and line[i + 1] != ",":
                        return False
        elif c == '"':
            if not start:
                return False
            in_quotes = True
        start = c == "," and not in_quotes
        i += 1
    return not in_quotes


@settings(max_examples=20, deadline=None, derandomize=True)
@given(st.lists(extract_lines().filter(_well_formed), min_size=1, max_size=30))
def test_line_parsing_matches_csv_module(spark, lines):
    rows = [("f", i, line) for i, line in enumerate(lines)]
    parsed = parse_crime_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()
    for row in parsed:
        kind, reason, fields = brute_force(row["line"])
        assert (row["kind"], row["reason"]) == (kind, reason), row["line"]
        if kind == "good":
            assert tuple(row[c] for c in CRIME_COLUMNS) == fields, row["line"]


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 30), min_size=3, max_size=3), min_size=1, max_size=25))
def test_kmeans_matches_numpy(spark, points):
    vectors = spark.createDataFrame([(f"p{i}", [float(x) for x in p]) for i, p in enumerate(points)],
                                    "name string, features array<double>")
    model = kmeans_fit(vectors)
    data = np.array(points, dtype=float)
    centers = np.array(seed_centers(5, 3))
    rounds = 0
    for rounds in range(1, 51):
        labels = ((data[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        moved = centers.copy()
        for c in range(5):
            if (labels == c).any():
                moved[c] = data[labels == c].sum(axis=0) / (labels == c).sum()
        shift = max(math.dist(a, b) for a, b in zip(centers, moved))
        centers = moved
        if shift <= 0.001:
            break
    assert model.rounds == rounds
    assert np.allclose(np.array(model.centers), centers, atol=1e-9)


@settings(max_examples=20, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))), min_size=1, max_size=40))
def test_latest_by_key_matches_brute_force(spark, rows):
    # Made-up revisions: key, an order value that may be null, and a value that may be null.
    df = spark.createDataFrame([(k, o, v, i) for i, (k, o, v) in enumerate(rows)],
                               "k int, o int, v string, i int").repartition(3)
    got = {r["k"]: (r["o"], r["v"]) for r in latest_by_key(df, ["k"], ["o", "v"], ["o", "v"]).collect()}
    expected = {}
    for k, o, v in rows:
        rank = ((o is not None, o if o is not None else 0), (v is not None, v or ""))
        if k not in expected or rank > expected[k][0]:
            expected[k] = (rank, (o, v))
    assert got == {k: value for k, (_, value) in expected.items()}
