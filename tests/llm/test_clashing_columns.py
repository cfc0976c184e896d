"""Operators that return their input's columns keep these, whatever their names."""

import random

import pytest

from blotter.llm.jaccard_join import one_of_each
from blotter.llm.personal_data import fit_field, mask
from blotter.llm.repeated_strings import cut_repeated
from blotter.llm.resampling import fit_sampler

NAMES = ["copy", "_id", "id", "key", "_key", "Size", "_size", "spans", "_spans", "n", "row", "rep", "component_id"]


def keep_quality(docs):
    labels = docs.sparkSession.createDataFrame([(i, 1, 0) for i in range(8)], "doc_id long, quality int, toxic int")
    return fit_sampler(docs, labels).sample(docs)


@pytest.mark.parametrize("operator", [one_of_each, cut_repeated, keep_quality, lambda docs: mask(docs, fit_field(docs))])
def test_values_of_clashing_columns_come_back(spark, operator):
    """Made-up texts, some of them copies or with a common passage."""
    rng = random.Random(1)
    passage = " ".join(str(rng.random()) for _ in range(30))
    texts = [" ".join(str(rng.random()) for _ in range(20)) + passage * (i % 3 == 0) for i in range(10)]
    rows = [(i, text, *[f"{name} {i}" for name in NAMES]) for i, text in enumerate([*texts, texts[0], texts[1], None, ""])]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"`{name}` string" for name in NAMES]]))
    found = operator(docs)
    assert found.columns[:len(docs.columns)] == docs.columns
    back = found.collect()
    assert len(back) > 5 and all(r[name] == f"{name} {r.doc_id}" for r in back for name in NAMES)
