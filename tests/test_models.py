"""Graph and model jobs against brute-force versions and simple baselines."""

import math
import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from matchtally.operators.components import connected_components
from matchtally.operators import strength
from matchtally.sources.tables import read_processed


def user_rows(spark, root):
    return read_processed(spark, root).where(F.col("measure_name") == "user_result").collect()


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(150, 100 + i) for i in range(20)] + [(100, 150)]
    edges = chain + star + [(200, 200), (5, 5), (None, 3), (300, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(20)} | {150: 100, 200: 200}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


@pytest.mark.parametrize("block", [7, 1000])
def test_common_weights_equal_a_plain_regression(spark, monkeypatch, block):
    monkeypatch.setattr(strength, "BLOCK", block)
    draw = random.Random(5)
    rows = []
    for i in range(60):  # made-up matches; "all" is in each, and some have no players
        terms = ["all", *draw.sample("abcdef", 3)]
        rows.append((float(draw.random() < (0.8 if "a" in terms else 0.3)), terms, draw.sample([f"p{k}" for k in range(20)], 4) if i % 9 else None))
    data = spark.createDataFrame(rows, "label double, terms array<string>, players array<string>").coalesce(1)
    found = {r["term"]: r["weight"] for r in strength.common_weights(data, 0.05).collect()}
    tokens = data.select("label", F.concat("terms", F.coalesce("players", F.array().cast("array<string>"))).alias("tokens"))
    counts = CountVectorizer(inputCol="tokens", outputCol="features").fit(tokens)
    plain = LogisticRegression(regParam=0.05, tol=1e-12, maxIter=500).fit(counts.transform(tokens))
    weights = dict(zip(counts.vocabulary, plain.coefficients.toArray()))
    assert set(found) == set("abcdef") | {"all"}
    assert all(abs(w - weights[t]) < 1e-3 for t, w in found.items())


def test_common_weights_of_one_outcome_are_zero(spark):
    data = spark.createDataFrame([(1.0, ["a"], ["p"]), (1.0, ["b"], ["q"]), (None, ["c"], ["q"])], "label double, terms array<string>, players array<string>")
    assert {r["term"]: r["weight"] for r in strength.common_weights(data, 0.05).collect()} == {"a": 0.0, "b": 0.0}
