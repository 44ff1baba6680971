import numpy as np

from samplestream.operators import forest, trees
from samplestream.plans import models


def _error(y, weight):
    return (weight * (y - np.average(y, weights=weight)) ** 2).sum()


def _plain_tree(x, y, weight, row):
    """Prediction for one row, by trying every cut at every node on the way down."""
    while y.min() < y.max():
        cuts = [(_error(y[low], weight[low]) + _error(y[~low], weight[~low]), f, c)
                for f in range(x.shape[1]) for c in np.unique(x[:, f])[:-1] for low in [x[:, f] <= c]]
        if not cuts:
            break
        _, f, c = min(cuts)
        side = (x[:, f] <= c) == (row[f] <= c)
        x, y, weight = x[side], y[side], weight[side]
    return np.average(y, weights=weight)


def test_grown_tree_takes_the_best_cut_at_every_node():
    for seed in range(5):
        made = np.random.default_rng(seed)
        x, y, weight = made.integers(0, 6, (40, 3)).astype("float32"), made.normal(size=40), made.integers(1, 4, 40)
        found = trees.average([trees.grown(x, y, weight, 50)], x)
        assert np.allclose(found, [_plain_tree(x, y, weight, row) for row in x], atol=1e-5)


def test_forest_tells_close_readings_apart(spark):
    """Readings that alternate over hundreds of times; a forest of coarse time steps would predict their mean."""
    rows = spark.range(400).selectExpr("CAST(id AS double) AS unix_time", "0.0D AS prev_value", "0 AS hour", "0 AS day_of_week",
                                       "1 AS month", "CAST(id % 2 AS double) AS value")
    fitted = forest.score(forest.fit_forest(rows, num_trees=40), rows, ["value"], "fitted").collect()
    assert sum((r.fitted - r.value) ** 2 for r in fitted) / 400 < 0.2  # the mean alone gives 0.25
    assert all(0 <= r.fitted <= 1 for r in fitted)


def test_forest_scores_export_lines_that_are_parsed_once(spark, data_root):
    scored = models.score_forest(spark, f"{data_root}/sf0.001", num_trees=2)
    assert scored.count() and not any("sample_rows" in file for file in scored.inputFiles())


def test_cuts_between_few_and_many_values_are_both_the_best():
    made = np.random.default_rng(1)
    x = np.column_stack([made.permutation(60), made.integers(0, 4, 60), made.normal(size=60).round(1)]).astype("float32")
    y, weight = made.normal(size=60), made.integers(1, 4, 60)
    found = trees.average([trees.grown(x, y, weight, 50)], x)
    assert np.allclose(found, [_plain_tree(x, y, weight, row) for row in x], atol=1e-5)
    _, left, feature, cut = trees.grown(x[:, 1:2] * 3, x[:, 1].astype("float64"), weight, 1)
    assert len(left) == 3 and feature[0] == 0 and cut[0] in (1.5, 4.5, 7.5)


def test_first_feature_wins_between_equal_cuts():
    """Both features tell the same rows apart; one has few values and the other many, so their sums are formed differently."""
    made = np.random.default_rng(2)
    for _ in range(20):
        few, y, weight = made.integers(0, 2, 200), made.normal(size=200), made.integers(1, 4, 200)
        many = few * 1000 + np.where(few, 0, made.permutation(200))
        x = np.column_stack([few, many]).astype("float32")
        y += 100 * few
        assert trees.grown(x, y, weight, 1)[2][0] == 0 and trees.grown(x[:, ::-1], y, weight, 1)[2][0] == 0


def test_scoring_uses_all_cores_however_small_the_table(spark):
    rows = spark.range(0, 40, 1, 1).selectExpr("CAST(id AS double) AS unix_time", "0.0D AS prev_value", "0 AS hour", "0 AS day_of_week",
                                               "1 AS month", "CAST(id AS double) AS value")
    scored = forest.score(forest.fit_forest(rows, num_trees=2), rows, ["value"])
    assert scored.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.value for r in scored.collect()) == list(range(40))
