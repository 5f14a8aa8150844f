from __future__ import annotations

import os

import numpy as np
import pytest

from fitserve.operators import labels, network, nettrain
from fitserve.operators.factors import FactorModel, fold_in_users
from fitserve.operators.network import Network
from fitserve.plans import specimens as specimen_jobs
from fitserve.plans.store import ModelStore
from fitserve.sources.tables import read_table

from .conftest import duck_for
from .helpers import assert_same

SPEC_SCHEMA = "specimen_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double, species string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (specimen_jobs.split_train_test, labels.SPLIT_TRAIN_TEST_SQL),
        (specimen_jobs.assemble_features, labels.ASSEMBLE_FEATURES_SQL),
        (specimen_jobs.index_labels, labels.INDEX_LABELS_SQL),
        (specimen_jobs.class_feature_summary, labels.CLASS_FEATURE_SUMMARY_SQL),
    ],
    ids=["split", "assemble", "index", "summary"],
)
def test_specimen_jobs_match_sql(spark, scale, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duck_for(folder), sql)


def test_split_ignores_partitioning(spark, sf001):
    sp = read_table(spark, sf001, "specimens")
    a = {r.specimen_id: r.split for r in labels.split_train_test(sp).collect()}
    b = {r.specimen_id: r.split for r in labels.split_train_test(sp.repartition(7)).collect()}
    assert a == b and set(a.values()) == {"train", "test"}


def test_label_dictionary_example(spark):
    rows = [(i, 1.0, 1.0, 1.0, 1.0, s) for i, s in enumerate([" B", "a", "C ", "A"])]
    df = spark.createDataFrame(rows, SPEC_SCHEMA)
    classes = ["a", "b", "c"]
    hot = {r.specimen_id: (r.class_index, r.target) for r in labels.one_hot_labels(df, classes).collect()}
    assert hot[0] == (1, [0.0, 1.0, 0.0]) and hot[2] == (2, [0.0, 0.0, 1.0]) and hot[3] == (0, [1.0, 0.0, 0.0])
    none = {r.specimen_id: (r.class_index, r.target) for r in labels.one_hot_labels(df, ["x"]).collect()}
    assert none[0] == (None, [0.0])


def _small_net(classes=("a", "b", "c")):
    rng = np.random.default_rng(0)
    layers = [
        (rng.normal(size=(4, 5)), rng.normal(size=5), "relu"),
        (rng.normal(size=(5, 5)), rng.normal(size=5), "relu"),
        (rng.normal(size=(5, len(classes))), rng.normal(size=len(classes)), "softmax"),
    ]
    return Network(layers, list(classes))


def test_forward_pass_matches_numpy(spark):
    net = _small_net()
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 4))
    rows = [(i, *map(float, x[i]), "a") for i in range(len(x))]
    df = spark.createDataFrame(rows, SPEC_SCHEMA)
    probs = {r.specimen_id: r.probs for r in network.predict_probs(net, df).collect()}
    want = net.forward_numpy(x)
    for i in range(len(x)):
        got = [probs[i][c] for c in net.classes]
        assert np.allclose(got, want[i], rtol=1e-12, atol=1e-15)
        assert sum(got) == pytest.approx(1.0)
    labels_ = {r.specimen_id: r.label for r in network.predict_class(net, df).collect()}
    assert all(labels_[i] == net.classes[int(np.argmax(want[i]))] for i in range(len(x)))


def test_argmax_tie_takes_lowest_index(spark):
    # All-zero weights give equal probabilities for every class.
    net = Network([(np.zeros((4, 2)), np.zeros(2), "relu"), (np.zeros((2, 3)), np.zeros(3), "softmax")], ["x", "y", "z"])
    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0, 4.0, "q")], SPEC_SCHEMA)
    assert network.predict_class(net, df).first().label == "x"


def test_unseen_label_counts_wrong_with_floor_loss(spark):
    net = Network([(np.zeros((4, 2)), np.zeros(2), "relu"), (np.zeros((2, 2)), np.zeros(2), "softmax")], ["a", "b"])
    ids = list(range(400))
    df = spark.createDataFrame([(i, 1.0, 1.0, 1.0, 1.0, "zzz") for i in ids], SPEC_SCHEMA)
    r = network.evaluate_classifier(net, df).first()
    assert r.accuracy == 0.0 and r.loss == pytest.approx(-np.log(1e-7))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    params = nettrain.glorot_init(nettrain._shapes(4, (6, 5), 3), 7)
    x = rng.normal(size=(10, 4))
    y = np.eye(3)[rng.integers(0, 3, 10)]
    _, grads = nettrain._loss_and_grads(params, x, y, 0.0, rng)
    eps = 1e-6
    for j in range(len(params)):
        flat = params[j].ravel()
        for idx in range(0, flat.size, max(1, flat.size // 5)):
            old = flat[idx]
            flat[idx] = old + eps
            up, _ = nettrain._loss_and_grads(params, x, y, 0.0, rng)
            flat[idx] = old - eps
            down, _ = nettrain._loss_and_grads(params, x, y, 0.0, rng)
            flat[idx] = old
            assert (up - down) / (2 * eps) == pytest.approx(grads[j].ravel()[idx], rel=1e-4, abs=1e-7)


def test_factor_round_trip_and_versions(spark, tmp_path):
    users = spark.createDataFrame([(1, [0.5, 1.0]), (2 ** 40, [0.25, -1.0])], "id bigint, features array<double>")
    items = spark.createDataFrame([(3, [1.0, 2.0])], "id bigint, features array<double>")
    store = ModelStore(spark, str(tmp_path / "store"))
    assert store.save_factors("m", FactorModel(users, items)) == 0
    assert store.save_factors("m", FactorModel(items, users)) == 1
    loaded = store.load_factors("m", 0)
    assert sorted((r.id, r.features) for r in loaded.users.collect()) == sorted((r.id, r.features) for r in users.collect())
    assert store.load_factors("m").version == 1


def test_fold_in_deals_ratings_out_by_user_before_summing(spark):
    ratings = spark.createDataFrame([(u, m, 4.0) for u in range(20) for m in range(5)], "user_id bigint, movie_id bigint, rating double")
    items = spark.createDataFrame([(m, [1.0, float(m)]) for m in range(5)], "id bigint, features array<double>")
    folded = fold_in_users(ratings, items)
    plan = folded._jdf.queryExecution().executedPlan().toString()
    # Steps are printed from last to first, so what follows the summing runs before it.
    assert "Exchange hashpartitioning(user_id" in plan[plan.rindex("partial_sum") :]
    assert folded.where("n = 5").count() == 20


def test_exact_split_sizes(spark, sf001):
    sp = read_table(spark, sf001, "specimens")
    n = sp.count()
    for size in (0.5, 0.3):
        got = {r.split: r["count"] for r in labels.split_train_test(sp, train_size=size, exact=True).groupBy("split").count().collect()}
        assert got["train"] == int(n * size) and got["train"] + got["test"] == n
    rough = labels.split_train_test(sp)
    exact = labels.split_train_test(sp, exact=True)
    # Both rank by the same hash, so they disagree only near the cut.
    diff = rough.join(exact.withColumnRenamed("split", "e"), "specimen_id").where("split <> e").count()
    assert diff <= abs(rough.where("split = 'train'").count() - int(n * 0.5))
