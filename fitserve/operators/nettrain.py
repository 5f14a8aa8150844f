"""Training the dense classifier across a cluster by parameter averaging.

Each round, the current parameters and Adam moments go to every training partition; each task
runs a few local epochs of mini-batch Adam with dropout over its own rows (`mapInPandas`), and
returns its parameters, moments and row count. The driver averages them, weighted by rows, and
starts the next round. Only parameters cross the network, never rows: the training rows stay
hash-partitioned in place, and a task holds only its own partition.

With one partition this is exactly sequential mini-batch Adam; with more it is the averaging
scheme of federated learning (McMahan et al., 2017), which converges to the same accuracy on
well-mixed partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitserve.operators.network import EPS, Network


@dataclass
class TrainParams:
    """Training settings. At most `max_rows` rows are used, those whose id has the smallest hash, in
    `partitions` parts trained side by side; the network depends on both, but not on the cluster."""

    hidden: tuple[int, ...] = (16, 16)
    dropout: float = 0.2
    epochs: int = 100
    batch_size: int = 10
    learning_rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    seed: int = 1201
    rounds: int = 10
    partitions: int = 4
    max_rows: int = 40_000


def _shapes(n_in: int, hidden: tuple[int, ...], n_out: int) -> list[tuple[int, int]]:
    dims = [n_in, *hidden, n_out]
    return [(dims[i], dims[i + 1]) for i in range(len(dims) - 1)]


def glorot_init(shapes: list[tuple[int, int]], seed: int) -> list[np.ndarray]:
    """Glorot-uniform weights and zero biases, flattened as [W0, b0, W1, b1, ...]."""
    rng = np.random.default_rng(seed)
    params = []
    for n_in, n_out in shapes:
        limit = math.sqrt(6.0 / (n_in + n_out))
        params.append(rng.uniform(-limit, limit, size=(n_in, n_out)))
        params.append(np.zeros(n_out))
    return params


def _forward(params, x, dropout, rng):
    """Activations, dropout masks and softmax output of a batch (inverted dropout on hidden layers)."""
    n_layers = len(params) // 2
    acts, masks = [x], []
    h = x
    for layer in range(n_layers - 1):
        h = np.maximum(h @ params[2 * layer] + params[2 * layer + 1], 0.0)
        if dropout > 0:
            keep = (rng.random(h.shape) >= dropout) * (1.0 / (1.0 - dropout))
            h = h * keep
            masks.append(keep)
        else:
            masks.append(None)
        acts.append(h)
    z = h @ params[-2] + params[-1]
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return acts, masks, e / e.sum(axis=1, keepdims=True)


def _grads(params, x, y, dropout, rng):
    """Gradients of the mean categorical cross-entropy of a batch."""
    n_layers = len(params) // 2
    acts, masks, p = _forward(params, x, dropout, rng)
    grads = [None] * len(params)
    delta = (p - y) / len(x)
    for layer in range(n_layers - 1, -1, -1):
        grads[2 * layer] = acts[layer].T @ delta
        grads[2 * layer + 1] = delta.sum(axis=0)
        if layer > 0:
            delta = delta @ params[2 * layer].T
            if masks[layer - 1] is not None:
                delta = delta * masks[layer - 1]
            delta = delta * (acts[layer] > 0)
    return grads


def _loss_and_grads(params, x, y, dropout, rng):
    """The batch loss (probabilities clipped as in evaluation) together with its gradients."""
    state = rng.bit_generator.state
    _, _, p = _forward(params, x, dropout, rng)
    rng.bit_generator.state = state
    loss = float(-np.mean(np.sum(y * np.log(np.clip(p, EPS, 1 - EPS)), axis=1)))
    return loss, _grads(params, x, y, dropout, rng)


def _adam_epochs(x, y, params, m, v, t, epochs, tp: TrainParams, rng):
    """Mini-batch Adam over local rows; all parameters live in one flat vector updated in place."""
    theta, mf, vf = _flat(params), _flat(m), _flat(v)
    views = _unflat(theta, params)
    n = len(x)
    for _ in range(epochs):
        order = rng.permutation(n)
        for start in range(0, n, tp.batch_size):
            idx = order[start : start + tp.batch_size]
            g = _flat(_grads(views, x[idx], y[idx], tp.dropout, rng))
            t += 1
            lr_t = tp.learning_rate * math.sqrt(1 - tp.beta2**t) / (1 - tp.beta1**t)
            mf *= tp.beta1
            mf += (1 - tp.beta1) * g
            vf *= tp.beta2
            vf += (1 - tp.beta2) * (g * g)
            theta -= lr_t * mf / (np.sqrt(vf) + tp.epsilon)
    return views, _unflat(mf, params), _unflat(vf, params), t


def _flat(arrays) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def _unflat(vec: np.ndarray, like) -> list[np.ndarray]:
    out, pos = [], 0
    for a in like:
        out.append(vec[pos : pos + a.size].reshape(a.shape))
        pos += a.size
    return out


def train_classifier(train: DataFrame, classes: list[str], tp: TrainParams = TrainParams()) -> Network:
    """Fit a ReLU network with dropout and a softmax output on `features`, `label` rows.

    Labels outside `classes` are skipped. Rows are assigned to partitions by a hash of
    `specimen_id`, so the result does not depend on the input's own partitioning.
    """
    spark = train.sparkSession
    n_classes = len(classes)
    width = len(train.select("features").first()["features"])
    shapes = _shapes(width, tp.hidden, n_classes)
    params = glorot_init(shapes, tp.seed)
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    t = 0
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label")) - 1
    labeled = train.select(
        "specimen_id", F.col("features").cast("array<double>").alias("features"), idx.cast("int").alias("y")
    ).where(F.col("y") >= 0)
    labeled = labeled.orderBy(F.xxhash64("specimen_id"), "specimen_id").limit(tp.max_rows)
    rows = labeled.repartition(tp.partitions, "specimen_id").sortWithinPartitions("specimen_id").cache()
    rows.count()
    rounds = max(1, min(tp.rounds, tp.epochs))
    per_round = [tp.epochs // rounds + (1 if r < tp.epochs % rounds else 0) for r in range(rounds)]
    template = params
    schema = "part int, n long, t long, params array<double>, m array<double>, v array<double>"
    try:
        for r, epochs in enumerate(per_round):
            state = spark.sparkContext.broadcast((_flat(params), _flat(m), _flat(v), t))

            def local(batches, r=r, epochs=epochs, state=state):
                frames = [b for b in batches if len(b)]
                if not frames:
                    return
                pdf = pd.concat(frames)
                x = np.stack([np.asarray(f, dtype=np.float64) for f in pdf["features"].values])
                y = np.eye(n_classes)[pdf["y"].to_numpy()]
                p0, m0, v0, t0 = state.value
                key = int(pdf["specimen_id"].iloc[0])
                rng = np.random.default_rng([tp.seed, r, key & 0x7FFFFFFF])
                p, mm, vv, tt = _adam_epochs(
                    x, y, _unflat(p0.copy(), template), _unflat(m0.copy(), template), _unflat(v0.copy(), template), t0, epochs, tp, rng
                )
                yield pd.DataFrame(
                    {"part": [0], "n": [len(x)], "t": [tt], "params": [_flat(p)], "m": [_flat(mm)], "v": [_flat(vv)]}
                )

            results = rows.mapInPandas(local, schema).collect()
            state.unpersist()
            total = sum(res["n"] for res in results)
            if total == 0:
                break
            params = _unflat(sum(np.asarray(res["params"]) * res["n"] for res in results) / total, template)
            m = _unflat(sum(np.asarray(res["m"]) * res["n"] for res in results) / total, template)
            v = _unflat(sum(np.asarray(res["v"]) * res["n"] for res in results) / total, template)
            t = max(res["t"] for res in results)
    finally:
        rows.unpersist()
    acts = ["relu"] * len(tp.hidden) + ["softmax"]
    layers = [(params[2 * i], params[2 * i + 1], acts[i]) for i in range(len(shapes))]
    return Network(layers, list(classes))
