"""A dense feed-forward classifier and its scoring jobs.

The network's parameters are tiny and bounded by its architecture, so they travel to executors as
literals inside native expressions: each layer is one `select` of per-unit sums, and the softmax
maximum and sum are their own columns. Scoring a table is a single narrow stage with no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.operators.labels import MEASUREMENTS, is_train, normalized_label, usable

# Probabilities are clipped to [EPS, 1 - EPS] before the logarithm of the cross-entropy.
EPS = 1e-7


@dataclass
class Network:
    """Layers as (weights n_in x n_out, bias n_out, activation) and the class labels in index order."""

    layers: list[tuple[np.ndarray, np.ndarray, str]]
    classes: list[str]
    extra: dict = field(default_factory=dict)

    @classmethod
    def from_long(cls, weights: DataFrame, classes: list[str], activations: list[str]) -> "Network":
        """Build from `layer, src, dst, w` rows; `src = -1` holds the bias."""
        rows = weights.select("layer", "src", "dst", "w").collect()
        return cls.from_rows([(r[0], r[1], r[2], r[3]) for r in rows], classes, activations)

    @classmethod
    def from_rows(cls, rows, classes: list[str], activations: list[str]) -> "Network":
        n_layers = len(activations)
        layers = []
        for layer in range(n_layers):
            mine = [r for r in rows if r[0] == layer]
            n_in = max(r[1] for r in mine) + 1
            n_out = max(r[2] for r in mine) + 1
            w = np.zeros((n_in, n_out))
            b = np.zeros(n_out)
            for _, src, dst, val in mine:
                if src < 0:
                    b[dst] = val
                else:
                    w[src, dst] = val
            layers.append((w, b, activations[layer]))
        return cls(layers, list(classes))

    def long_rows(self) -> list[tuple[int, int, int, float, str]]:
        """Parameters as `(layer, src, dst, w, activation)`, bias first (`src = -1`)."""
        out = []
        for layer, (w, b, act) in enumerate(self.layers):
            for dst in range(len(b)):
                out.append((layer, -1, dst, float(b[dst]), act))
            for src in range(w.shape[0]):
                for dst in range(w.shape[1]):
                    out.append((layer, src, dst, float(w[src, dst]), act))
        return out

    def to_long(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.long_rows(), "layer int, src int, dst int, w double, activation string"
        )

    def forward_numpy(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities for a matrix of samples (used by training and tests)."""
        h = x
        for w, b, act in self.layers:
            h = h @ w + b
            if act == "relu":
                h = np.maximum(h, 0.0)
            elif act == "softmax":
                h = np.exp(h - h.max(axis=1, keepdims=True))
                h = h / h.sum(axis=1, keepdims=True)
        return h


def _num(value: float) -> str:
    """A double literal in Spark SQL."""
    return f"({float(value)!r}D)"


def _affine_sql(inputs: list[str], w: np.ndarray, b: np.ndarray, dst: int) -> str:
    terms = [_num(b[dst])] + [f"`{x}` * {_num(w[src, dst])}" for src, x in enumerate(inputs)]
    return " + ".join(terms)


def with_probabilities(net: Network, df: DataFrame, features: list[Column]) -> DataFrame:
    """Add `_p0.._p{C-1}`, the class probabilities of each row's features.

    Each layer is one projection whose unit expressions are written as SQL text, so building the
    plan costs one call per layer however many weights there are; Spark compiles the literal
    weights into the generated code of the stage.
    """
    keep = [f"`{c}`" for c in df.columns]
    current = df.select(*[F.col(c) for c in df.columns], *[f.alias(f"_x{i}") for i, f in enumerate(features)])
    names = [f"_x{i}" for i in range(len(features))]
    for layer, (w, b, act) in enumerate(net.layers):
        out_names = [f"_h{layer}_{j}" for j in range(w.shape[1])]
        units = [_affine_sql(names, w, b, j) for j in range(w.shape[1])]
        if act == "relu":
            units = [f"greatest({u}, 0.0D)" for u in units]
        current = current.selectExpr(*keep, *[f"{u} AS `{n}`" for u, n in zip(units, out_names)])
        names = out_names
        if act == "softmax":
            zmax = f"greatest({', '.join(f'`{n}`' for n in names)})" if len(names) > 1 else f"`{names[0]}`"
            current = current.selectExpr(*keep, *[f"`{n}`" for n in names], f"{zmax} AS `_zmax`")
            current = current.selectExpr(*keep, *[f"exp(`{n}` - `_zmax`) AS `_e{j}`" for j, n in enumerate(names)])
            total = " + ".join(f"`_e{j}`" for j in range(len(names)))
            current = current.selectExpr(*keep, *[f"`_e{j}`" for j in range(len(names))], f"({total}) AS `_esum`")
            current = current.selectExpr(*keep, *[f"`_e{j}` / `_esum` AS `_p{j}`" for j in range(len(names))])
            names = [f"_p{j}" for j in range(len(names))]
    return current


def _prob_cols(net: Network) -> list[Column]:
    return [F.col(f"_p{j}") for j in range(len(net.classes))]


def _argmax_label(net: Network) -> Column:
    """Most probable class label; `array_position` finds the first maximum, the lowest index."""
    probs = F.array(*_prob_cols(net))
    labels = F.array(*[F.lit(c) for c in net.classes])
    return F.element_at(labels, F.array_position(probs, F.array_max(probs)).cast("int"))


def _measured(specimens: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
    return specimens.where(cond)


def predict_probs(net: Network, specimens: DataFrame) -> DataFrame:
    """Every fully measured row's class probabilities as a map from label to probability."""
    scored = with_probabilities(net, _measured(specimens).select("specimen_id", *MEASUREMENTS), [F.col(c) for c in MEASUREMENTS])
    probs = F.map_from_arrays(F.array(*[F.lit(c) for c in net.classes]), F.array(*_prob_cols(net)))
    return scored.select("specimen_id", probs.alias("probs"))


def predict_class(net: Network, specimens: DataFrame) -> DataFrame:
    """Every fully measured row's most probable class; the lowest index wins an exact tie."""
    scored = with_probabilities(net, _measured(specimens).select("specimen_id", *MEASUREMENTS), [F.col(c) for c in MEASUREMENTS])
    return scored.select("specimen_id", _argmax_label(net).alias("label"))


def scored_test_rows(net: Network, specimens: DataFrame, train_flag: bool = False) -> DataFrame:
    """Usable rows of one half with `actual`, `predicted` and `p_true` (clipped; EPS when unknown)."""
    rows = usable(specimens).where(is_train(F.col("specimen_id")) == F.lit(train_flag))
    scored = with_probabilities(
        net,
        rows.select("specimen_id", normalized_label(F.col("species")).alias("actual"), *MEASUREMENTS),
        [F.col(c) for c in MEASUREMENTS],
    )
    p_true = F.lit(None).cast("double")
    for j, c in enumerate(net.classes):
        p_true = F.when(F.col("actual") == F.lit(c), F.col(f"_p{j}")).otherwise(p_true)
    clipped = F.least(F.greatest(F.coalesce(p_true, F.lit(EPS)), F.lit(EPS)), F.lit(1 - EPS))
    return scored.select(
        "specimen_id", "actual", _argmax_label(net).alias("predicted"), clipped.alias("p_true")
    )


def evaluate_classifier(net: Network, specimens: DataFrame) -> DataFrame:
    """Test-half row count, accuracy and mean cross-entropy in one aggregate."""
    scored = scored_test_rows(net, specimens)
    return scored.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.col("p_true"))).alias("loss"),
    )


def confusion_matrix(net: Network, specimens: DataFrame) -> DataFrame:
    """Test-half counts by (actual label, predicted class)."""
    return (
        scored_test_rows(net, specimens)
        .groupBy("actual", "predicted")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def score_samples(net: Network, samples: DataFrame) -> DataFrame:
    """Rows with a `features` array of 4 values get `label` and `probs`; null features give nulls."""
    width = net.layers[0][0].shape[0]
    feats = [F.col("features")[i] for i in range(width)]
    scored = with_probabilities(net, samples, feats)
    has = F.col("features").isNotNull()
    probs = F.map_from_arrays(F.array(*[F.lit(c) for c in net.classes]), F.array(*_prob_cols(net)))
    return scored.select(
        *samples.columns,
        F.when(has, _argmax_label(net)).alias("label"),
        F.when(has, probs).alias("probs"),
    )
