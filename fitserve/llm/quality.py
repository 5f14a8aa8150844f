"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, and every path in them becomes a rule, a conjunction
of limits on statistics. A lasso logistic regression gives most rules the weight 0; the others are
compiled into one Spark column that scores documents.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fitserve.llm.trees import Step, leaves
from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir

STATISTICS = ["words_log", "word_length", "upper", "digits", "symbols", "marks", "exclamations", "repeats", "distinct", "same_lines"]

_KINDS = np.zeros(256, np.uint8)  # the kind of each UTF-8 byte: 1 lower-case letter or other script, 2 upper-case letter, ...
_KINDS[[*b"abcdefghijklmnopqrstuvwxyz", *range(192, 256)]] = 1
_KINDS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 2
_KINDS[[*b"0123456789"]] = 3
_KINDS[[*b"#$%&*+/<=>@\\^_`{|}~"]] = 4
_KINDS[[*b"\"'(),-.:;?[]"]] = 5
_KINDS[[*b"!"]] = 6


def statistics(text: str) -> tuple[float, ...]:
    """The values of STATISTICS for a whole text, each a share or mean but for the logarithm of the length."""
    words = text.split()
    n = max(1, len(words))
    kinds = np.bincount(_KINDS[np.frombuffer(text.encode(), np.uint8)], minlength=7).tolist()
    lines = [x for x in text.split("\n") if x and not x.isspace()]
    letters = max(1, kinds[1] + kinds[2])
    return (
        float(np.log1p(len(words))), sum(map(len, words)) / n, kinds[2] / letters, kinds[3] / n, kinds[4] / n, kinds[5] / n,
        kinds[6] / n, sum(map(eq, words, words[1:])) / n, len(set(words)) / n, 1 - len(set(lines)) / max(1, len(lines)),
    )


def text_statistics(documents: DataFrame, whole: bool = False) -> DataFrame:
    """doc_id and the STATISTICS of every document; a null text counts as empty.

    With `whole`, also its text, and its other columns as the struct `rest`.
    """
    columns = [F.col("doc_id").cast("long"), "text"]
    if whole:
        columns.append(F.struct(*(c for c in documents.columns if c != "text")).alias("rest"))
    given = documents.select(*columns)
    carried = ["doc_id", "text", "rest"] if whole else ["doc_id"]

    def run(batches):
        for batch in batches:
            rows = [statistics(x or "") for x in batch.column("text").to_pylist()]
            values = np.array(rows, float).reshape(-1, len(STATISTICS)).T
            yield pa.RecordBatch.from_arrays([*map(batch.column, carried), *map(pa.array, values)], [*carried, *STATISTICS])

    return given.mapInArrow(run, StructType([*(given.schema[c] for c in carried), *(StructField(s, DoubleType()) for s in STATISTICS)]))


class RuleEnsemble(NamedTuple):
    """Rules with their weights; a score is the logistic function of the intercept and the weights of all rules that hold."""

    intercept: float
    rules: list[tuple[tuple[Step, ...], float]]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for path, weight in self.rules:
            total = total + F.when(rule(path), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def rule(path: tuple[Step, ...]) -> Column:
    """A conjunction of limits on STATISTICS as a Spark column."""
    holds = F.lit(True)
    for feature, threshold, above in path:
        value = F.col(STATISTICS[feature])
        holds = holds & (value > threshold if above else value <= threshold)
    return holds


def fit_rules(labelled: DataFrame, label: str = "quality", trees: int = 12, depth: int = 3, penalty: float = 0.002, rows: int = 20_000, seed: int = 5) -> RuleEnsemble:
    """Fit the ensemble to rows with doc_id, STATISTICS and a 0/1 `label`; rows without a label are ignored.

    At most `rows` rows are used, those whose doc_id has the smallest hash, so the fit doesn't
    depend on the size or layout of the cluster; rows with larger hashes never leave their tasks.
    With fewer than two classes every score is the share of label 1, or 0.5 where no row has a label.
    """
    known = labelled.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("label"), *STATISTICS)
    drawn = min(1.0, (rows + 10 * rows**0.5) / max(1, known.count()))  # ten standard deviations to spare
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) <= int(drawn * (1 << 40)))
    sample = known.orderBy(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)), F.xxhash64("doc_id"), "doc_id", "label", *STATISTICS).limit(rows).toPandas().drop(columns="doc_id")
    share = float(sample["label"].mean()) if len(sample) else 0.5
    if share in (0.0, 0.5, 1.0) and sample["label"].nunique() < 2:
        return RuleEnsemble(float(np.log((share + 1e-6) / (1 - share + 1e-6))), [])
    spark = labelled.sparkSession
    data = spark.createDataFrame(sample).coalesce(1).withColumn("features", array_to_vector(F.array(*STATISTICS))).persist()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt").fit(data)
    paths = sorted({leaf.path[:n] for tree in forest.trees for leaf in leaves(tree) for n in range(1, len(leaf.path) + 1)})
    held = data.select("label", array_to_vector(F.array(*(rule(p).cast("double") for p in paths))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    data.unpersist()
    return RuleEnsemble(float(lasso.intercept), [(p, w) for p, w in zip(paths, lasso.coefficients.toArray().tolist()) if w])


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of all ids, by the CRC-32 of the id's digits."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _learn(stats: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """The ensemble for documents with STATISTICS, from the labels that aren't held out."""
    learnt = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return fit_rules(stats.select("doc_id", *STATISTICS).join(learnt, "doc_id"))


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher for better texts) and predicted (1 from `threshold` on) of every document.

    Labels of held-out documents are never learnt from. `labels` has doc_id and quality.
    """
    stats = write_table(text_statistics(documents), new_run_dir(documents.sparkSession, "quality-statistics"))
    model = _learn(stats, labels)
    scored = stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least `threshold`, columns unchanged.

    Each row travels with its statistics, so its score is its own whatever its doc_id. The
    statistics are computed a second time for that, so no text is stored on the way.
    """
    stats = write_table(text_statistics(documents), new_run_dir(documents.sparkSession, "quality-statistics"))
    good = text_statistics(documents, whole=True).where(_learn(stats, labels).score() >= threshold)
    return good.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in documents.columns))
