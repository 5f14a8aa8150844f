"""Quality rules: plain limits on text statistics, then robust multivariate outliers by language and source.

A text's statistics form a vector. For each language and source the minimum-covariance-determinant
estimate finds the centre and spread of the half of its documents that lie closest together, and
documents far from that centre in Mahalanobis distance are rejected. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir

_GAP = "[\\x20\\x09-\\x0D]+"
FEATURES = ["symbols", "word_length", "repeats", "lines"]


def repeated_word_count(words: Column) -> Column:
    """How many words lie in a run of three words that occurs at least twice in `words`.

    Runs are compared by their 64-bit hashes. Sorting (hash, place) brings equal runs together; a
    word is counted once however many repeated runs cover it.
    """
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))

    def places(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.transform(F.array(ordered), lambda s: F.array_sort(F.transform(
            F.filter(F.transform(s, lambda x, i: F.when((F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["i"])), lambda p: p.isNotNull()), lambda p: p)))[0]

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b)

    # One-element arrays name a value once, so that it isn't computed for each use.
    counted = F.transform(F.array(runs), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(F.transform(F.array(places(h)), covered)[0]))
    return F.when(F.size(words) < 4, 0).otherwise(counted[0])


def text_statistics(documents: DataFrame) -> DataFrame:
    """Every column of `documents` but text, with the statistics of each whole text; null counts as empty.

    n_words, word_chars (characters in words), n_symbols (of `#*$%&|<>`), n_dup_lines (lines with a
    word that equal an earlier line) and n_repeat_words (words in three-word runs found twice).
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce("text", F.lit(""))
    rest = [c for c in documents.columns if c not in ("text", *names)]
    split = documents.select(*rest, text.alias("text"), F.filter(F.split(text, _GAP), lambda w: w != "").alias("_words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    counted = split.select(
        *rest,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", _GAP, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))[0].alias("_lines"),
        repeated_word_count(F.col("_words")).cast("long").alias("n_repeat_words"),
    )
    return counted.select(*rest, "n_words", "word_chars", "n_symbols", F.col("_lines.n").cast("long").alias("n_lines"), F.col("_lines.again").cast("long").alias("n_dup_lines"), "n_repeat_words")


def _features() -> list[Column]:
    """The statistics on scales on which ordinary documents scatter evenly around a centre."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.sqrt(F.col("n_symbols") / words),
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
    ]


def _distance(features: list[str]) -> Column:
    """Squared Mahalanobis distance from the centre c, by forward substitution through s, a Cholesky factor."""
    solved: list[Column] = []
    for i, feature in enumerate(features):
        rest = reduce(lambda a, b: a - b, (F.col(f"s{i}{j}") * solved[j] for j in range(i)), F.col(feature) - F.col(f"c{i}"))
        solved.append(rest / F.col(f"s{i}{i}"))
    return reduce(lambda a, b: a + b, (z * z for z in solved))


def _sent(table: DataFrame, rows: int = 100_000) -> DataFrame:
    """A written table of group values, sent to every task if it has at most `rows` rows."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def robust_spread(rows: DataFrame, keys: list[str], features: list[str], floor: list[float], share: float = 0.5, steps: int = 4) -> DataFrame:
    """Each group's robust centre (c0, c1, ...), covariance (v00, v10, v11, ...) and number of rows n.

    The estimate starts from each feature's median and median deviation. Each concentration step
    takes the `share` of a group's rows that is closest so far and recomputes centre and covariance
    from it, which never raises the covariance's determinant. `floor` is the least standard
    deviation of each feature: a feature that is equal in most documents then still has a scale.
    Rows are aggregated within tasks first. `rows` is read repeatedly, so pass a written table.
    """
    p, spark = range(len(features)), rows.sparkSession
    data = rows.select(*keys, *features)
    medians = data.groupBy(keys).agg(F.count(F.lit(1)).alias("n"), *(F.percentile_approx(f, 0.5, 1000).alias(f"c{i}") for i, f in enumerate(features)))
    medians = _sent(write_table(medians, new_run_dir(spark, "medians")))
    off = data.join(medians, keys).groupBy(keys).agg(*(F.percentile_approx(F.abs(F.col(f) - F.col(f"c{i}")), 0.5, 1000).alias(f"d{i}") for i, f in enumerate(features)))
    spread = off.join(medians, keys).select(*keys, "n", *(f"c{i}" for i in p), *(
        (F.pow(1.4826 * F.col(f"d{i}"), F.lit(2)) if i == j else F.lit(0.0)).alias(f"v{i}{j}") for i in p for j in range(i + 1)))
    for _ in range(steps):
        spread = write_table(spread, new_run_dir(spark, "robust-centres"))
        measured = data.join(_sent(spread.transform(_cholesky, floor)), keys).select(*keys, *features, _distance(features).alias("_d"))
        cut = measured.groupBy(keys).agg(F.percentile_approx("_d", share, 1000).alias("_cut"))
        cut = _sent(write_table(cut, new_run_dir(spark, "distance-cuts")))
        sums = measured.join(cut, keys).where("_d <= _cut").groupBy(keys).agg(*(F.avg(f).alias(f"c{i}") for i, f in enumerate(features)), *(
            F.covar_pop(features[i], features[j]).alias(f"v{i}{j}") for i in p for j in range(i + 1)))
        spread = sums.join(medians.select(*keys, "n"), keys)
    return write_table(spread, new_run_dir(spark, "robust-centres"))


def _cholesky(spread: DataFrame, floor: list[float]) -> DataFrame:
    """Add the lower factor s of each group's covariance v, one column after another."""
    p = len(floor)
    for j in range(p):
        for i in range(j, p):
            rest = reduce(lambda a, b: a - b, (F.col(f"s{i}{k}") * F.col(f"s{j}{k}") for k in range(j)), F.col(f"v{i}{j}"))
            value = F.sqrt(F.greatest(rest, F.lit(floor[i] ** 2))) if i == j else rest / F.col(f"s{j}{j}")
            spread = spread.withColumn(f"s{i}{j}", value)
    return spread


def source_spread(rows: DataFrame, features: list[str], floor: list[float], prior: int = 20) -> DataFrame:
    """Centre and spread of the documents of each _lang and _source, ready for measuring distances.

    The estimate of a source with n documents is mixed with that of its language, as if `prior`
    documents of the language belonged to it. So a large source is judged by its own style and a
    small one mostly by its language's, without a size at which the rule changes.
    """
    p = range(len(features))
    own = robust_spread(rows, ["_lang", "_source"], features, floor)
    names = [f"c{i}" for i in p] + [f"v{i}{j}" for i in p for j in range(i + 1)]
    shared = robust_spread(rows, ["_lang"], features, floor).select("_lang", *(F.col(x).alias(f"l{x}") for x in names))
    both = own.join(_sent(shared), "_lang").withColumn("w", F.col("n") / (F.col("n") + prior))

    def mixed(x: str) -> Column:
        return F.col("w") * F.col(x) + (1 - F.col("w")) * F.col(f"l{x}")

    def apart(i: int) -> Column:
        return F.col(f"c{i}") - F.col(f"lc{i}")

    spread = both.select("_lang", "_source", *(mixed(f"c{i}").alias(f"c{i}") for i in p), *(
        (mixed(f"v{i}{j}") + F.col("w") * (1 - F.col("w")) * apart(i) * apart(j)).alias(f"v{i}{j}") for i in p for j in range(i + 1)))
    return write_table(_cholesky(spread, floor), new_run_dir(rows.sparkSession, "source-spread"))


_SCALED = [f"_{f}" for f in FEATURES]
_FLOOR = [0.08, 0.05, 0.15, 0.2]
_ADDED = ["base_failed", "distance", "kept"]


def _prepare(documents: DataFrame) -> DataFrame:
    """The statistics of each document with base_failed, the features and its group; without text."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = text_statistics(documents.drop(*_ADDED)).withColumn("base_failed", failed).withColumns(dict(zip(_SCALED, _features())))
    return stats.withColumns({"_lang": F.coalesce("lang", F.lit("\0")), "_source": F.coalesce("source", F.lit("\0"))})


def _judge(stats: DataFrame, spread: DataFrame, limit: float) -> DataFrame:
    """Add distance and kept to prepared documents."""
    names = [c for c in stats.columns if c not in (*_SCALED, "_lang", "_source")]
    # The document's columns travel as one, so that their names can't clash with those of the estimate.
    rows = stats.select("_lang", "_source", *_SCALED, F.struct(*names).alias("_row"))
    distance = F.when(~F.col("_row.base_failed"), _distance(_SCALED)).alias("distance")
    measured = rows.join(_sent(spread), ["_lang", "_source"], "left").select("_row.*", distance)
    return measured.withColumn("kept", F.coalesce(F.col("distance") <= limit, F.lit(False)))


def _learn(stats: DataFrame) -> DataFrame:
    return source_spread(stats.where("not base_failed"), _SCALED, _FLOOR)


def judge_documents(documents: DataFrame, limit: float = 40.0) -> DataFrame:
    """Every column of `documents` but text, the statistics, base_failed, distance and kept.

    base_failed marks texts of fewer than 50 words, or with over half their words in repeated runs.
    The others are kept if their squared Mahalanobis distance from the centre of their language and
    source is at most `limit`; only they shape the estimates. Null languages and sources are values
    like any other. Each row is judged by itself, so repeated rows give repeated results. Columns
    that already have the name of an added one are replaced.

    Repeated words and repeated lines only count together with other statistics: by themselves they
    add at most about 22 and 25 to the distance, since good documents differ much in them.
    """
    stats = write_table(_prepare(documents), new_run_dir(documents.sparkSession, "text-statistics"))
    return _judge(stats, _learn(stats), limit)


def drop_outliers(documents: DataFrame, limit: float = 40.0) -> DataFrame:
    """The documents that `judge_documents` keeps, columns unchanged.

    Each row travels with its statistics, so its verdict is its own whatever its doc_id. The
    statistics are computed a second time for that, so no text is stored on the way.
    """
    stats = write_table(_prepare(documents.select("text", "lang", "source")), new_run_dir(documents.sparkSession, "text-statistics"))
    whole = _prepare(documents.select("text", "lang", "source", F.struct(*documents.columns).alias("_document")))
    return _judge(whole, _learn(stats), limit).where("kept").select("_document.*")
