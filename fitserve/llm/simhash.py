"""Near-duplicate documents: SimHash fingerprints linked through vantage-point trees.

A vantage-point tree over a bounded sample deals the distinct fingerprints to shards by their
Hamming distance from vantage points. By the triangle inequality two fingerprints within the
allowed distance differ by no more than that in their distance from any vantage point, so a shard
also receives those just across its boundary, and every linked pair meets in some shard.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fitserve.llm.components import smallest_reachable
from fitserve.llm.rows import ROW_KEY, with_row_keys
from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text: bit i is set if over half its shingles' hashes have bit i set.

    A-Z count as a-z; words are what ASCII white space separates. A text of fewer words than a
    shingle has one shingle, all of it, and a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()  # on bytes, both only touch ASCII
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 16384):
        part = words[at : at + 16384 + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if n > 1 or len(words) == shingle else [b" ".join(part)]
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(seed)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for low in range(0, len(bits), 255):  # sums of 255 bits still fit a byte
            ones += bits[low : low + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, seed: int = 42, carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns `carried` and fingerprint (a long with the 64 bits) of every document; a null text counts as empty."""
    given = documents.select(F.col("doc_id").cast("long"), "text", *carried)
    names = ["doc_id", *carried]

    def run(batches):
        for batch in batches:
            found = np.fromiter((fingerprint(x or "", shingle, seed) for x in batch.column("text").to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(found.view(np.int64))], [*names, "fingerprint"])

    return given.mapInArrow(run, given.select(*names).schema.add("fingerprint", "long"))


class VantageTree:
    """Splits fingerprints into shards of about `shard_rows`; a linked pair always shares a shard."""

    def __init__(self, sample: np.ndarray, total: int, reach: int, shard_rows: int, seed: int = 7):
        self.reach, self.shards = reach, 0
        self.random = np.random.default_rng(seed)
        self.root = self._grow(sample, total / max(1, len(sample)), shard_rows)

    def _grow(self, points: np.ndarray, weight: float, shard_rows: int):
        best = None
        if len(points) * weight > shard_rows and len(points) > 64:
            for vantage in self.random.choice(points, 8):
                near = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65))
                for radius in range(self.reach, 64):
                    larger = max(near[radius], len(points) - near[radius - self.reach])
                    if best is None or larger < best[0]:
                        best = (larger, vantage, radius)
        if best is None or best[0] > 0.9 * len(points):  # no vantage point separates these
            self.shards += 1
            return self.shards - 1
        _, vantage, radius = best
        distance = np.bitwise_count(points ^ vantage)
        inside = self._grow(points[distance <= radius], weight, shard_rows)
        outside = self._grow(points[distance > radius - self.reach], weight, shard_rows)
        return vantage, radius, inside, outside

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `points`, and the shard of each; a point near boundaries has several."""
        rows, shards, todo = [], [], [(self.root, np.arange(len(points)))]
        while todo:
            node, at = todo.pop()
            if isinstance(node, int):
                rows.append(at)
                shards.append(np.full(len(at), node, np.int64))
                continue
            vantage, radius, inside, outside = node
            distance = np.bitwise_count(points[at] ^ vantage)
            todo += [(inside, at[distance <= radius]), (outside, at[distance > radius - self.reach])]
        return np.concatenate(rows), np.concatenate(shards)


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of the linked positions; `label` leads each position to its component's smallest."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def link_shard(points: np.ndarray, reach: int) -> np.ndarray:
    """For each point, the position of the first point of its component within the shard.

    Points are laid out by their distances from two vantage points. A point can only be linked to
    those whose distances from both differ by `reach` at most; only these pairs are compared.
    """
    label = np.arange(len(points))
    if len(points) < 2:
        return label
    first = np.bitwise_count(points ^ points[0]).astype(np.int64)
    second = np.bitwise_count(points ^ points[np.argmin(np.abs(first - 32))]).astype(np.int64)
    cell = first * 256 + second
    order = np.argsort(cell, kind="stable")
    cell, points = cell[order], points[order]
    cells, starts = np.unique(cell, return_index=True)
    ends = np.append(starts[1:], len(points))
    found = np.arange(len(points))
    for here, start, end in zip(cells.tolist(), starts.tolist(), ends.tolist()):
        for step in range(reach + 1):
            low = here if step == 0 else here + 256 * step - reach
            a, b = np.searchsorted(cell, (low, here + 256 * step + reach + 1)).tolist()
            rows = max(1, (1 << 19) // max(1, b - a))
            for at in range(start, end, rows) if b > a else ():
                near = np.bitwise_count(points[at : min(end, at + rows), None] ^ points[None, a:b]) <= reach
                i, j = np.nonzero(near)
                _join(found, i + at, j + a)
    np.minimum.at(label, order[found], order)
    smallest = label[order[found]]
    label[order] = smallest
    return label


def link_near(documents: DataFrame, shingle: int = 3, reach: int = 3, shard_rows: int = 32_768, sample: int = 20_000) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents whose fingerprints differ in `reach` bits at most are linked; component_id is the
    smallest doc_id reachable over links. Equal fingerprints are compared once, each shard only
    hands on links to the first member of a component, and at most `sample` fingerprints reach the
    driver, to place the vantage points. Rows without doc_id link nothing and have no component_id.
    """
    prints = write_table(fingerprints(documents, shingle), new_run_dir(documents.sparkSession, "fingerprints"))
    return _link_prints(prints, reach, shard_rows, sample)


def _link_prints(prints: DataFrame, reach: int, shard_rows: int = 32_768, sample: int = 20_000) -> DataFrame:
    """`link_near` for a written table of doc_id and fingerprint."""
    spark = prints.sparkSession
    groups = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = write_table(groups, new_run_dir(spark, "fingerprint-groups"))
    total = groups.count()
    drawn = groups.select("fingerprint").sample(min(1.0, 1.1 * sample / max(1, total)), seed=3).limit(sample).toPandas()
    tree = VantageTree(drawn["fingerprint"].to_numpy(np.int64).view(np.uint64), total, reach, shard_rows)

    def route(batches):
        for batch in batches:
            rows, shards = tree.route(batch.column("fingerprint").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(shards), *(c.take(pa.array(rows)) for c in batch.columns)], ["shard", *batch.schema.names])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("first_id")
        ids = shard["first_id"].to_numpy()
        label = link_shard(shard["fingerprint"].to_numpy().view(np.uint64), reach)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

    routed = groups.mapInArrow(route, "shard long, fingerprint long, first_id long")
    roots = smallest_reachable(routed.groupBy("shard").applyInPandas(link, "a long, b long"))
    groups = groups.join(roots.withColumnRenamed("id", "first_id"), "first_id", "left")
    groups = groups.select("fingerprint", F.coalesce("root", "first_id").alias("component_id"))
    found = prints.join(groups, "fingerprint", "left")
    return found.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_copies(documents: DataFrame, shingle: int = 3, reach: int = 3) -> DataFrame:
    """Keep one document of each component: the one with the smallest doc_id.

    Rows are told apart by their place in the table's files, so different texts with the same doc_id
    all stay, and texts are only read. Rows without doc_id all stay. Columns are unchanged.
    """
    spark = documents.sparkSession
    keyed = with_row_keys(documents)
    prints = fingerprints(keyed.where("doc_id is not null"), shingle, carried=tuple(ROW_KEY))
    prints = write_table(prints.withColumn("id", F.monotonically_increasing_id()), new_run_dir(spark, "fingerprints"))
    linked = _link_prints(prints.select(F.col("id").alias("doc_id"), "fingerprint"), reach)
    linked = write_table(linked.select(F.col("doc_id").alias("id"), "component_id"), new_run_dir(spark, "near-copies"))
    shared = linked.groupBy("component_id").count().where("count > 1").select("component_id")
    members = linked.join(shared, "component_id").join(prints, "id")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "id"))["id"].alias("first"))
    dropped = members.join(first, "component_id").where("id != first").select(*ROW_KEY)
    dropped = write_table(dropped, new_run_dir(spark, "dropped-copies"))
    return keyed.join(dropped, ROW_KEY, "left_anti").select(*documents.columns)
