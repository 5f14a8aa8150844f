"""Near-duplicate documents by word overlap: HyperMinHash sketches, banded, then checked on full sets.

A document's set holds its distinct shingles. Its sketch deals the shingles' hashes to buckets and
keeps of each bucket's smallest hash the number of leading zeros and a few bits after them, so two
sets agree in a bucket about as often as the share of shingles they have in common. Documents that
agree in a whole band of buckets are candidates; those whose estimated similarity, less chance
agreements, comes near the limit are compared on their full sets.

Many near copies can share a band. So in a large band one member is compared with all others first,
and what that leaves apart is compared within tasks, which only hand on the links that join something.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitserve.llm.components import smallest_reachable
from fitserve.llm.substrings import passage_hashes, word_hashes
from fitserve.llm.tokens import words
from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir

_BAND, _BANDS = 5, 36
_BUCKETS = _BAND * _BANDS
_MANTISSA = 8
_ROUNDS = 4  # how often a short text's shingles are dealt anew while buckets are empty
_FEW = 9  # members of a band that are compared pair by pair


def _mixed(hashes: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """New hashes, as if drawn anew for each salt."""
    found = hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(salt + 1, np.uint64)
    found = (found ^ (found >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    found = (found ^ (found >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return found ^ (found >> np.uint64(31))


def shingle_set(text: str, shingle: int = 4) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles.

    A-Z count as a-z; words are what ASCII white space separates. A text of fewer words than a
    shingle has one shingle, all of it, and a text without words has none.
    """
    found = words(text.encode().lower().decode())  # on bytes, this only touches ASCII
    hashed = word_hashes(found)
    return np.unique(passage_hashes(hashed, max(1, min(shingle, len(found)))))


def _registers(drawn: np.ndarray, turn: int) -> np.ndarray:
    """The round, the leading zeros and the bits after the first one of each hash, in 16 bits; never 0."""
    fraction, exponent = np.frexp(drawn.astype(np.float64))
    zeros = np.minimum(64 - exponent, 31)
    return (turn + 1 << 13 | zeros << _MANTISSA | (fraction * (2 << _MANTISSA)).astype(np.int64) % (1 << _MANTISSA)).astype(np.uint16)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set; no set may be empty.

    Buckets that got no shingle take part in the next round, and those still empty after all rounds
    choose among all shingles. An earlier round always comes before a later one, so sets of
    different sizes stay comparable.
    """
    found = np.zeros((len(sets), _BUCKETS), np.uint16)
    sizes = np.array([len(x) for x in sets])
    hashes, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    none = np.iinfo(np.uint64).max
    for turn in range(_ROUNDS):
        drawn = _mixed(hashes, turn)
        least = np.full(found.size, none)
        np.minimum.at(least, rows * _BUCKETS + (drawn % np.uint64(_BUCKETS)).astype(np.int64), drawn)
        new = (found.ravel() == 0) & (least != none)
        found.ravel()[new] = _registers(least[new], turn)
        waiting = (found == 0).any(axis=1)[rows]
        hashes, rows = hashes[waiting], rows[waiting]
    for row in np.unique(rows).tolist():
        empty = np.nonzero(found[row] == 0)[0]
        found[row, empty] = _registers(_mixed(sets[row], _ROUNDS + empty[:, None]).min(axis=1), _ROUNDS)
    return found


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key for each band of each row; keys of different bands never mean agreement."""
    bands = registers.reshape(len(registers), _BANDS, _BAND).astype(np.uint64)
    number = np.arange(_BANDS)
    packed = bands[:, :, 0] | bands[:, :, 1] << np.uint64(16) | bands[:, :, 2] << np.uint64(32) | bands[:, :, 3] << np.uint64(48)
    return _mixed(packed, number) ^ _mixed(bands[:, :, 4], number + _BANDS)


def estimate(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """The similarity of sets from their registers.

    Different hashes can share a register. For sets of m and n shingles that happens in about
    ln(2) * m * n / (m + n)**2 / 2**8 of the buckets, which is taken off again.
    """
    chance = math.log(2) * sizes_a * sizes_b / (sizes_a + sizes_b) ** 2 / (1 << _MANTISSA)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketch_documents(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id, number of distinct shingles, a 128-bit digest of their set in two longs, and registers (null if empty)."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = [shingle_set(x or "", shingle) for x in part.column("text").to_pylist()]
                digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(x.tobytes()) for x in sets), np.int64).reshape(-1, 2)
                filled = [x for x in sets if len(x)]
                registers = iter(sketches(filled) if filled else ())
                rows = pa.array([next(registers).tobytes() if len(x) else None for x in sets], pa.binary())
                sizes = pa.array([len(x) for x in sets], pa.int64())
                arrays = [part.column("doc_id"), sizes, pa.array(digests[:, 0]), pa.array(digests[:, 1]), rows]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "d1", "d2", "registers"])

    given = documents.select(F.col("doc_id").cast("long"), "text")
    return given.mapInArrow(run, "doc_id long, n_shingles long, d1 long, d2 long, registers binary")


def _full_sets(documents: DataFrame, shingle: int) -> DataFrame:
    """The digest and the shingles of each text."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                sets = [shingle_set(x or "", shingle) for x in batch.slice(at, 512).column("text").to_pylist()]
                digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(x.tobytes()) for x in sets), np.int64).reshape(-1, 2)
                ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(digests[:, 0]), pa.array(digests[:, 1]), lists], ["d1", "d2", "shingles"])

    return documents.select("text").mapInArrow(run, "d1 long, d2 long, shingles array<long>")


def _registers_of(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _BUCKETS)


def _bands(groups: DataFrame) -> DataFrame:
    """A row of key, node and n_shingles for each band of each group's registers."""

    def run(batches):
        for batch in batches:
            keys = band_keys(_registers_of(batch.column("registers")))
            nodes, sizes = (pa.array(np.repeat(batch.column(c).to_numpy(), _BANDS)) for c in ("node", "n_shingles"))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), nodes, sizes], ["key", "node", "n_shingles"])

    return groups.select("node", "n_shingles", "registers").mapInArrow(run, "key long, node long, n_shingles long")


def _ends(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Join `columns` of the nodes a and b to each pair, named after them."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
    return pairs


def _similar(pairs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, slack: float) -> DataFrame:
    """The pairs that are similar enough: first by their registers, with `slack` standard deviations to spare, then on full sets."""
    limit = percent / 100
    least = limit - slack * math.sqrt(limit * (1 - limit) / _BUCKETS)

    def sift(batches):
        for batch in batches:
            a, b = (_registers_of(batch.column(f"registers_{end}")) for end in "ab")
            sizes = [batch.column(f"n_shingles_{end}").to_numpy().astype(float) for end in "ab"]
            yield batch.select(["a", "b", "n_shingles_a", "n_shingles_b"]).filter(pa.array(estimate(a, b, *sizes) >= least))

    sizes = "100 * least(n_shingles_a, n_shingles_b) >= {0} * greatest(n_shingles_a, n_shingles_b)".format(percent)
    near = _ends(pairs, groups, "n_shingles", "registers").where(sizes)
    near = near.mapInArrow(sift, "a long, b long, n_shingles_a long, n_shingles_b long")
    both = _ends(near, sets, "shingles").withColumn("both", F.size(F.array_intersect("shingles_a", "shingles_b")))
    return both.where(100 * F.col("both") >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b") - F.col("both"))).select("a", "b")


def _first_pairs(members: DataFrame) -> DataFrame:
    """All pairs of a small band, and in a large one its first member with all others, in an order that all bands share."""
    order = Window.partitionBy("key").orderBy(F.xxhash64("node"), "node")
    pivots = members.withColumn("_nth", F.row_number().over(order)).where((F.col("_nth") == 1) | (F.col("_nth") < F.col("n")) & (F.col("n") <= _FEW))
    pairs = members.join(pivots.select("key", F.col("node").alias("other")), "key").where("node != other")
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def join_apart(band: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join the components of a band's members as far as similar members allow, one for each joining.

    `band` has node, root (the component so far) and shingles.
    """
    nodes, sizes = band["node"].to_numpy(), band["shingles"].map(len).to_numpy()
    label = np.unique(band["root"], return_inverse=True)[1]
    codes = np.unique(np.concatenate(band["shingles"].to_list()), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    present = np.zeros(codes.max() + 1, np.int32)
    links = []
    for i in np.nonzero(label != np.bincount(label).argmax())[0].tolist():
        mine = codes[starts[i] : starts[i] + sizes[i]]
        present[mine] = 1
        both = np.add.reduceat(present[codes], starts)
        present[mine] = 0
        similar = np.nonzero((100 * both >= percent * (sizes + sizes[i] - both)) & (label != label[i]))[0]
        for j in similar[np.unique(label[similar], return_index=True)[1]].tolist():
            links.append((nodes[i], nodes[j]))
            label[label == label[j]] = label[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _last_links(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int, part_shingles: int) -> DataFrame:
    """Links between components that share a large band.

    A band whose sets have more than `part_shingles` members together is dealt to parts, and each
    task gets two of these.
    """
    labelled = members.where(F.col("n") > _FEW).join(roots.withColumnRenamed("id", "node"), "node", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "node"))
    mixed = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    parts = F.ceil(F.col("total") / part_shingles).cast("int")
    live = labelled.join(mixed, "key").withColumn("mine", F.pmod(F.xxhash64("node"), parts).cast("int"))
    live = live.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    live = live.select("key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "node", "root")
    return live.join(sets, "node").groupBy("key", "i", "j").applyInPandas(lambda band: join_apart(band, percent), "a long, b long")


def link_similar(documents: DataFrame, shingle: int = 4, percent: int = 80, slack: float = 5.0, part_shingles: int = 1 << 22) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if at least `percent` of the distinct shingles of both together are in both;
    component_id is the smallest doc_id reachable over links, and kept marks the document that has
    it. Empty texts and null ones have no shingles and link nothing. Rows without doc_id link
    nothing, have no component_id and are kept. Rows that share a doc_id are compared each by its text.

    Equal sets are compared once. A linked pair of 80 percent shares a band but for one in a million.
    A task compares sets of at most 2 * `part_shingles` members together, or two longer ones.
    """
    spark = documents.sparkSession
    prints = write_table(_sketch_documents(documents, shingle), new_run_dir(spark, "sketches"))
    groups = prints.where("doc_id is not null and n_shingles > 0").groupBy("d1", "d2", "n_shingles")
    groups = groups.agg(F.min("doc_id").alias("first_id"), F.first("registers").alias("registers")).withColumn("node", F.monotonically_increasing_id())
    groups = write_table(groups, new_run_dir(spark, "distinct-sets"))
    bands = _bands(groups)
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total")).where("n > 1")
    members = write_table(bands.join(shared, "key"), new_run_dir(spark, "shared-bands"))
    wanted = groups.join(members.select("node").distinct(), "node", "left_semi")
    texts = documents.join(wanted.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = _full_sets(texts, shingle).groupBy("d1", "d2").agg(F.first("shingles").alias("shingles"))
    sets = write_table(wanted.select("d1", "d2", "node").join(sets, ["d1", "d2"]).select("node", "shingles"), new_run_dir(spark, "full-sets"))
    links = write_table(_similar(_first_pairs(members), groups, sets, percent, slack), new_run_dir(spark, "similar-pairs"))
    last = _last_links(members, smallest_reachable(links), sets, percent, part_shingles)
    roots = smallest_reachable(links.unionByName(write_table(last, new_run_dir(spark, "last-links"))))
    placed = groups.join(roots.withColumnRenamed("id", "node"), "node", "left").select("d1", "d2", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = write_table(placed.join(smallest, "root").select("d1", "d2", "component_id"), new_run_dir(spark, "components"))
    found = prints.select("doc_id", "n_shingles", "d1", "d2").join(placed, ["d1", "d2"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
