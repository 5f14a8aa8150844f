"""Passages that go round in circles: runs of words with a period, found with suffix trees.

A run is a stretch of words in which words one period apart are the same, and which no neighbouring
word continues. Ukkonen's algorithm builds the suffix trees of the words and of their reversal, and
an Euler tour of each tells in constant time how far two places agree, onwards or backwards. Every
run begins anew with a Lyndon word, so each place is tried with the longest Lyndon word that starts
there, for the alphabet and for its reverse: that word's length is the only period to try, and the
run around it follows from extending both ways.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitserve.llm.substrings import passage_hashes, word_hashes
from fitserve.llm.tokens import words

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))


class SuffixTree:
    """The suffix tree of a sequence of numbers from 1 to `largest`; an end mark, 0, is added."""

    def __init__(self, sequence: list[int], largest: int):
        text, size = [*sequence, 0], largest + 1
        n = len(text)
        # Node 0 is the root. The edge to a node reads text[start:stop], and `child` leads from node * size + number.
        start, stop, link, child = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for i, number in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * size + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i)
                    stop.append(n)
                    link.append(0)
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                else:
                    at = start[below]
                    span = stop[below] - at
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[at + length] == number:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    middle = len(start)
                    child[key] = middle
                    child[middle * size + number] = middle + 1
                    child[middle * size + text[at + length]] = below
                    start += (at, i)
                    stop += (at + length, n)
                    link += (0, 0)
                    start[below] = at + length
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(child, np.int64, len(child))
        self.start, self.stop = start, stop
        self.parents, self.numbers = np.divmod(keys, size)
        self.children = np.fromiter(child.values(), np.int64, len(child))

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and how much each shares with the one before it.

        The Euler tour passes the lowest common ancestor of two suffixes between their leaves, so
        only its highest point between neighbouring leaves is kept. With `reverse` larger numbers
        come first; a suffix still comes before those that continue it.
        """
        start, stop = self.start, self.stop
        rank = np.where(self.numbers == 0, -self.numbers.max() - 1, -self.numbers) if reverse else self.numbers
        order = np.lexsort((-rank, self.parents))  # the last child is taken from the stack first
        kids = self.children[order].tolist()
        first = np.searchsorted(self.parents[order], np.arange(len(start) + 1)).tolist()
        above = [0] * len(start)
        suffixes, shared, stack, low, back = [], [], [0], 0, False
        while stack:
            node = stack.pop()
            depth = above[node]
            if back:
                low, back = depth, False
            a, b = first[node], first[node + 1]
            if a == b:
                suffixes.append(start[node] - depth)
                shared.append(low)
                back = True
                continue
            depth += stop[node] - start[node]
            for kid in kids[a:b]:
                above[kid] = depth
                stack.append(kid)
        return np.array(suffixes), np.array(shared)


class CommonExtension:
    """How far two suffixes agree, from the tour of their tree, for many pairs at once."""

    def __init__(self, suffixes: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.lowest = [shared.astype(np.int32)]  # over 1, 2, 4, ... neighbours
        while 2 << len(self.lowest) - 1 <= len(shared):
            last, step = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            mine = level == k
            table = self.lowest[k]
            found[mine] = np.minimum(table[low[mine]], table[high[mine] - (1 << k)])
        return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each suffix, where the next one that comes before it in order starts: there its longest Lyndon word ends."""
    found, stack = [0] * len(rank), []
    for i in range(len(rank) - 1, -1, -1):
        here = rank[i]
        while stack and rank[stack[-1]] > here:
            stack.pop()
        found[i] = stack[-1] if stack else len(rank)
        stack.append(i)
    return np.array(found)


def find_runs(sequence: list[int], least: int) -> np.ndarray:
    """The runs of a sequence of numbers from 1 on as rows of start, length and period, in this order.

    A run has at least `least` members and lasts for two periods at least.
    """
    n, largest = len(sequence), max(sequence, default=0)
    if n < max(2, least):
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(sequence, largest)
    suffixes, shared = tree.tour()
    onwards = CommonExtension(suffixes, shared)
    backwards = CommonExtension(*SuffixTree(sequence[::-1], largest).tour())
    turned = np.empty(n + 1, np.int64)
    turned[tree.tour(reverse=True)[0]] = np.arange(n + 1)
    ends = np.concatenate([_next_smaller(rank[:-1].tolist()) for rank in (onwards.rank, turned)])
    starts = np.tile(np.arange(n), 2)
    starts, ends = starts[ends < n], ends[ends < n]
    period = ends - starts
    first = starts - backwards(n - starts, n - ends)
    length = ends + onwards(starts, ends) - first
    long = length >= np.maximum(least, 2 * period)
    return np.unique(np.column_stack([first, length, period])[long], axis=0)


def repeated_stretches(hashed: np.ndarray, phrase: int) -> list[tuple[int, int]]:
    """The stretches of words in which every word lies in a phrase that occurs twice."""
    hashes = passage_hashes(hashed, phrase)
    order = np.argsort(hashes)
    same = np.nonzero(np.diff(hashes[order]) == 0)[0]
    if not len(same):
        return []
    at = np.unique(order[np.concatenate([same, same + 1])])
    gaps = np.nonzero(np.diff(at) > phrase)[0]
    return list(zip(at[np.append(0, gaps + 1)].tolist(), (at[np.append(gaps, len(at) - 1)] + phrase).tolist()))


def text_runs(found: list[str], least: int = 12) -> np.ndarray:
    """The runs among the words of a text, as rows of start, length and period in this order.

    Of a run of `least` words or more, at least half as many neighbouring words come again one
    period later. So a run lies wholly in a stretch of repeated phrases of that length, and trees
    are only built for such stretches.
    """
    parts = [np.zeros((0, 3), np.int64)]
    for start, stop in repeated_stretches(word_hashes(found), max(1, (least + 1) // 2)):
        numbers: dict[str, int] = {}
        runs = find_runs([numbers.setdefault(w, len(numbers) + 1) for w in found[start:stop]], least)
        parts.append(runs + (start, 0, 0))
    return np.concatenate(parts)


def without_rounds(found: list[str], runs: np.ndarray) -> list[str]:
    """The words that no run covers after its first period."""
    edges = np.zeros(len(found) + 1, np.int64)
    start, length, period = runs.T
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return [found[i] for i in np.nonzero(np.cumsum(edges)[:-1] == 0)[0].tolist()]


def collapse_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """Replace `text` by its words without the later rounds of runs, and add `runs`.

    `runs` lists start (the number of a word, from 0), length and period, by start and then period.
    Words are what ASCII white space separates; those that stay are joined by single spaces. A null
    text counts as empty and has no runs. Each row is treated by itself, other columns stay, and one
    already called runs is replaced.
    """
    rest = [c for c in documents.columns if c not in ("text", "runs")]
    schema = T.StructType([*(documents.schema[c] for c in rest), T.StructField("text", T.StringType()), T.StructField("runs", RUNS)])

    def collapse(batches):
        for batch in batches:
            texts, runs = [], [np.zeros((0, 3), np.int64)]
            for text in batch.column("text").to_pylist():
                found = words(text or "")
                runs.append(text_runs(found, least))
                texts.append(" ".join(without_rounds(found, runs[-1]) if len(runs[-1]) else found))
            ends = pa.array(np.cumsum([len(x) for x in runs]), pa.int32())
            items = pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(runs).T)), ["start", "length", "period"])
            arrays = [*(batch.column(c) for c in rest), pa.array(texts, pa.string()), pa.ListArray.from_arrays(ends, items)]
            yield pa.RecordBatch.from_arrays(arrays, [*rest, "text", "runs"])

    return documents.select(*rest, "text").mapInArrow(collapse, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """doc_id, n_runs, the longest run (the first of equally long ones, then the one of smaller
    period) and digests of all runs and of the text without their later rounds."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents.select("doc_id", "text")).withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.col2")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.col3")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
