"""Groups of documents whose sets of word shingles are nearly equal.

An exact set similarity join by an inverted index. Each set lists its rarest
shingles, as many as it could lack in any partner. Two similar sets meet in the
list of their first common one, at positions that add up to no more than the
shingles in which they may differ; entries further down are skipped.

Lists of near copies would pair everything with everything. Instead, each list
compares its members with one pivot, the set that is most like the rest. What is
similar to the pivot has its place in the group from that answer. Only members
that the pivot turned down are compared with the others, and of those only the
ones that a bound on the difference, from 512 parity bits per set, leaves
possible.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesight.llm.tables import Workspace, connected

#: Counters of the frequency sketch, and how many travel together.
COUNTERS, CHUNK = 1 << 22, 1 << 16
#: 64-bit words of parity bits per set.
PARITY = 8


class Shingler:
    """Hashes of the ``size``-word shingles of UTF-8 texts, A-Z in lower case."""

    BASE = 6364136223846793005

    def __init__(self, size: int) -> None:
        self.size = size
        self.lower = np.arange(256, dtype=np.uint64)
        self.lower[65:91] += np.uint64(32)
        self.lower = _mix(self.lower + np.uint64(1)) | np.uint64(1)
        self.power = self.inverse = np.ones(1, np.uint64)

    def _words(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words ``data[begin:end]`` from running sums over the text."""
        if len(data) > len(self.power):
            room = 1 << len(data).bit_length()
            tables = [np.full(room, b, np.uint64) for b in (self.BASE, pow(self.BASE, -1, 1 << 64))]
            for table in tables:
                table[0] = 1
            self.power, self.inverse = [np.multiply.accumulate(t) for t in tables]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.lower[data] * self.power[: len(data)], out=sums[1:])
        return (sums[end] - sums[begin]) * self.inverse[begin]

    def __call__(self, text: pa.Scalar) -> np.ndarray:
        """Sorted distinct hashes; fewer words than a shingle count as one, and no words have none."""
        data = np.frombuffer(text.as_buffer() or b"", np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[::2], edges[1::2]
        if not len(begin):
            return np.empty(0, np.uint64)
        # Long texts go in groups of words, which bounds the tables.
        cuts = np.flatnonzero(np.diff(begin >> 20, prepend=-1))
        parts = [self._words(data[begin[i] : end[j - 1]], begin[i:j] - begin[i], end[i:j] - begin[i]) for i, j in zip(cuts, [*cuts[1:], len(begin)])]
        words = _mix(np.concatenate(parts))
        count = max(1, len(words) - self.size + 1)
        out = np.zeros(count, np.uint64)
        for i in range(min(self.size, len(words))):
            out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count])
        return np.unique(out)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _set_key(shingles: np.ndarray, which: int) -> int:
    return int(_mix(shingles + np.uint64(which)).sum(dtype=np.uint64).view(np.int64))


def _frequency_ranks(work: Workspace, texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each counter are, on a logarithmic scale.

    The order of shingles only has to be the same for all sets, so counters of
    a fixed number, shared by shingles of equal hash, are enough for any corpus.
    """
    chunks = COUNTERS // CHUNK

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, shingles = np.zeros(COUNTERS, np.int32), Shingler(size)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                found = [shingles(t) for t in batch["text"][i : i + 256]]
                np.add.at(total, (np.concatenate(found) % np.uint64(COUNTERS)).astype(np.int64), 1)
        blobs = [zlib.compress(x.tobytes(), 1) for x in total.reshape(chunks, CHUNK)]
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(chunks), pa.int32()), "counts": pa.array(blobs, pa.binary())})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, blob in zip(batch["chunk"], batch["counts"]):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(zlib.decompress(blob), np.int32).astype(np.int64)
        ranks = [np.minimum(255, 4 * np.log2(1 + x)).astype(np.uint8).tobytes() for x in total.values()]
        yield pd.DataFrame({"chunk": list(total), "ranks": ranks})

    counted = texts.select("text").mapInArrow(count, "chunk int, counts binary")
    found = counted.repartition(chunks, "chunk").mapInPandas(add, "chunk int, ranks binary").toPandas()
    ranks = np.zeros((chunks, CHUNK), np.uint8)
    for chunk, blob in zip(found["chunk"], found["ranks"]):
        ranks[chunk] = np.frombuffer(blob, np.uint8)
    return ranks.reshape(-1)


def text_key(text: Column) -> Column:
    """Tells apart the texts of rows that share an id; null counts as empty."""
    return F.xxhash64(F.coalesce(F.encode(text, "UTF-8"), F.lit(b"")))


def similar_documents(work: Workspace, documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, text_key``.

    Documents are linked when ``100 * intersection >= percent * union`` holds
    for their sets of distinct ``shingle``-word shingles, and a component is
    what links connect; its smallest ``doc_id`` names it. Documents without
    words or text are alone. Rows with a null ``doc_id`` neither link nor get a
    component. Rows that share an id are judged each by its own text, of which
    ``text_key`` is the hash (see :func:`text_key`).
    """
    text = F.encode("text", "UTF-8")
    texts = documents.select("doc_id", F.coalesce(text, F.lit(b"")).alias("text"), text_key(F.col("text")).alias("text_key"))
    ranks = work.spark.sparkContext.broadcast(_frequency_ranks(work, texts, shingle))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, shingles = ranks.value, Shingler(shingle)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                some = batch.slice(i, 256)
                rows = []
                for value in some["text"]:
                    s = shingles(value)
                    common = rank[(s % np.uint64(COUNTERS)).astype(np.int64)]
                    # Of n shingles a partner shares at least percent, rounded up.
                    prefix = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    order = np.lexsort((s, common))[:prefix]
                    flips = np.bincount((s >> np.uint64(40)).astype(np.int64) % (64 * PARITY), minlength=64 * PARITY) & 1
                    key = [_set_key(s, k) for k in (1, 2)]
                    centre = float(common.mean()) if prefix else 0.0
                    rows.append((len(s), *key, centre, s[order].view(np.int64), np.packbits(flips.astype(np.uint8)).view(np.int64)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())))]
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["text_key"], *columns], ["doc_id", "text_key", "n", "key1", "key2", "centre", "prefix", "parity"])

    schema = "doc_id long, text_key long, n long, key1 long, key2 long, centre double, prefix array<long>, parity array<long>"
    profiles = work.save(texts.mapInArrow(profile, schema), "profiles")

    # Equal sets have equal answers: the smallest id stands for all of them.
    keys = ["key1", "key2", "n"]
    named = profiles.where("n > 0 and doc_id is not null")
    about = F.min_by(F.struct("centre", "prefix", "parity"), "doc_id").alias("about")
    sets = named.groupBy(*keys).agg(F.min("doc_id").alias("set"), about)
    # Two texts may share a document id, so sets have names of their own.
    sets = work.save(sets.select(F.xxhash64(*keys).alias("id"), *keys, "set", "about.*"), "sets")

    entries = sets.select("id", "n", "centre", F.posexplode("prefix").alias("at", "token"))
    # The pivot's shingles are the most common on average: it has few edits of its own.
    pivot = F.max(F.struct("centre", "id", "n", "at")).alias("pivot")
    pivots = entries.groupBy("token").agg(F.count(F.lit(1)).alias("members"), pivot).where("members > 1")
    pivots = pivots.select("token", "members", F.col("pivot.id").alias("pivot"), F.col("pivot.n").alias("pivot_n"), F.col("pivot.at").alias("pivot_at"))
    lists = work.save(entries.drop("centre").join(pivots, "token").where("id <> pivot"), "lists")

    info = sets.select("id", "n", "parity")
    side = lambda name: info.select(*[F.col(c).alias(f"{name}_{c}" if c != "id" else name) for c in info.columns])

    def may_differ(a: str, b: str) -> Column:
        """The most shingles that only one of two similar sets has."""
        return F.floor((100 - percent) * (F.col(f"{a}_n") + F.col(f"{b}_n")) / (100 + percent))

    def within_reach(a: str, b: str) -> Column:
        """Whether sizes and positions in a list allow that its shingle is the first common one of a similar pair."""
        most = may_differ(a, b)
        return (F.abs(F.col(f"{a}_n") - F.col(f"{b}_n")) <= most) & (F.col(f"{a}_at") + F.col(f"{b}_at") <= most)

    def possible(a: str, b: str) -> Column:
        flips = [F.bit_count(F.col(f"{a}_parity")[i].bitwiseXOR(F.col(f"{b}_parity")[i])) for i in range(PARITY)]
        return sum(flips[1:], flips[0]) <= may_differ(a, b)

    asked = lists.select(F.col("id").alias("a"), F.col("n").alias("a_n"), F.col("at").alias("a_at"), F.col("pivot").alias("b"), F.col("pivot_n").alias("b_n"), F.col("pivot_at").alias("b_at"))
    asked = asked.where(within_reach("a", "b")).select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
    candidates = work.save(asked.where(possible("a", "b")).select("a", "b"), "candidates")
    by_pivot = lambda pairs: pairs.select(F.col("a").alias("id"), F.col("b").alias("pivot"))
    # Where a list has a single member beside its pivot, that is answered.
    crowded = lists.where("members > 2").select("token", "id", "n", "at", "pivot")

    def among_lists(first: DataFrame, second: DataFrame, name: str) -> DataFrame:
        """Possible pairs of one of ``first`` and one of ``second`` in the same list."""
        x, y = [m.join(info.select("id", "parity"), "id").select("token", *[F.col(c).alias(n if c == "id" else f"{n}_{c}") for c in ("id", "n", "at", "parity")]) for m, n in ((first, "a"), (second, "b"))]
        pairs = x.join(y, "token").where((F.col("a") != F.col("b")) & within_reach("a", "b") & possible("a", "b"))
        return work.save(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), name)

    turned_down = crowded.join(by_pivot(candidates), ["id", "pivot"], "left_anti")
    missed = among_lists(turned_down, crowded, "missed")

    # The full sets of all that may be linked, read from the texts once.
    wanted = candidates.union(missed)
    wanted = wanted.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = wanted.join(sets.select("id", "key1", F.col("set").alias("doc_id")), "id")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(shingle)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                some = batch.slice(i, 256)
                found = [(id, shingles(t), key) for id, key, t in zip(some["id"].to_pylist(), some["key1"].to_pylist(), some["text"])]
                # An id may also belong to other texts.
                found = [(id, s.view(np.int64)) for id, s, key in found if _set_key(s, 1) == key]
                columns = [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "shingles"])

    members = texts.join(wanted, "doc_id").select("id", "key1", "text").mapInArrow(full, "id long, shingles array<long>")
    members = work.save(members, "members")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs with whether they are similar, from their full sets."""
        left = members.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        right = members.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        common = F.size(F.array_intersect("x", "y"))
        similar = 100 * common >= percent * (F.size("x") + F.size("y") - common)
        return work.save(pairs.join(left, "a").join(right, "b").select("a", "b", similar.alias("linked")), name)

    answers = linked(candidates, "answers")
    unlike = crowded.join(by_pivot(answers.where("not linked")), ["id", "pivot"], "left_semi")
    near_misses = among_lists(unlike, crowded.join(by_pivot(candidates), ["id", "pivot"], "left_semi"), "near_misses")
    links = answers.union(linked(missed.union(near_misses).distinct(), "late_answers")).where("linked").select("a", "b")

    groups = connected(work, links)
    names = groups.join(sets.select("id", "set"), F.col("node") == F.col("id")).groupBy("component").agg(F.min("set").alias("name"))
    named = groups.join(names, "component").select("node", "name")
    found = profiles.join(sets.select(*keys, "id", "set"), keys, "left").join(named, F.col("id") == F.col("node"), "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("name", "set", "doc_id").alias("component_id"), "text_key")
