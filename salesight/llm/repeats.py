"""Removing long byte strings that occur more than once in a corpus.

Every position of every text starts a suffix. Ordering them all to the
threshold length by radix passes would group equal strings, but the passes only
need the suffixes that are still tied. So the first digit of a window is the
string at its anchor: of all ``DIGIT``-byte strings inside the window, the one
with the least hash. Neighbouring windows share anchors, and equal windows have
equal ones, which leaves one row for dozens of suffixes. Windows whose anchor
string occurs once drop out. The next digit is all that a window with this
anchor can reach; where that is tied, every window in reach is repeated. Only
what remains, mostly near the ends of repeated passages, is ordered window by
window in the last pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.llm.tables import Workspace

#: Long texts are hashed in pieces of this many window starts; a power of two.
PIECE = 1 << 17


class Windows:
    """Hashes of the windows of one text and the anchors that they share."""

    def __init__(self, length: int, digit: int) -> None:
        self.length, self.digit = length, digit
        self.room = PIECE + 2 * length
        rng = np.random.default_rng(20240229)
        self.byte = rng.integers(0, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        factors = [6364136223846793005, 3935559000370003845]
        self.power = [self._powers(b) for b in factors]
        self.inverse = [self._powers(pow(b, -1, 1 << 64)) for b in factors]

    def _powers(self, base: int) -> np.ndarray:
        out = np.full(self.room + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    @staticmethod
    def _mix(h: np.ndarray) -> np.ndarray:
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return h ^ (h >> np.uint64(29))

    def _sums(self, data: np.ndarray, which: int) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte[which][data] * self.power[which][: len(data)], out=out[1:])
        return out

    def _hash(self, sums: np.ndarray, which: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the strings ``data[begin:end]``, from running sums."""
        return self._mix((sums[end] - sums[begin]) * self.inverse[which][begin])

    def pieces(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The text in overlapping pieces, each with its offset; together they hold every window once."""
        for at in range(0, len(data) - self.length + 1, PIECE):
            yield at, data[at : at + PIECE + self.length - 1]

    def anchors(self, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, its hash, and first and last start of the windows that share it."""
        sums = self._sums(piece, 0)
        n = len(piece) - self.digit + 1
        hashes = self._mix((sums[self.digit :] - sums[:n]) * self.inverse[0][:n])
        low = np.uint64((1 << 18) - 1)
        # The position breaks ties to the left and is read back from the minimum.
        least = (hashes & ~low) | np.arange(n, dtype=np.uint64)
        inside, width = self.length - self.digit + 1, 1
        starts = len(piece) - self.length + 1
        while 2 * width <= inside:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < inside:
            least = np.minimum(least[:starts], least[inside - width : inside - width + starts])
        anchor = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        return anchor[first], hashes[anchor[first]], first, np.append(first[1:], starts) - 1

    def reach(self, data: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that windows holding the anchor string at ``anchors`` can cover."""
        return np.maximum(0, anchors + self.digit - self.length), np.minimum(len(data), anchors + self.length)

    def reach_hashes(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Hash of all bytes in reach of each anchor, and of where the anchor lies in them."""
        out = np.empty(len(anchors), np.uint64)
        begin, end = self.reach(data, anchors)
        for at in np.unique(begin // PIECE):
            some = begin // PIECE == at
            base = int(at) * PIECE
            sums = self._sums(data[base : base + self.room], 0)
            out[some] = self._hash(sums, 0, begin[some] - base, end[some] - base)
        return self._mix(out + ((anchors - begin) * 4096 + (end - anchors)).astype(np.uint64))

    def window_hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes of whole windows, by another function than that of the anchors."""
        out = np.empty(len(starts), np.uint64)
        for at in np.unique(starts // PIECE):
            some = starts // PIECE == at
            base = int(at) * PIECE
            sums = self._sums(data[base : base + self.room], 1)
            out[some] = self._hash(sums, 1, starts[some] - base, starts[some] - base + self.length)
        return out


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def _merged(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching ranges as one each, in order."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    first = np.append(True, begin[1:] > end[:-1])
    return begin[first], end[np.append(first[1:], True)]


def _tied(work: Workspace, rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs more than once.

    The keys are counted and stored first. That leaves a plain join, in which
    Spark splits the rows of a frequent key over several tasks.
    """
    several = work.save(rows.groupBy(key).count().where("count > 1").select(key), f"several_{key}")
    return rows.join(several, key, "left_semi")


def remove_repeats(work: Workspace, documents: DataFrame, length: int = 400, digit: int = 256) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, kept`` (binary) and the ``spans`` removed from its UTF-8 bytes.

    A byte goes when any ``length`` bytes that cover it also start anywhere
    else, in the same document or another; all copies go, and all strings are
    judged on the input. Null and shorter texts stay whole. Rows with equal ids
    are documents of their own. Strings count as equal when their 64-bit hashes
    agree.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    # Equal texts under an id share all decisions, so the key may be common to them.
    texts = documents.select("doc_id", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), text).alias("key"), text.alias("text"))

    def first_digit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length, digit)
        for batch in batches:
            for i in range(0, batch.num_rows, 128):
                some = batch.slice(i, 128)
                keys, places, digits, reaches = [], [], [], []
                for key, value in zip(some["key"].to_numpy(), some["text"]):
                    data, last = _bytes(value), -1
                    for base, piece in windows.pieces(data):
                        anchor, hashes, _, _ = windows.anchors(piece)
                        new = anchor + base > last  # the piece before may have ended with the first one
                        anchor, hashes = anchor[new] + base, hashes[new]
                        last = max(last, *anchor[-1:])
                        keys.append(np.full(len(anchor), key))
                        places.append(anchor)
                        digits.append(hashes)
                        reaches.append(windows.reach_hashes(data, anchor))
                if keys:
                    columns = [np.concatenate(x) for x in (keys, places, digits, reaches)]
                    yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["key", "anchor", "digit", "reach"])

    anchors = work.save(texts.select("key", "text").mapInArrow(first_digit, "key long, anchor long, digit long, reach long"), "anchors")
    tied = work.save(_tied(work, anchors, "digit"), "tied")
    work.drop("anchors")

    # One row stands for all equal reaches. Its windows are only needed where a reach of its digit is untied.
    place = F.struct("key", "anchor")
    reaches = tied.groupBy("digit", "reach").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("at"))
    reaches = work.save(reaches, "reaches")
    open_digits = reaches.groupBy("digit").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least")).where("kinds > 1 and least = 1")
    # Stored, so that the join is a plain one and Spark can split the rows of a frequent digit.
    open_digits = work.save(open_digits.select("digit"), "open_digits")
    probes = reaches.join(open_digits, "digit", "left_semi")
    probes = probes.select("at.key", "at.anchor", F.when(F.col("copies") > 1, 2).otherwise(1).alias("state"))
    whole = tied.join(reaches.where("copies > 1").select("digit", "reach"), ["digit", "reach"], "left_semi")
    marks = whole.select("key", "anchor", F.lit(0).alias("state")).union(probes)
    # A document's anchors are bounded by its length.
    marks = marks.groupBy("key").agg(F.collect_list(F.struct("anchor", "state")).alias("marks"))

    def last_digit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length, digit)
        for batch in batches:
            for i in range(batch.num_rows):
                data, found = _bytes(batch["text"][i]), batch["marks"][i].values
                anchor, state = found.field("anchor").to_numpy(), found.field("state").to_numpy()
                begin, end = _merged(*windows.reach(data, anchor[state == 0])) if (state == 0).any() else (np.empty(0, np.int64),) * 2
                starts, single = [], []
                asked = dict(zip(anchor[state > 0].tolist(), state[state > 0].tolist()))
                if asked:
                    for base, piece in windows.pieces(data):
                        at, _, first, last = windows.anchors(piece)
                        for k in np.flatnonzero(np.isin(at + base, list(asked))):
                            own = np.arange(first[k], last[k] + 1) + base
                            starts.append(own)
                            single.append(np.full(len(own), asked[int(at[k] + base)] == 1))
                at = np.concatenate(starts) if starts else np.empty(0, np.int64)
                columns = [
                    batch["key"].slice(i, 1),
                    pa.array([begin], pa.list_(pa.int64())),
                    pa.array([end], pa.list_(pa.int64())),
                    pa.array([at], pa.list_(pa.int64())),
                    pa.array([windows.window_hashes(data, at).view(np.int64)], pa.list_(pa.int64())),
                    pa.array([np.concatenate(single) if single else np.empty(0, bool)], pa.list_(pa.bool_())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "begin", "end", "start", "window", "single"])

    schema = "key long, begin array<long>, end array<long>, start array<long>, window array<long>, single array<boolean>"
    looked = work.save(texts.select("key", "text").join(marks, "key").mapInArrow(last_digit, schema), "windows")

    rows = looked.select("key", F.explode(F.arrays_zip("start", "window", "single")).alias("w")).select("key", "w.*")
    several = rows.groupBy("window").agg(F.sum(F.when(F.col("single"), 1).otherwise(2)).alias("copies")).where("copies > 1").select("window")
    ends = rows.where("single").join(several, "window", "left_semi")
    ends = ends.groupBy("key").agg(F.collect_list("start").alias("starts"))
    spans = looked.select("key", "begin", "end").join(ends, "key", "left")
    # Equal rows have one key and equal spans.
    spans = spans.where(F.col("starts").isNotNull() | (F.size("begin") > 0)).dropDuplicates(["key"])
    spans = work.save(spans, "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 128):
                some = batch.slice(i, 128)
                kept, spans = [], []
                for text, begin, end, starts in zip(some["text"], some["begin"], some["end"], some["starts"]):
                    data = _bytes(text)
                    lists = [np.empty(0, np.int64) if x.values is None else x.values.to_numpy() for x in (begin, end, starts)]
                    begins, ends = np.append(lists[0], lists[2]), np.append(lists[1], lists[2] + length)
                    if len(begins):
                        begins, ends = _merged(begins, ends)
                    edge = np.zeros(len(data) + 1, np.int8)
                    edge[begins] += 1
                    edge[ends] -= 1
                    kept.append(data[np.cumsum(edge[:-1], dtype=np.int8) == 0].tobytes())
                    spans.append([{"begin": b, "end": e} for b, e in zip(begins.tolist(), ends.tolist())])
                columns = [some["doc_id"], pa.array([len(t.as_buffer() or b"") for t in some["text"]], pa.int64()), pa.array(kept, pa.binary())]
                columns.append(pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "kept", "spans"])

    final = texts.join(spans, "key", "left").select("doc_id", "text", "begin", "end", "starts")
    return final.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, spans array<struct<begin:long,end:long>>")
