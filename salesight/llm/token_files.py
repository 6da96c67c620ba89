"""Token ids of documents as Huffman-coded files that can be decoded from any checkpoint.

A file set is a Parquet dataset. Each row is a segment: whole documents in
ascending ``doc_id`` order, coded as one bit stream. Columns:

* ``part, segment``: the order of segments in the set
* ``doc_ids, lengths``: the documents and their numbers of ids
* ``checkpoints``: bit offset of every ``BLOCK``-th id, so that blocks decode independently
* ``payload``: the codes, most significant bit first, as big-endian 64-bit words

The canonical code follows from the code lengths alone, which lie beside the
segments as ``(id, length)``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesight.llm.tables import Workspace

#: Ids from one checkpoint to the next.
BLOCK = 512
#: Longest code in bits; decoding looks codes up in a table of two to this power.
LONGEST = 18
#: Ids after which a segment ends with the current document.
SEGMENT_IDS = 1 << 18

#: Texts that tell whether a tokenizer lower-cases, drops white space and splits words from marks.
PROBES = ["Two words", " Naïve, l'ÉTÉ...\n\tb2b!? (a)  end ", "漢字, x_y"]

#: Latin letters whose lower case is one letter, then ASCII punctuation.
PLAIN_WORD = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"


def byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte: itself if printable, else the next from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal prefix code lengths of at most ``longest`` bits, 0 for what never occurs, by the package-merge method."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids can't have codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.float64)
    # Per level, from the longest codes on: which entries of the merged list are single coins.
    levels, packages = [], np.empty(0)
    for _ in range(longest):
        merged = np.concatenate([coins, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(coins))
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(coins) - 2
    for single in reversed(levels):
        coins_taken = int(single[:take].sum())
        lengths[order[:coins_taken]] += 1
        take = 2 * (take - coins_taken)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each id: codes count up by length, then by id."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        sizes = lengths[order].astype(np.uint64)
        # Codes as fractions of the code space, in units of the longest code.
        unit = np.uint64(1) << (np.uint64(LONGEST) - sizes)
        codes[order] = (np.cumsum(unit) - unit) >> (np.uint64(LONGEST) - sizes)
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Checkpoints and bit stream of ``ids``."""
    size, code = lengths[ids].astype(np.uint64), codes[ids]
    if len(ids) % 2:
        size, code = np.append(size, np.uint64(0)), np.append(code, np.uint64(0))
    # Two neighbours fit into a word, which halves what has to be placed.
    code = (code[::2] << size[1::2]) | code[1::2]
    size = (size[::2] + size[1::2]).astype(np.int64)
    end = np.cumsum(size)
    begin = end - size
    bits = int(end[-1]) if len(end) else 0
    words = np.zeros(bits // 64 + 2, np.uint64)
    if len(ids):
        word, room = begin >> 6, 64 - (begin & 63)
        fits = room >= size
        high = np.where(fits, code << np.where(fits, room - size, 0).astype(np.uint64), code >> np.where(fits, 0, size - room).astype(np.uint64))
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[starts]] = np.bitwise_or.reduceat(high, starts)
        over = ~fits
        words[word[over] + 1] |= code[over] << (64 - (size - room)[over]).astype(np.uint64)
    return begin[:: BLOCK // 2], words.astype(">u8").tobytes()


def decoding_table(lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for every value that the next ``LONGEST`` bits can have."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spread = np.repeat(order, 1 << (LONGEST - lengths[order].astype(np.int64)))
    ids = np.zeros(1 << LONGEST, np.uint32)
    ids[: len(spread)] = spread
    return ids, lengths[ids].astype(np.uint64)


def decode(count: int, checkpoints: np.ndarray, payload: bytes, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``count`` ids of a bit stream. All blocks advance together, one id at a time."""
    ids, sizes = table
    words = np.frombuffer(payload, ">u8").astype(np.uint64)
    at = np.array(checkpoints, np.uint64)
    out = np.zeros((BLOCK, len(at)), np.uint32)
    for i in range(min(BLOCK, count)):
        if i % (64 // LONGEST) == 0:  # so many codes lie in 64 bits at least
            # The last block may be shorter: what is read past the end is cut off below.
            word, shift = np.minimum((at >> np.uint64(6)).view(np.int64), len(words) - 2), at & np.uint64(63)
            # Two shifts, as one by 64 bits is undefined.
            window = (words[word] << shift) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - shift))
        seen = (window >> np.uint64(64 - LONGEST)).view(np.int64)
        out[i] = ids[seen]
        size = sizes[seen]
        window <<= size
        at += size
    return out.T.reshape(-1)[:count]


def id_type(vocabulary: str, end_id: int) -> str:
    """The narrowest numpy type for all ids of the vocabulary and the end id."""
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def word_encoder(vocabulary: str, dtype: str, most_cached: int = 400_000) -> Callable[[pa.StringArray], list[bytes]]:
    """A function from texts to their ids as integers of type ``dtype``.

    It is for byte-level tokenizers that lower-case, drop white space and split
    words from marks. White space always separates their tokens, so each
    distinct word of the texts is encoded once. Plain letters and the marks after
    them are a piece each, which go straight to the tokenizer's model; all other
    words take its whole way. Under a tokenizer of another kind, which ``PROBES``
    tell, whole texts do.
    """
    from tokenizers import Tokenizer

    tokenizer, letters = Tokenizer.from_str(vocabulary), byte_letters()
    tokenize = tokenizer.model.tokenize
    written = [np.array(i, dtype).tobytes() for i in range(tokenizer.get_vocab_size())]

    @lru_cache(most_cached)
    def piece(text: str) -> bytes:
        """Ids of lower-case letters or of marks, which are one piece for the model."""
        text = text if text.isascii() else text.encode().decode("latin-1").translate(letters)
        return b"".join([written[t.id] for t in tokenize(text)])

    @lru_cache(most_cached // 4)
    def whole(word: str) -> bytes:
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, dtype).tobytes()

    def as_list(texts: pa.StringArray) -> list[str]:
        return texts.to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist

    def each(of: Callable[[str], bytes], texts: pa.DictionaryArray) -> pa.BinaryArray:
        return pa.array([of(t) for t in as_list(texts.dictionary)], pa.binary()).take(texts.indices)

    def encode_texts(texts: pa.StringArray) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        coded = words.values.dictionary_encode()
        stems, marks = pc.extract_regex(coded.dictionary, PLAIN_WORD).flatten()
        found = [each(piece, pc.utf8_lower(stems).dictionary_encode()), each(piece, marks.dictionary_encode())]
        found = pc.binary_join_element_wise(*found, b"")
        others = found.is_null()
        found = pc.replace_with_mask(found, others, pa.array([whole(w) for w in as_list(coded.dictionary.filter(others))], pa.binary()))
        ids = found.take(coded.indices)
        # The taken words' ids lie side by side in one buffer; cut it where texts end.
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int64))[words.offsets.to_numpy()]
        joined = memoryview(ids.buffers()[2] or b"")
        return [bytes(joined[begin:end]) for begin, end in pairwise(ends)]

    def encode_whole(texts: pa.StringArray) -> list[bytes]:
        return [np.array(e.ids, dtype).tobytes() for e in tokenizer.encode_batch(as_list(texts), add_special_tokens=False)]

    probes = pa.array(PROBES)
    return encode_texts if encode_texts(probes) == encode_whole(probes) else encode_whole


class TokenFiles:
    """Written token files of a corpus.

    ``documents`` needs ``doc_id`` and ``text``; null texts count as empty, and
    every document ends with ``end_id``. Equal ids lie side by side in order of
    their texts' hashes, null ids first. An empty corpus gives an empty set.
    """

    def __init__(self, work: Workspace, documents: DataFrame, vocabulary: str, end_id: int) -> None:
        self.work = work
        dtype = id_type(vocabulary, end_id)
        ids = work.save(self._tokenized(documents, vocabulary, end_id, dtype), "ids")

        # One row for each id of the vocabulary at most.
        counted = ids.where("segment is null").select(F.explode(F.arrays_zip("used", "times")).alias("c"))
        found = counted.groupBy("c.used").agg(F.sum("c.times").alias("count")).toDF("id", "count").toPandas()
        counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
        counts[found["id"]] = found["count"]
        lengths = code_lengths(counts)
        code = work.spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, length int")
        self.code = work.save(code.coalesce(1), "code")

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes = canonical_codes(lengths)
            for batch in batches:
                for i in range(batch.num_rows):
                    offsets, payload = encode(np.frombuffer(batch["ids"][i].as_buffer(), dtype), lengths, codes)
                    row = batch.slice(i, 1)
                    columns = [row["part"], row["segment"], row["doc_ids"], row["lengths"], pa.array([offsets]), pa.array([payload], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "doc_ids", "lengths", "checkpoints", "payload"])

        packed = ids.where("segment is not null").select("part", "segment", "doc_ids", "lengths", "ids").mapInArrow(pack, "part int, segment int, doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary")
        self.segments = work.save(packed, "segments")
        work.drop("ids")

    @staticmethod
    def _tokenized(documents: DataFrame, vocabulary: str, end_id: int, dtype: str) -> DataFrame:
        longs = pa.list_(pa.int64())
        types = {"part": pa.int32(), "segment": pa.int32(), "doc_ids": longs, "lengths": longs, "ids": pa.binary(), "used": longs, "times": longs}
        schema = pa.schema(types.items())
        # A Python worker keeps the value, and with it the encoder and the pieces met lately, from task to task.
        kept = documents.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

        def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, number, size = TaskContext.get().partitionId(), 0, 0
            state = kept.value
            if "encoder" not in state:
                state["encoder"] = word_encoder(state["vocabulary"], dtype)
            encode_texts, end = state["encoder"], np.array([end_id], dtype).tobytes()
            docs: list[int | None] = []
            blobs: list[bytes] = []
            times = np.zeros(0, np.int64)

            def row() -> pa.RecordBatch:
                nonlocal times
                ids = b"".join(blobs)
                found = np.bincount(np.frombuffer(ids, dtype), minlength=len(times))
                found[: len(times)] += times
                times = found
                return pa.RecordBatch.from_pylist([{"part": part, "segment": number, "doc_ids": docs, "lengths": [len(b) // len(end) for b in blobs], "ids": ids}], schema)

            for batch in batches:
                for i in range(0, batch.num_rows, 4096):
                    some = batch.slice(i, 4096)
                    texts = some["text"].cast(pa.string())
                    for doc, ids in zip(some["doc_id"].to_pylist(), encode_texts(texts)):
                        docs.append(doc)
                        blobs.append(ids + end)
                        size += len(ids) // len(end) + 1
                        if size >= SEGMENT_IDS:
                            yield row()
                            number, size, docs, blobs = number + 1, 0, [], []
            if docs:
                yield row()
            # The last row of a task says how often it met each id.
            used = np.flatnonzero(times)
            yield pa.RecordBatch.from_pylist([{"part": part, "used": used.tolist(), "times": times[used].tolist()}], schema)

        text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
        rows = documents.select("doc_id", F.xxhash64(text).alias("tie"), text.alias("text"))
        ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
        return ordered.mapInArrow(segments, "part int, segment int, doc_ids array<long>, lengths array<long>, ids binary, used array<long>, times array<long>")

    def read(self, with_ids: bool = True) -> DataFrame:
        """One row per document, decoded from the files: ``doc_id, start, n_tokens, ids_crc32, ids``.

        ``start`` counts the ids of all documents before it. ``ids`` are
        little-endian unsigned 32-bit integers, and ``ids_crc32`` is their
        checksum, for which alone they need not leave the Python tasks.
        """
        code = self.code.toPandas()
        lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
        lengths[code["id"]] = code["length"]

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = decoding_table(lengths, canonical_codes(lengths))
            for batch in batches:
                for row in range(batch.num_rows):
                    sizes = batch["lengths"][row].values.to_numpy()
                    ids = decode(int(sizes.sum()), batch["checkpoints"][row].values.to_numpy(), batch["payload"][row].as_py(), table)
                    ends = np.cumsum(sizes)
                    blobs = [ids[e - n : e].astype("<u4").tobytes() for n, e in zip(sizes, ends)]
                    for i in range(0, len(blobs), 1024):
                        columns = {
                            "doc_id": batch["doc_ids"][row].values[i : i + 1024],
                            "start": pa.array((ends - sizes)[i : i + 1024] + batch["before"][row].as_py()),
                            "n_tokens": pa.array(sizes[i : i + 1024]),
                            "ids_crc32": pa.array([zlib.crc32(b) for b in blobs[i : i + 1024]], pa.int64()),
                        }
                        if with_ids:
                            columns["ids"] = pa.array(blobs[i : i + 1024], pa.binary())
                        yield pa.RecordBatch.from_pydict(columns)

        sizes = self.segments.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
        parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
        earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        parts = parts.select("part", earlier(Window.orderBy("part")).alias("parts_before"))
        starts = sizes.withColumn("inside", earlier(Window.partitionBy("part").orderBy("segment"))).join(parts, "part")
        starts = starts.select("part", "segment", (F.col("inside") + F.col("parts_before")).alias("before"))
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
        return self.segments.join(starts, ["part", "segment"]).mapInArrow(unpack, schema)
