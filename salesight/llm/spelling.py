"""Spelling variants: which words differ from a more frequent one by a single letter.

Candidates come from PartEnum signatures. A word's letters, each with the number
of its occurrence, are a binary vector; one edit changes at most two of its
entries. The entries are dealt into ``PARTS`` parts, so two near words agree in all
parts but two, or in all but one if one word is longer. Each choice of left-out
parts gives a signature. An edit also leaves one half of the word as it is; the
signature includes that half, which keeps anagrams apart. Words are joined on
equal signatures, and an edit distance of one is then verified.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.llm.tables import Workspace

PARTS = 3
#: Words in a result batch.
ROWS = 1 << 17
#: Texts that are cut into words together.
TEXTS = 128


def letter_cutter() -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that cuts batches of ``doc_id, text`` (UTF-8 bytes) into the runs of :func:`letter_runs`.

    It works on :data:`TEXTS` texts at a time, as it needs several times their memory.
    """
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    ascii_letter = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            texts = batch["text"].cast(pa.large_binary())
            borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            if borders[0] == borders[-1]:
                continue
            letters = lower[np.frombuffer(texts.buffers()[2], np.uint8)[borders[0] : borders[-1]]]
            borders = borders - borders[0]
            # In UTF-8 the letters from U+00C0 to U+00FF are the byte C3 and one more.
            inside = ascii_letter[letters] | (letters == 0xC3)
            inside[1:] |= letters[:-1] == 0xC3
            begins = inside.copy()
            begins[1:] &= ~inside[:-1]
            first = borders[:-1][borders[:-1] < len(letters)]
            begins[first] = inside[first]
            # Without the bytes between them, the words lie side by side as Arrow stores them.
            starts = np.flatnonzero(begins)
            place = np.cumsum(inside, dtype=np.int64)
            offsets = np.append(place[starts] - 1, place[-1])
            words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters[inside]))
            rows = pa.array(np.searchsorted(borders, starts, side="right") - 1)
            for i in range(0, len(words), ROWS):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(rows[i : i + ROWS]), words[i : i + ROWS].cast(pa.string())], ["doc_id", "word"])

    return cut


def letter_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, word``: each run of Latin letters (up to U+00FF) of the whole texts, with A-Z in lower case.

    Null texts have none.
    """
    # Encoding replaces what is no UTF-8.
    texts = documents.where("text is not null").select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("text"))
    return texts.mapInArrow(letter_cutter(), "doc_id long, word string")


def with_parts(words: DataFrame) -> DataFrame:
    """``words`` with one hash for the letters in each part; it does not depend on their order."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(100_000)
        def entry(letter: str, number: int) -> tuple[int, int]:
            digest = hashlib.blake2b(f"{letter}{number}".encode(), digest_size=8).digest()
            return digest[0] % PARTS, int.from_bytes(digest, "big", signed=True)

        def hashes(word: str) -> list[int]:
            parts, seen = [0] * PARTS, {}
            for letter in word:
                seen[letter] = seen.get(letter, 0) + 1
                part, value = entry(letter, seen[letter])
                parts[part] ^= value
            return parts

        for batch in batches:
            parts = pa.array([hashes(w) for w in batch["word"].to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], parts], ["word", "n", "parts"])

    return words.select("word", "n").mapInArrow(add, "word string, n long, parts array<long>")


def signatures(words: DataFrame, longer: int) -> DataFrame:
    """``signature, word, n`` for every choice of parts to leave out.

    Two are left out to find words of equal length, one to find words that differ
    by one in length; ``longer`` is 1 where the word takes the place of the longer
    one, else 0.
    """
    found = []
    for left_out in (2, 1):
        size = F.length("word") - (longer if left_out == 1 else 0)
        half = F.shiftright(size, 1)
        halves = F.substring("word", F.lit(1), half), F.col("word").substr(F.length("word") - (size - half) + 1, size - half)
        for kept in combinations(range(PARTS), PARTS - left_out):
            parts = [F.get("parts", F.lit(p)) for p in kept]
            names = F.lit(f"{left_out} {kept}")
            found += [F.xxhash64(names, F.lit(side), size, text, *parts) for side, text in enumerate(halves)]
    return words.select(F.explode(F.array(*found)).alias("signature"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all ordered pairs of ``words`` one edit apart, some more than once."""
    left = signatures(words, 0).toDF("signature", "a", "a_n")
    right = signatures(words, 1).toDF("signature", "b", "b_n")
    once = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    pairs = left.join(right, "signature").where(once & (F.levenshtein("a", "b", 1) == 1))
    pair = lambda word, near: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(f"{near}_n").alias("near_n"))
    return pairs.select(F.inline(F.array(pair("a", "b"), pair("b", "a"))))


def follow(work: Workspace, forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms. Every round doubles the steps taken."""
    roots = work.save(forms.select("word", F.col("form").alias("root")), "roots0")
    turn, moved = 0, True
    while moved:
        turn += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = roots.join(further, "root", "left")
        step = work.save(step.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"roots{turn}")
        moved = not step.where("moved").isEmpty()
        roots = step.select("word", "root")
    return roots


def spelling_forms(work: Workspace, runs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every distinct ``word`` in ``runs`` that is long and frequent enough.

    A word's form is its near word of largest ``n`` (of equal ones the first in
    code-point order) if that occurs at least twice as often, else null. Its root
    is where the forms lead in the end, the word itself if it has none. Null
    words are ignored, and so are other columns; without words there are no rows.
    """
    counts = runs.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = work.save(with_parts(counts.where(F.col("n") >= least_count)), "words")
    # A word has no more near words than the alphabet allows.
    near = near_words(words).repartition("word").distinct()
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))
    kept = F.col("near_n") >= 2 * F.col("n")
    found = words.join(best, "word", "left").select("word", F.when(kept, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(kept, F.col("near_n")).alias("form_n"))
    found = work.save(found, "forms")
    roots = follow(work, found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
