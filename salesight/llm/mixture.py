"""Mixing text sources to target weights in fixed-length blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesight.llm.tables import SPACE, WORD, Workspace, running_start


def source_targets(sizes: dict[str | None, int], repeats: float = 3.0) -> dict[str | None, float]:
    """Words that the mix should take from each source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and
    share the words of all. None is taken more than ``repeats`` times over; what
    that leaves goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    free, rest = list(names), float(sum(sizes.values()))
    while free:
        share = rest / sum(weight[s] for s in free)
        full = [s for s in free if share * weight[s] > repeats * sizes[s]]
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: repeats * sizes[s] for s in full}
        rest -= sum(target[s] for s in full)
        free = [s for s in free if s not in target]
    return target


def split_slots(quotas: np.ndarray, left: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each source's slots are among ``left`` slots drawn from all of them without replacement.

    Each slot is first drawn by itself with the right chance. Of what is then
    too much or too little, about the square root of ``left``, as many slots are
    drawn in the same way and taken out or added.
    """
    if not left:
        return np.zeros_like(quotas)
    drawn = rng.binomial(quotas, left / int(quotas.sum()))
    surplus = int(drawn.sum()) - left
    if surplus > 0:
        return drawn - split_slots(drawn, surplus, rng)
    return drawn + split_slots(quotas - drawn, -surplus, rng)


def shard_counts(quotas: np.ndarray, shard: int, shards: int, slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in one output shard, and in all shards before it.

    The counts are multinomial draws under the condition that all shards
    together meet the quotas. They follow from halving the range of shards down
    to this one, so every task finds its own without seeing the others.
    """
    first, last, before = 0, shards, np.zeros(len(quotas), np.int64)
    while last - first > 1:
        middle = (first + last) // 2
        left = split_slots(quotas, (middle - first) * slots, np.random.default_rng([seed, first, last]))
        if shard < middle:
            last, quotas = middle, left
        else:
            first, before, quotas = middle, before + left, quotas - left
    return quotas, before


def permuted(index: np.ndarray, size: int, key: list[int]) -> np.ndarray:
    """Images of ``index`` under a pseudorandom permutation of ``range(size)``, found without a table.

    A four-round Feistel network permutes the next power of four; what falls
    outside the range is sent through again until it lies inside.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, 4, dtype=np.uint64)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


def _runs(parts: Column) -> Column:
    """First word and end of each run of adjoining ``parts``, which are in order."""
    end = lambda p: p["from"] + p["words"]
    first = F.filter(parts, lambda p, i: (i == 0) | (end(F.get(parts, i - 1)) != p["from"]))
    last = F.filter(parts, lambda p, i: (i == F.size(parts) - 1) | (F.get(parts, i + 1)["from"] != end(p)))
    return F.zip_with(first, last, lambda a, b: F.struct(a["from"].cast("int").alias("from"), end(b).cast("int").alias("to")))


class Mixture:
    """A mix of documents: which blocks of which source fill each slot, and what that takes of every document.

    ``documents`` needs ``doc_id, text, source``. The words of a source, in
    order of ``doc_id``, are cut into blocks of ``block_words``, the last one
    shorter. Each output shard has ``shard_slots`` slots. A source's slots run
    through all its blocks in a pseudorandom order before any repeats, so no
    block is used more often than the target needs. Equal input and ``seed``
    give an equal mix. Null and empty texts have no words and aren't taken;
    without any words the mix is empty.
    """

    def __init__(self, work: Workspace, documents: DataFrame, block_words: int = 64, shard_slots: int = 4096, seed: int = 17) -> None:
        text = F.coalesce("text", F.lit(""))
        rows = documents.select("doc_id", "source", F.xxhash64(text).alias("text_key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
        self.documents = work.save(running_start(work, rows, "sized", ["source"], ["doc_id", "text_key"], F.col("size")), "documents")
        totals = self.documents.groupBy("source").agg(F.sum("size").alias("size")).collect()
        self.sizes = {r["source"]: r["size"] for r in totals}
        self.targets = source_targets(self.sizes)
        names = [s for s in self.sizes if self.sizes[s]]
        names.sort(key=lambda s: (s is None, s or ""))
        blocks = np.array([-(-self.sizes[s] // block_words) for s in names], np.int64)
        quotas = np.array([round(self.targets[s] * b / self.sizes[s]) for s, b in zip(names, blocks)], np.int64)
        shards = -(-int(quotas.sum()) // shard_slots)

        def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for shard in batch["id"]:
                    # The last shard may be part empty: slots of no source fill the range for the draw.
                    padded = np.append(quotas, shards * shard_slots - quotas.sum())
                    counts, before = shard_counts(padded, int(shard), shards, shard_slots, seed)
                    for i, name in enumerate(names):
                        turn = np.arange(before[i], before[i] + counts[i])
                        epoch, index = turn // blocks[i], turn % blocks[i]
                        block = np.empty_like(index)
                        for e in np.unique(epoch):
                            block[epoch == e] = permuted(index[epoch == e], int(blocks[i]), [seed, i, int(e)])
                        yield pd.DataFrame({"shard": shard, "source": name, "epoch": epoch, "block": block})

        slots = work.spark.range(shards).mapInPandas(fill, "shard long, source string, epoch long, block long")
        self.slots = work.save(slots, "slots")
        self.block_words = block_words

    def _pieces(self) -> DataFrame:
        """Each document's part of each block that it reaches into."""
        n = self.block_words
        some = self.documents.where("size > 0")
        reach = F.sequence(F.floor(F.col("start") / n), F.floor((F.col("start") + F.col("size") - 1) / n))
        cut = some.withColumn("block", F.explode(reach))
        begin = F.greatest(F.col("block") * n, "start")
        end = F.least((F.col("block") + 1) * n, F.col("start") + F.col("size"))
        return cut.withColumn("from", begin - F.col("start")).withColumn("words", end - begin)

    def taken(self) -> DataFrame:
        """One row per document: ``doc_id, size, source_size, target, taken``; the last counts repeated words."""
        uses = self.slots.groupBy(F.col("source").alias("of"), F.col("block").alias("at")).agg(F.count(F.lit(1)).alias("uses"))
        pieces = self._pieces()
        met = pieces.join(uses, pieces["source"].eqNullSafe(uses["of"]) & (pieces["block"] == uses["at"]))
        sums = met.groupBy(F.col("source").alias("of"), F.col("start").alias("at")).agg(F.sum(F.col("words") * F.col("uses")).alias("sum"))
        found = self.documents.join(sums, self.documents["source"].eqNullSafe(sums["of"]) & (F.col("start") == F.col("at")) & (F.col("size") > 0), "left")
        names = [(s, n, float(self.targets[s])) for s, n in self.sizes.items()]
        known = self.documents.sparkSession.createDataFrame(names, "name string, source_size long, target double")
        found = found.join(known, found["source"].eqNullSafe(known["name"]))
        return found.select("doc_id", "size", "source_size", "target", F.coalesce("sum", F.lit(0)).cast("long").alias("taken"))

    def texts(self, documents: DataFrame) -> DataFrame:
        """The mixed texts: rows of ``documents`` for what each pass takes of them.

        A pass that takes the whole document keeps its text as it is. One that
        takes only some blocks gives a row for each run of neighbouring blocks,
        cut from the text from the run's first word to its last. ``n_chars``
        follows the text where the column exists.
        """
        pieces = self._pieces()
        slots = self.slots.select(F.col("source").alias("of"), F.col("block").alias("at"), "epoch")
        met = pieces.join(slots, pieces["source"].eqNullSafe(slots["of"]) & (pieces["block"] == slots["at"]))
        # Parts of a document in one pass are bounded by its length.
        parts = F.sort_array(F.collect_list(F.struct(F.col("from"), F.col("words")))).alias("parts")
        passes = met.groupBy("doc_id", "text_key", "source", "start", "size", "epoch").agg(parts, F.sum("words").alias("held"))
        # Rows equal in these columns are interchangeable: one stands for all, and each has passes of its own.
        kept = documents.withColumn("key", F.xxhash64(F.coalesce("text", F.lit("")))).dropDuplicates(["doc_id", "key", "source"])
        same = kept["doc_id"].eqNullSafe(passes["doc_id"]) & (kept["key"] == passes["text_key"]) & kept["source"].eqNullSafe(passes["source"])
        found = kept.join(passes, same)
        # The lambda binds the words, which would else be found anew for each run.
        words = F.array(F.regexp_extract_all(kept["text"], F.lit(f"{WORD}{SPACE}*"), F.lit(0)))
        cut = lambda w, run: F.rtrim(F.array_join(F.slice(w, run["from"] + 1, run["to"] - run["from"]), ""), F.lit(" \t\n\v\f\r"))
        some = F.flatten(F.transform(words, lambda w: F.transform(_runs(F.col("parts")), lambda run: cut(w, run))))
        found = found.withColumn("mixed", F.explode(F.when(F.col("held") == F.col("size"), F.array(kept["text"])).otherwise(some)))
        text = F.col("mixed")
        columns = {c: kept[c] for c in documents.columns} | {"text": text}
        if "n_chars" in columns:
            columns["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
        return found.select(*[v.alias(c) for c, v in columns.items()])
