"""Finding benchmark passages in training documents by spaced seeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Token positions that each mask reads; those between them may differ. Any 13
#: tokens with two replaced, and any 8 to 12 with one replaced, still agree
#: under one of the masks somewhere.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 3, 5, 6))
#: Tokens that must overlap, or the whole item if it is shorter, and how many of them may differ.
WINDOW, DIFFERING = 13, 2
#: Items of fewer tokens than this must be met word for word.
TOLERANT = 8
#: Still shorter items say too little to tell a leak from a common phrase.
LEAST_TOKENS = 4
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
TOKEN = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+|[\p{{L}}\p{{N}}&&[{UNSPACED}]]"


def tokens(text: Column) -> Column:
    """Lower-case runs of letters and digits, single characters in scripts without spaces; none for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))


def _seeds(words: Column, masks: dict[int, Sequence[int]]) -> Column:
    """Position and hash of every place of every one of the numbered ``masks`` in ``words``."""

    def places(number: int, mask: Sequence[int]) -> Column:
        last = F.size(words) - mask[-1] - 1
        at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.struct(i.alias("at"), F.xxhash64(F.lit(number), *[F.get(words, i + p) for p in mask]).alias("seed")))

    return F.concat(*[places(number, mask) for number, mask in masks.items()])


def _agreement(item: Column, words: Column, shift: Column) -> Column:
    """Most tokens that agree in any window of the item laid over the document at ``shift``."""
    window = F.least(F.lit(WINDOW), F.size(item))
    same = F.transform(item, lambda w, i: F.coalesce((F.when(i + shift >= 0, F.get(words, i + shift)) == w).cast("int"), F.lit(0)))
    sums = F.transform(F.sequence(F.lit(1), F.size(item) - window + 1), lambda i: F.aggregate(F.slice(same, i, window), F.lit(0), lambda a, b: a + b))
    return F.array_max(sums)


def document_key(documents: DataFrame) -> Column:
    """Tells apart documents that share an id; equal rows share a key."""
    return F.xxhash64(F.coalesce(documents["doc_id"].cast("string"), F.lit("")), F.coalesce(documents["text"], F.lit("")))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(key, doc_id, item_id, at_token, agreeing)`` for each benchmark item that a document holds a passage of.

    A passage is ``WINDOW`` consecutive tokens of the item, or all of a shorter
    one, of which at most ``DIFFERING`` are replaced (one if the item has fewer
    than ``WINDOW``, none if it has fewer than ``TOLERANT``). Items of under
    ``LEAST_TOKENS`` tokens, null texts among them, match nothing; empty
    documents hold nothing.
    """
    items = benchmark.select("item_id", tokens(F.col("text")).alias("item")).where(F.size("item") >= LEAST_TOKENS)
    # A short item is found by all its tokens. Documents are only searched for the lengths that occur.
    short = {n: range(n) for (n,) in items.where(F.size("item") < TOLERANT).select(F.size("item")).distinct().collect()}
    masks = dict(enumerate(MASKS))
    own = F.when(F.size("item") >= TOLERANT, _seeds(F.col("item"), masks))
    for n, mask in short.items():
        own = own.when(F.size("item") == n, _seeds(F.col("item"), {n: mask}))
    item_seeds = items.select("item_id", "item", F.explode(own).alias("s"))
    item_seeds = item_seeds.select(F.col("s.seed").alias("seed"), "item_id", F.xxhash64("item").alias("item_key"), F.col("s.at").alias("item_at"))
    words = documents.select(document_key(documents).alias("key"), tokens(F.col("text")).alias("words"))
    seeds = words.select("key", F.explode(_seeds(F.col("words"), masks | short)).alias("s")).select("key", F.col("s.seed").alias("seed"), F.col("s.at").alias("at"))
    hits = seeds.join(item_seeds, "seed").select("key", "item_id", "item_key", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    lined = hits.join(items.withColumn("item_key", F.xxhash64("item")).select("item_key", "item").distinct(), "item_key")
    texts = documents.select(document_key(documents).alias("key"), "doc_id", "text")
    # The lambda binds the tokens, which would else be found anew for each token of the item.
    agreement = F.transform(F.array(tokens(F.col("text"))), lambda words: _agreement(F.col("item"), words, F.col("shift")))
    met = texts.join(lined, "key").withColumn("agreeing", agreement[0])
    needed = F.when(F.size("item") >= WINDOW, WINDOW - DIFFERING).when(F.size("item") >= TOLERANT, F.size("item") - 1).otherwise(F.size("item"))
    leaks = met.where(F.col("agreeing") >= needed)
    best = F.max(F.struct(F.col("agreeing"), (-F.col("shift")).alias("back"))).alias("best")
    leaks = leaks.groupBy("key", "doc_id", "item_id").agg(best)
    return leaks.select("key", "doc_id", "item_id", F.greatest(-F.col("best.back"), F.lit(0)).alias("at_token"), F.col("best.agreeing").alias("agreeing"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, as they were."""
    leaked = find_leaks(documents, benchmark).select(F.col("key").alias("leaked")).distinct()
    return documents.join(leaked, document_key(documents) == F.col("leaked"), "left_anti")
