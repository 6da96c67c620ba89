"""Repeated strings, near duplicates and exact duplicates against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

from pyspark.sql import functions as F

from salesight.llm.exact import exact_duplicates
from salesight.llm.jaccard import similar_documents
from salesight.llm.repeats import PIECE, remove_repeats
from salesight.llm.tables import Workspace, connected

SCHEMA = "doc_id long, text string, lang string, node long"


def made_up_texts() -> list[tuple[int | None, str | None, str | None, int | None]]:
    """Random words with copies, near copies, shared passages, runs of one letter, and empty and null fields."""
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    base, passage = words(120), words(40)
    texts: list[str | None] = [None, "", " \n", "x", "Ab cd", "ab CD", base, base, base.replace(" ", "\n"), base.upper()]
    for _ in range(12):
        changed = base.split()
        for _ in range(rng.randint(1, 5)):
            changed[rng.randrange(len(changed))] = words(1)
        texts.append(" ".join(changed))
    texts += [f"{words(30)} {passage} {words(30)}" for _ in range(5)]
    texts += ["z" * 900, "z" * 301 + words(50), passage + passage, words(60)]
    return [(i, t, None if i % 5 else "en", None) for i, t in enumerate(texts)]


def test_repeated_bytes_are_removed_as_by_brute_force(spark, work):
    rows = made_up_texts()
    # A text longer than the pieces in which texts are hashed, with a repeat across their border.
    rng = random.Random(5)
    long = "".join(rng.choices("abcdefgh ", k=PIECE + 3000))
    rows += [(900, long, None, None), (901, long[PIECE - 150 : PIECE + 170], None, None), (901, "other", None, None)]
    length = 100
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    expected = []
    for (doc, *_), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        expected.append((doc, len(t), bytes(b for b, g in zip(t, gone) if not g), len([1 for g, _ in itertools.groupby(gone) if g])))
    found = remove_repeats(work, spark.createDataFrame(rows, SCHEMA), length=length, digit=60).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept), len(r.spans)) for r in found) == sorted(expected)


def test_near_duplicates_match_all_pairs(spark, work):
    rows = made_up_texts()
    low = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

    def shingles(text: str | None) -> set[bytes]:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(low))
        return {b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {d: shingles(t) for d, t, *_ in rows}
    group = {d: d for d in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = similar_documents(work, spark.createDataFrame(rows, SCHEMA), shingle=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), group[d]) for d, s in sets.items()}
    assert len(set(group.values())) < len(sets) - 8


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "x"]), " ".join(reversed(words))
    rows = [(3, text, "en", 1), (5, near, "en", 1), (5, other, "en", 1), (5, other, "en", 1), (6, None, None, None), (6, "", None, None), (7, "", None, None), (None, text, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    found = sorted(((r.doc_id or 0), r.text or "") for r in kept.collect())
    assert found == [(0, text), (3, text), (5, other), (6, ""), (7, "")]


def test_exact_duplicates_survive_hash_collisions(spark, work):
    rows = made_up_texts()
    normal = {d: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for d, t, *_ in rows}
    keep = {d: min(x for x in normal if normal[x] == normal[d]) for d in normal}
    documents = spark.createDataFrame(rows, SCHEMA)
    # The second digest puts texts of equal length into one group.
    for name, digest in (("whole", None), ("collided", lambda text: F.length(text))):
        part = type(work)(spark, name)
        found = exact_duplicates(part, documents, digest) if digest else exact_duplicates(part, documents)
        for r in found.collect():
            size = sum(k == keep[r.doc_id] for k in keep.values())
            digest_of = hashlib.sha256(normal[r.doc_id].encode()).hexdigest()
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep[r.doc_id], size, r.doc_id == keep[r.doc_id], digest_of)


def test_components_of_long_chains_and_empty_graphs(spark, work):
    chain = [(i, i + 1) for i in range(10, 60)] + [(80, 70), (70, 80), (5, 5)]
    found = {r.node: r.component for r in connected(work, spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, 70: 70, 80: 70}
    none = connected(type(work)(spark, "none"), spark.createDataFrame([], "a long, b long"))
    assert none.collect() == []


def test_empty_tables_give_empty_results(spark):
    from salesight.llm.tables import Workspace

    empty = spark.createDataFrame([], SCHEMA)
    for number, operator in enumerate((remove_repeats, similar_documents, exact_duplicates)):
        assert operator(Workspace(spark, f"empty{number}"), empty).collect() == []


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_saved_tables_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    saved = Workspace(spark, "cleanup").save(spark.range(1000).repartition(4, "id"), "numbers")
    for _ in range(50):
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left and saved.count() == 1000
