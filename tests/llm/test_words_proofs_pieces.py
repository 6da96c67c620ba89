"""Spelling variants, hash-tree proofs and SentencePiece ids against brute force and the library, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesight.llm import merkle
from salesight.llm.merkle import folded, leaf_digest, merkle_proofs
from salesight.llm.queries import PIECE_MODEL
from salesight.llm.sentence_pieces import PieceEncoder, encode_pieces
from salesight.llm.spelling import letter_cutter, letter_runs, spelling_forms


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_letter_runs_are_those_of_a_regular_expression(spark):
    texts = ["Élan ÉLAN naïve×÷ x1y_z", "", None, "ÀÿĀb漢c", "end", "Next-word\n", "ÿ", "é"]
    rows = [(i, t, None, "w") for i, t in enumerate(texts)] + [(None, "no id", None, "w")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, word string")
    expected = [(i, w.translate({a: a + 32 for a in range(65, 91)})) for i, t, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r) for r in letter_runs(documents).collect()), key=key) == sorted(expected, key=key)
    assert letter_runs(documents.limit(0)).collect() == []


def test_cutting_a_large_batch_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(5000), "text": [b"several words " * 200] * 5000})
    cut = letter_cutter()
    tracemalloc.start()
    try:
        words = sum(found.num_rows for found in cut([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 5000 * 400
    assert peak < batch.nbytes


def test_spelling_forms_match_all_pairs(spark, work):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcé", k=rng.randint(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    words: Counter[str] = Counter()
    for word in base:
        for _ in range(6):
            i = rng.randrange(len(word))
            changed = rng.choice([word, word[:i] + word[i + 1 :], word[:i] + "b" + word[i:], word[:i] + "c" + word[i + 1 :]])
            words[changed] += rng.choice([1, 2, 4, 9, 20])
    counted = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counted if one_edit(w, v)] for w in counted}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counted[v], v), default=None)
        form[w] = best if best and counted[best] >= 2 * counted[w] else None
    expected = []
    for w, n in counted.items():
        root = w
        while form[root]:
            root = form[root]
        expected.append((w, form[w], root, n, len(near[w]), counted.get(form[w])))
    runs = spark.createDataFrame([(w, "form") for w, n in words.items() for _ in range(n)] + [(None, None)] * 5, "word string, form string")
    found = [tuple(r) for r in spelling_forms(work, runs).collect()]
    assert sorted(found, key=lambda r: r[0]) == sorted(expected)
    assert any(r[2] not in (r[0], r[1]) for r in found)  # some chain has several steps


def test_no_words_have_no_forms(spark, work):
    assert spelling_forms(work, spark.createDataFrame([], "word string")).collect() == []


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_lead_to_the_root(spark, work, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i, "s", lang, i, f"text {i}") for i, lang in enumerate([None] * 3 + [""] + ["en"] * 13 + ["é"] * 2)]
    rows += [(1, None, "en", None, None), (None, None, None, 3, ""), (1, None, "en", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    received = leaf_digest(text=F.when(F.col("doc_id") == 5, "forged").otherwise(F.col("text")))
    found = merkle_proofs(work, documents.withColumn("leaf", leaf_digest()).withColumn("received", received), with_proofs=True).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees: dict[str | None, list] = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, digest(*map(field, row))))

    def top(nodes: list[str]) -> str:
        while len(nodes) > 1:
            nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        return nodes[0]

    subroots = {lang: top([leaf for *_, leaf in sorted(leaves)]) for lang, leaves in trees.items()}
    root = top([subroots[lang] for lang in (None, "", "en", "é")])
    assert len(found) == len(rows) and {r.root for r in found} == {root}
    assert {r.subroot for r in found} == set(subroots.values())
    assert Counter(r.leaf for r in found) == Counter(leaf for leaves in trees.values() for *_, leaf in leaves)
    assert all(folded(r.leaf, r.proof) == root and r.proof_sha256 == digest(*(s[1:] for s in r.proof)) for r in found)
    assert [r.doc_id for r in found if not r.verified] == [5]


def test_an_empty_manifest(spark, work):
    leaves = spark.createDataFrame([], "doc_id long, lang string, leaf string, received string")
    assert merkle_proofs(work, leaves).collect() == []


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def test_pieces_are_those_of_merging(model):
    encoder, rng = PieceEncoder(model), random.Random(2)
    pieces = list(encoder.pieces)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 6))) for _ in range(4000)]
    texts += ["".join(rng.choices("aeinrstlo hdE.,1\n", k=rng.randint(1, 40))) for _ in range(4000)]
    texts += [" " * n + w for n in (*range(40), 333) for w in ("", "the", "\n", "漢字")]
    texts += ["", "\0", "<s>", "<0x41>", "▁", "a▁b", "é", "😀😀", "a" * 3000, "abcab" * 999, "漢字かな" * 500]
    for text in texts:
        ids = encoder.processor.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text


def test_piece_ids_of_odd_rows(spark, model):
    texts = ["Some words", " two  spaces ", "", None, "Some words"]
    rows = [(i % 4, t, "ids") for i, t in enumerate(texts)] + [(None, "no id", "ids")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encode_pieces(documents, model).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([(r.doc_id, r.decoded) for r in found], key=key) == sorted([(i, t or "") for i, t, _ in rows], key=key)
    assert all(len(r.ids) == 4 * r.n_tokens for r in found)
    assert encode_pieces(documents.limit(0), model).collect() == []
