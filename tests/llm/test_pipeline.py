"""The whole corpus pipeline on small made-up tables and on empty ones."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {"documents": DOCUMENTS, "labels": "doc_id long, quality long, toxic long", "benchmark": "item_id long, text string"}


@pytest.fixture
def stored(spark, tmp_path):
    def write(**rows):
        for name, schema in TABLES.items():
            spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_stages_keep_clean_documents_only(spark, stored):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    texts = {i: prose(60) for i in range(1, 9)}
    item = prose(20)
    texts[9] = f"{prose(20)} {item} {prose(20)}"
    texts[10] = texts[1]
    texts[11] = texts[2] + " end"
    texts[12] = None
    folder = stored(documents=[(i, t, "en", "ab"[i % 2], None) for i, t in texts.items()], benchmark=[(1, item)], labels=[(i, 1, 0) for i in range(1, 7)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = sorted(r.doc_id for r in docs.collect())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept == {"toxicity": list(range(1, 13)), "near_duplicates": [*range(1, 10), 12], "decontamination": [*range(1, 9), 12]}


def test_empty_tables_pass_all_stages(spark, stored):
    assert corpus_pipeline.run(spark, stored()).count() == 0
