"""Each stage of the corpus pipeline on small rows built here; all texts and numbers are made up for the tests."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

SCHEMA = "doc_id long, text string, score string, n_chars long"
WORDS = "river stone cloud lamp paper green seven market window tiger cotton velvet orbit canyon maple".split()


def text(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, text(900, 30)), (2, None), (None, text(901, 30))], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    labels = [(k, k % 2) for k in range(400)] + [(None, 1), (9, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ran(spark, stage, rows, folder):
    docs = spark.createDataFrame([(doc_id, value, "z", 5) for doc_id, value in rows], SCHEMA)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return found.collect()


def test_toxic_documents_go(spark, folder):
    rows = [(k, text(k) + (" you are vile scum" if k % 2 else "")) for k in range(400)] + [(None, None), (None, "")]
    kept = ran(spark, corpus_pipeline.drop_toxic, rows, folder)
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == list(range(0, 400, 2)) and len(kept) == 202


def test_one_of_each_group_of_copies_stays(spark, folder):
    rows = [(1, text(1)), (2, text(1)), (2, text(2)), (2, text(2)), (None, text(2)), (None, text(3)), (None, text(3)),
            (None, text(4)), (5, None), (6, "")]
    kept = ran(spark, corpus_pipeline.drop_near_copies, rows, folder)
    assert sorted(r.text or "" for r in kept) == sorted(["", text(1), text(2), text(3), text(4)])


def test_only_texts_with_benchmark_items_go(spark, folder):
    rows = [(1, text(1) + " " + text(900, 30)), (2, text(2)), (2, text(900, 30)), (None, text(900, 30)), (None, text(3)),
            (None, text(901, 30)), (4, None), (5, "")]
    kept = ran(spark, corpus_pipeline.drop_benchmark_leaks, rows, folder)
    assert sorted(r.text or "" for r in kept) == sorted([text(2), text(3), text(901, 30), "", ""])


def test_personal_data_is_replaced_in_every_row(spark, folder):
    rows = [(1, "write to ann@mail.example.com"), (1, "plain"), (None, "from 10.0.0.3 on"), (None, None), (2, "")] * 20
    clean = ran(spark, corpus_pipeline.redact_personal_data, rows, folder)
    assert {r.text for r in clean} == {"write to <email>", "plain", "from <ip> on", None, ""} and len(clean) == 100
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in clean)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_table(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_pipeline_over_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    packed = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    ids = packed.select("doc_id").distinct()
    assert 0 < ids.count() <= documents.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
