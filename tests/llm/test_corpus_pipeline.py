"""The whole pipeline on a small made-up folder."""

import corpus_pipeline
from shelfscope.sources.tables import fresh_output_path, table_path, write_parquet

from .conftest import ODD_TEXTS, prose


def test_every_stage_takes_effect(spark, documents):
    """The credential is invented for this test."""
    article, item = prose(1, 120), prose(2, 30)
    texts = [article, article + " end", prose(3, 60) + "\n" + item + "\n" + prose(4, 40), prose(5, 80) + " password=hunter2hunter2 ", "too short", *ODD_TEXTS[:6]]
    folder = fresh_output_path(spark, "corpus")
    write_parquet(documents(texts), table_path(folder, "documents"))
    write_parquet(spark.createDataFrame([("b1", item)], "item_id string, text string"), table_path(folder, "benchmark"))
    result = corpus_pipeline.run(spark, folder)
    rows = {row.doc_id: row for row in result.collect()}
    assert rows.keys() == {0, 2, 3}
    assert rows[0].text == article and item not in rows[2].text and prose(3, 60) in rows[2].text
    assert "hunter2hunter2" not in rows[3].text and "[secret]" in rows[3].text
    assert all(row.n_chars == len(row.text) for k, row in rows.items() if k)
    added = set(result.columns) - set(documents(texts).columns)
    assert len(added) >= 1


def test_no_documents(spark, documents):
    folder = fresh_output_path(spark, "corpus")
    write_parquet(documents(ODD_TEXTS).limit(0), table_path(folder, "documents"))
    write_parquet(spark.createDataFrame([], "item_id string, text string"), table_path(folder, "benchmark"))
    assert corpus_pipeline.run(spark, folder).count() == 0
