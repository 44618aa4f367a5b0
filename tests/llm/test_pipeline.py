"""The corpus pipeline keeps clean documents and drops poor, copied and leaked ones."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tapline.llm.common import saved
from tapline.sources.tables import read_table


def test_stages_keep_the_columns_and_good_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    labels = {row.doc_id: row.quality for row in read_table(spark, sf001, "labels").collect()}
    columns = docs.columns
    for _, stage in STAGES[:-1]:
        before = docs
        docs = saved(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns and 0 < docs.count() <= before.count()
    kept = {row.doc_id for row in docs.select("doc_id").collect()}
    good = [i for i, quality in labels.items() if quality == 1]
    assert sum(i in kept for i in good) > 0.8 * len(good)
    poor = [i for i, quality in labels.items() if quality == 0]
    assert sum(i in kept for i in poor) <= 0.25 * len(poor)  # some are held out from training
    assert {row.doc_id for row in run(spark, sf001).select("doc_id").collect()} == kept


@pytest.mark.parametrize("name, stage", STAGES[:-1])
def test_stages_take_odd_rows_and_any_further_column(spark, sf001, name, stage):
    known = read_table(spark, sf001, "documents")
    docs = known.limit(40).collect()
    odd = [(None, docs[0].text), (docs[1].doc_id, docs[2].text), (docs[3].doc_id, docs[3].text), (-1, None), (-2, ""), (None, None)]
    rows = [(row.doc_id, row.text) for row in docs] + odd
    names = ["id", "hash", "text_hash", "first", "print", "predicted"]
    frame = spark.createDataFrame(
        [(*row, "en", "x", 1, *names) for row in rows],
        "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{name} string" for name in names),
    )
    kept = stage(spark, frame, sf001)
    assert kept.columns == frame.columns
    found = Counter((row.doc_id, row.id, row.predicted) for row in kept.collect())
    assert 0 < found.total() <= len(rows) and all(key[1:] == ("id", "predicted") for key in found)
    assert stage(spark, frame.limit(0), sf001).count() == 0
