import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_sorted_by_id, documents
from tillhouse.llm import removal


@pytest.mark.parametrize("filter_words", [removal.FILTER_WORDS, 16, 1])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(removal, "FILTER_WORDS", filter_words)
    docs = documents(spark, ["text"] * 900).withColumns(
        dict.fromkeys(["key", "word", "bits"], F.lit("mine"))
    )
    result = removal.anti_join_keys(
        docs, F.nullif("doc_id", F.lit(3)), spark.range(0, 2000, 3).toDF("key")
    )
    assert collect_sorted_by_id(result) == [
        row for row in collect_sorted_by_id(docs) if row.doc_id % 3 or row.doc_id == 3
    ]
