from collections import Counter

from corpus_pipeline import near_duplicates
from obskit.llm.mixing import mixed_documents


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    a, b, c = ("one two three four five six", "red green blue black white grey", "up down left right in out")
    rows = [(1, a), (1, b), (2, a), (None, c), (None, c), (None, b)]
    kept = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == {(1, a): 1, (1, b): 1, (None, c): 1}


def test_sources_reach_their_targets_without_ids(spark):
    for doc_id in (None, 5):
        rows = [(doc_id, s, f"{s} {i} x y") for s in "abc" for i in range(300)]
        docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
        mixed = mixed_documents(docs)
        assert mixed.columns == docs.columns
        # Weights 1, 2 and 3 of 900 documents with equal lengths.
        assert Counter(r["source"] for r in mixed.collect()) == {"a": 150, "b": 300, "c": 450}
