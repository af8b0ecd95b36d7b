from wardbook.llm.contamination import clean_documents
from wardbook.llm.near_copies import one_of_each_class


def test_documents_may_have_any_columns(spark):
    names = ["_hash", "_kept", "_text", "_hit", "_rows", "id", "key"]
    rows = [(i, text, *range(len(names))) for i, text in enumerate(["a b c d e f", "a b c d e f", "one two three", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 2, 3}
    clean = clean_documents(docs, spark.createDataFrame([("x", "one two three")], "item_id string, text string"))
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {0, 1, 3}
