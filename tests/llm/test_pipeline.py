"""Pipeline stages on small made-up documents."""

from corpus_pipeline import keep_first_copies


def test_one_row_of_each_group_of_copies_stays(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(5, text("a")), (5, text("a")),  # a row that came twice
            (None, text("b")), (None, text("b")), (None, text("c")),  # rows without an id
            (7, text("a") + " more"), (7, text("d")),  # one id with two texts, of which one is a near copy
            (9, text("e")), (8, text("e")), (None, text("e")), (10, None), (11, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text) for r in keep_first_copies(spark, docs, "").collect()]
    expected = [(5, text("a")), (None, text("b")), (None, text("c")), (7, text("d")), (8, text("e")), (10, None), (11, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)
