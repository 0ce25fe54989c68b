"""Stages of the corpus pipeline on small tables with odd rows."""

import corpus_pipeline


def test_one_document_of_each_group_stays(spark, scratch):
    story = " ".join(f"word{i}" for i in range(40))
    rows = [(1, story, "a"), (2, story, "b"), (3, story + " end", "a"), (4, "something else", "a"), (4, "something else", "b"),
            (4, "same id, other text", "a"), (5, None, "a"), (6, "", "a"), (None, "no id", "a"), (None, "no id", "a"), (None, story, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    left = corpus_pipeline.keep_one_of_each(spark, docs, scratch)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=repr) == sorted(
        [(1, story), (4, "something else"), (4, "same id, other text"), (5, None), (6, ""), (None, "no id"), (None, story)], key=repr)


def test_other_texts_of_a_copys_id_stay(spark, scratch):
    story = " ".join(f"word{i}" for i in range(60))
    item = "how many old wooden boats are in the small harbour today"
    rows = [(1, story), (4, story + " end"), (4, "a text of its own"), (5, f"first this: {item}"), (5, "a clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each(spark, docs, scratch)
    assert sorted(tuple(r) for r in left.collect()) == sorted([rows[0], *rows[2:]])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(tuple(r) for r in corpus_pipeline.drop_benchmark_copies(spark, docs, scratch).collect()) == sorted([*rows[:3], rows[4]])
