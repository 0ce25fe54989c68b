"""The filter audit against its SQL, on stored tables and on odd rows made up for the test."""

import duckdb

from playmart.llm.filter_audit import FILTER_AUDIT_SQL, failure_cells, replay_orders

KEY = ["part", "filter_order", "step"]


def audited(docs, labels):
    found = replay_orders(failure_cells(docs, labels)).toPandas().sort_values(KEY).reset_index(drop=True)
    duckdb.register("documents", docs.toPandas())
    duckdb.register("labels", labels.toPandas())
    wanted = duckdb.sql(FILTER_AUDIT_SQL).df().sort_values(KEY).reset_index(drop=True)
    return found[wanted.columns], wanted


def test_audit_equals_its_sql_on_stored_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs, labels = (spark.read.parquet(f"{data_root}/{folder}/{name}.parquet") for name in ("documents", "labels"))
        found, wanted = audited(docs.select("doc_id", "text", "lang"), labels)
        assert len(found) == 600 * wanted["part"].nunique() and found.equals(wanted.astype(found.dtypes))


def test_audit_of_copies_nulls_and_limits(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(words), " ".join(words), " ".join(words[:80] + words[:20]), " ".join(words[:79] + words[:21]), None, "", "  \t\n ",
        " ".join(w.upper() for w in words), "\x0b".join(words) + " 100%", "a b " * 120, "ABCDEFGHIJ" * 9 + "é" * 810, " ".join(words),
    ]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en", "clash") for i, t in enumerate(texts)], "doc_id long, text string, lang string, n string")
    labels = spark.createDataFrame([(i, i % 2, None if i == 4 else i % 3 == 0) for i in range(0, 12, 2)] + [(99, 1, True)], "doc_id long, quality int, toxic boolean")
    found, wanted = audited(docs, labels.selectExpr("doc_id", "quality", "int(toxic) toxic"))
    assert len(found) == 1200 and found.equals(wanted.astype(found.dtypes))


def test_audit_counts_repeated_rows_and_first_ids_without_number(spark):
    docs = spark.createDataFrame([(None, "x", "en"), (1, "x", "en"), (1, "x", "en"), (2, "y", "en"), (2, "y", "en"), (3, "y", "en")],
                                 "doc_id long, text string, lang string")
    cells = {r["mask"]: r.n for r in failure_cells(docs, docs.selectExpr("doc_id", "1 quality", "0 toxic")).collect() if r.n}
    # All fail the rule on length; the copies of a smaller id also fail the last rule.
    assert cells == {0b00001: 3, 0b10001: 3}


def test_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, toxic int")
    assert replay_orders(failure_cells(docs, docs)).count() == 0
