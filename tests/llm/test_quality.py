import numpy as np
from pyspark.sql import functions as F

from adlytics.llm import quality as q


def test_pairs_in_linear_time_equal_all_pairs():
    numbers, values, counts = q.features(["a few words and more words", "", "ODD!! 12"])
    rng = np.random.default_rng(1)
    model = q.FactorisationMachine(rng.normal(0, 0.3, (2**q.WORD_BITS + len(q.FIGURES), 5)), 0.1)
    start = 0
    for count, score in zip(counts, model.scores(numbers, values, counts)):
        n, x = numbers[start: start + count], values[start: start + count]
        total = 0.1 + sum(model.table[n, 0] * x)
        total += sum(model.table[n[i], 1:] @ model.table[n[j], 1:] * x[i] * x[j] for i in range(count) for j in range(i))
        assert np.isclose(score, 1 / (1 + np.exp(-total)))
        start += count


def test_held_out_documents_are_told_apart(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = q.quality_scores_job(spark, medium).join(labels, "doc_id").where("held_out").select((F.col("predicted") == F.col("quality")).alias("right")).collect()
    assert sum(r.right for r in rows) >= 0.95 * len(rows) > 50


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good text here", "x"), (1, "good text here", "x"), (2, None, None), (None, "", "y")], "doc_id bigint, text string, score string")
    model = q.fit_quality(spark.createDataFrame([("good text", 1), ("BAD!!", 0), (None, 1), ("x", None), ("y", 7)], "text string, label int"))
    assert q.drop_poor_documents(docs, model, 0.0).columns == docs.columns
    assert q.drop_poor_documents(docs, model, 0.0).count() == 4
    assert q.drop_poor_documents(docs.limit(0), q.fit_quality(docs.selectExpr("text", "1 AS label").limit(0))).count() == 0
