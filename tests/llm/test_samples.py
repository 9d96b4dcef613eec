"""What models learn from: the same rows each time, all classes, and all parts of long texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendlens.llm import quality, samples


def test_rare_classes_are_learned_too(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2000 == 0, "rare").otherwise("common").alias("kind"))
    found = dict(samples.learning_rows(docs, "doc_id", 500, "kind").groupBy("kind").count().collect())
    free = docs.where(~samples.held_out(F.col("doc_id")) & (F.col("kind") == "rare")).count()
    assert found["rare"] == free > 0 and 180 < found["common"] < 320
    assert samples.learning_rows(docs.limit(0), "doc_id", 500, "kind").count() == 0


def test_stretches_reach_the_end_of_long_texts(spark):
    texts = ["short", None, "a" * 50 + "b" * 50 + "c" * 50 + "d" * 50]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in frame.select(samples.stretches(F.col("text"), 40, 4)).collect()] == [
        "short", None, "\n".join([10 * "a", 10 * "b", 10 * "c", 10 * "d"])]


def test_a_document_bad_only_at_its_end_teaches_that(spark):
    """All texts are made up for the test; bad documents start with as many good lines as the learning sample once read."""
    good, bad = "The river rose slowly over the quiet fields.\n", "BUY NOW!!! $$$ 99999 CLICK CLICK CLICK >>>\n"
    rows = [(i, good * 600 if i % 2 else good * 450 + bad * 2000, i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(docs.drop("quality"), docs.drop("text"))
    assert model.scores([bad.encode() * 5])[0] < 0.3 < model.scores([good.encode() * 5])[0]
