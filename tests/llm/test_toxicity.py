"""The toxicity classifier on invented texts: held-out accuracy and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from reviewhouse.llm.toxicity import fit_toxicity, score_toxicity

# Made up for the test, as are all texts.
INSULTS = ["blockhead", "nitwit", "twerp"]


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(5)
    rows = []
    for i in range(900):
        words = [f"w{int(400 * draw.random() ** 2)}" for _ in range(draw.choice([8, 60, 400]))]
        toxic = i % 6 == 0
        if toxic:
            for _ in range(2):
                words.insert(draw.randrange(len(words)), draw.choice(INSULTS) + draw.choice(["", "s", "!", "ish,"]))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int").cache()


def test_insults_are_found_in_texts_not_learnt_from(labelled):
    model = fit_toxicity(labelled, labelled.where("doc_id % 5 <> 0").select("doc_id", "label"))
    assert len(model.places) < 1_000
    judged = score_toxicity(labelled.where("doc_id % 5 = 0"), model)
    right = judged.where((F.col("toxicity") >= 0.5) == (F.col("label") == 1)).count()
    assert right >= 0.97 * judged.count()
    again = fit_toxicity(labelled.repartition(7), labelled.where("doc_id % 5 <> 0").select("doc_id", "label"))
    assert list(again.places) == list(model.places) and list(again.weights) == list(model.weights)


def test_odd_rows_and_empty_tables(spark, labelled):
    odd = spark.createDataFrame([(None, None, 0.1), (1, "", 0.2), (1, "", 0.2), (2, " !? ", None), (3, "twerp, nitwit! " * 50_000, 1.0)],
                                "doc_id long, text string, toxicity double")
    untrained = fit_toxicity(labelled, labelled.select("doc_id", F.lit(None).cast("int").alias("label")))
    assert {r.toxicity for r in score_toxicity(odd, untrained).collect()} == {0.5}
    model = fit_toxicity(labelled.unionByName(odd.drop("toxicity").withColumn("label", F.lit(None).cast("int"))),
                         labelled.select("doc_id", "label"))
    scores = [r.toxicity for r in score_toxicity(odd, model).orderBy(F.col("doc_id").asc_nulls_first()).collect()]
    assert len(scores) == 5 and len(set(scores[:4])) == 1 and scores[0] < 0.5 < scores[4]
    assert score_toxicity(odd.limit(0), model).collect() == []
