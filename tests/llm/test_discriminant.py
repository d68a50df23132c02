"""The quality discriminant on texts and labels held out from it."""

import random

from pyspark.sql import functions as F

from stratus.llm import discriminant


def text(rng, good):
    words = ["".join(rng.choices("aeinorstl", k=rng.randint(2, 9))) for _ in range(rng.randint(40, 300))]
    if good:
        return " ".join(w.title() if k % 12 == 0 else w + "." * (k % 12 == 11) for k, w in enumerate(words))
    kind = rng.randrange(3)
    return " ".join(w.upper() + "!!" for w in words) if kind == 0 else " | ".join(words) if kind == 1 else " ".join(words[:4] * 50)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    labelled = [(k, k % 4 > 0, text(rng, k % 4 > 0)) for k in range(1200)]
    odd = [(5000, None, None), (5001, None, ""), (5002, None, "word " * 200_000), (5003, None, " \n\t"), (5003, None, " \n\t")]
    docs = spark.createDataFrame([(k, t, 1.0) for k, _, t in labelled + odd], "doc_id long, text string, score double").repartition(4)
    labels = spark.createDataFrame([(k, int(good)) for k, good, _ in labelled if k % 5], "doc_id long, quality int").union(spark.createDataFrame([(5000, None)], "doc_id long, quality int"))
    found = [(r.id, r.score) for r in discriminant.score_quality(docs, labels).collect()]
    assert len(found) == len(labelled) + len(odd) and all(0 <= score <= 1 for _, score in found)
    held_out = [(score >= discriminant.CUT, labelled[k][1]) for k, score in found if k < 1200 and k % 5 == 0]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)


def test_scores_without_examples_of_a_class(spark):
    docs = spark.createDataFrame([(k, f"word {k}") for k in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(6)], "doc_id long, quality int")
    span = lambda some: discriminant.score_quality(docs, some).agg(F.min("score"), F.max("score")).first()
    assert tuple(span(labels.limit(0))) == (0.5, 0.5)
    low, high = span(labels)
    assert low == high > 0.5
    assert discriminant.score_quality(docs.limit(0), labels).count() == 0


def test_statistics_sum_up_a_text():
    assert len(discriminant.statistics(b"")) == discriminant.SIZE
    assert discriminant.statistics(b"One two. \n") == discriminant.statistics(b"One two.")
