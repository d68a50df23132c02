"""The corpus pipeline from end to end on a few made-up documents."""

import corpus_pipeline
from test_text_operators import TEXTS, prose


def test_pipeline_keeps_one_clean_copy(spark, scratch):
    item = prose(50, 40)
    texts = [*TEXTS[:9], prose(60, 300) + " " + item + " " + prose(61, 300)]
    rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, data in (("some", rows), ("none", [])):
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch}/{name}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, f"{scratch}/some").collect()}
    assert 5 in found and 9 in found and not {0, 1, 2, 3, 4, 6, 7} & set(found)
    assert found[9].n_chars <= len(texts[9]) - len(item) and all(r.n_tokens * 4 == len(r.ids) for r in found.values())
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
