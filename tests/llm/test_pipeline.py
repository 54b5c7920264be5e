"""The corpus pipeline on rows without an id, and with repeated ones."""

import random

import corpus_pipeline


def test_rows_are_judged_by_themselves(spark, tmp_path):
    draw = random.Random(8)

    def text(n=40):
        return " ".join(f"{draw.choice(['alpha', 'beta', 'gamma', 'delta'])}{''.join(draw.choices('abcdefgh', k=4))}" for _ in range(n))

    # "grumbold" stands for an insult, made up for the test.
    docs = [(i, text() + (" you grumbold" if i % 3 == 0 else "")) for i in range(240)]
    labels = [(i, int(i % 3 == 0)) for i in range(240)]
    passage, copied, clean = text(12), text(), text()
    docs += [(None, text() + " you grumbold"), (None, f"{text()} {passage}"), (None, copied), (900, copied), (900, copied), (None, None),
             (901, clean), (901, text() + " you grumbold"), (901, f"{text()} {passage}")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        left = stage(spark, left, str(tmp_path))
        assert left.columns == ["doc_id", "text"]
    wanted = [row for row in docs[:240] if row[0] % 3] + [(900, copied), (None, None), (901, clean)]
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, wanted))
