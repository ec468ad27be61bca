"""The whole pipeline on documents made up for the test, each with a known fate."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_unwanted_document_goes_and_clean_ones_stay(spark, tmp_path):
    rng = random.Random(6)
    words = [f"w{at}x" for at in range(3_000)]

    def prose(size=150, more=()):
        return " ".join(rng.choice(more) if more and rng.random() < 0.3 else rng.choice(words) for _ in range(size))

    insults = ["awful", "stupid", "idiots", "hateful"]
    texts = {doc_id: prose() for doc_id in range(400)}
    toxic = {doc_id: prose(more=insults) for doc_id in range(400, 520)}
    passage = prose(60)
    copies = {600: texts[1].upper(), 601: texts[2]}
    near = {602: texts[3] + " end"}
    leaked = {603: f"{prose(40)} {passage} {prose(40)}"}
    documents = texts | toxic | copies | near | leaked | {604: None, 605: ""}
    spark.createDataFrame([(doc_id, text, "en", f"s{doc_id % 7}", len(text or "")) for doc_id, text in
                           documents.items()], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(doc_id, 1, int(doc_id in toxic)) for doc_id in [*texts, *toxic]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    packed = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert len(packed & set(toxic)) <= 6 and 603 not in packed
    # One of each group of copies stays: the largest id of equal texts, the smallest of near ones.
    assert not packed & {1, 2, 602} and {600, 601, 3} <= packed
    assert len(packed & set(texts)) >= 390
