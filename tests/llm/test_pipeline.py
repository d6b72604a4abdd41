"""The pipeline's stages on made-up documents with one fault each."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    draw = lambda n: " ".join("abcdefgh"[rng.randrange(8)] + rng.choice(["la", "mi", "no", "re"]) * rng.randrange(1, 4) + str(rng.randrange(999)) for _ in range(n))
    clean = {i: draw(90) + "\n" + draw(20) for i in range(20)}
    item = draw(15)
    faulty = {
        20: "12 34\n!!",
        21: clean[3].replace("\n", " \n"),
        22: "first " + clean[4].replace("\n", " "),
        23: f"{draw(30)} {item} {draw(30)}",
        24: draw(40) + "\n" + clean[5].split("\n")[1],
        25: None,
    }
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in (clean | faulty).items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, gone = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert kept.columns == docs.columns
        ids = lambda table: {r.doc_id for r in table.select("doc_id").collect()}
        gone[name] = ids(docs) - ids(kept)
        docs = kept
    assert gone == {"language": {20, 25}, "lines": {21}, "similar": {22}, "benchmark": {23}}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts == clean | {24: faulty[24].split("\n")[0]}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(texts)


def test_unlabelled_documents_stay(spark):
    rows = [(1, "ein Text", None), (2, None, None), (3, "12 !", None), (4, "текст", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").collect() == []
