"""Language identification: held-out accuracy and odd rows."""

import random

from pyspark.sql import functions as F

from ledgerline.llm import language

#: Made-up vocabularies: two close pairs and an unlisted language.
SYLLABLES = {
    "en": "the ing and tion er th ly wh st ble",
    "de": "der ung und lich er sch keit die zu ein",
    "fr": "les tion et ment eau qu é oi le aux",
    "es": "los ción y mente ue ez ó as el dad",
    "xx": "kala mbwa tuku nzi gqo wena umu",
}


def table(spark, per_language=60):
    rng = random.Random(2)
    rows = []
    for lang, parts in SYLLABLES.items():
        for _ in range(per_language):
            words = ["".join(rng.choices(parts.split(), k=rng.randrange(1, 4))) for _ in range(rng.randrange(8, 60))]
            rows.append((len(rows), " ".join(words), lang, 0))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


def test_held_out_accuracy(spark):
    docs = table(spark)
    held_out = language.remainder("doc_id", 4) == 2
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model).withColumnRenamed("score", "s").join(docs, "doc_id")
    right, total = found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 40 and right >= 0.95

    odd = [(1, None), (2, ""), (3, "12 ?! 3"), (4, "É"), (5, "a"), (5, "a"), (None, "the thing " * 50_000)]
    rows = spark.createDataFrame(odd, "doc_id long, text string")
    known = {r.doc_id: r.lang_pred for r in language.identify(rows, model).collect()}
    assert [known[i] for i in (1, 2, 3)] == ["und"] * 3
    assert known[4] in SYLLABLES and known[5] in SYLLABLES and known[None] == "en"
    assert language.identify(rows.limit(0), model).collect() == []


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs)).collect()} == {"und"}
