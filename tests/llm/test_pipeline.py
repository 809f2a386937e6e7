"""Stages of the corpus pipeline on small rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "site", len(t or "")) for i, t, lang in rows], SCHEMA)


def test_language_stage_drops_unknown_languages_only(spark):
    draw = random.Random(6)
    stems = {"xx": ["zor", "kel", "vim", "tak"], "yy": ["mua", "leo", "nia", "sou"]}  # two invented languages

    def text(lang, words):
        return " ".join("".join(draw.choices(stems[lang], k=3)) for _ in range(words))

    clean = [(i, text(k, draw.choice([1, 20, 60])), k) for i in range(800) for k in [draw.choice("xy") * 2]]
    other = [
        "Questa mattina il treno è arrivato in ritardo e tutti hanno aspettato sulla banchina",
        "Tänä aamuna juna saapui myöhässä ja kaikki matkustajat odottivat kylmällä laiturilla",
        "Сегодня утром поезд опоздал и все пассажиры долго ждали на холодной платформе",
        "asdkjh qwlekj zxmcnb qpwoei alskdj fhgjty mznxbc woeiru tyghbn qazwsx",
        "12 + 30 = 42",
    ]
    docs = documents(spark, clean + [(1000 + i, t, None) for i, t in enumerate(other)])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(800))


def test_stages_with_null_and_repeated_ids(spark, scratch_dir):
    draw = random.Random(9)
    words = "the river ran under an old bridge while people walked home slowly after work".split()
    good = [" ".join(draw.choices(words, k=60)) for _ in range(40)]
    junk = [" ".join([draw.choice(words).upper() + "!!"] * 40) for _ in range(40)]
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality long")
    labels.write.parquet(scratch_dir + "/labels.parquet")
    # Rows without an id, one id for two texts, and a row that occurs twice.
    odd = [(None, good[0] + " first", "en"), (None, good[1] + " second", "en"), (7, good[2] + " third", "en")]
    rows = [(i, t, "en") for i, t in enumerate(good + junk)] + odd + [(3, good[3], "en")]
    docs = documents(spark, rows)

    def texts(stage, docs):
        return sorted((str(r.doc_id), r.text) for r in stage(spark, docs, scratch_dir).select("doc_id", "text").collect())

    def listed(rows):
        return sorted((str(i), t) for i, t, _ in rows)

    assert texts(corpus_pipeline.known_language, docs) == listed(rows)
    assert texts(corpus_pipeline.good_quality, docs) == listed(r for r in rows if "!!" not in r[1])
    apart = [(None, "one two three four five six", "en"), (None, "red blue green black white grey", "en"), (5, None, "en")]
    again = [(9, apart[0][1], "en"), (5, None, "en"), (5, "a text of its own under that id", "en")]
    found = corpus_pipeline.one_of_each_group(spark, documents(spark, apart + again), "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in found) == sorted(
        [("9", apart[0][1]), ("None", apart[1][1]), ("5", "None"), ("5", again[2][1])]
    )
    # Made-up credentials, used only in this test.
    secret = [(None, "password=hunter2hunter2 here", "en"), (1, "nothing here", "en"), (1, "see password=hunter2hunter2", "en")]
    assert texts(corpus_pipeline.without_secrets, documents(spark, secret)) == listed(
        [(None, "[secret] here", "en"), (1, "nothing here", "en"), (1, "see [secret]", "en")]
    )


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality long")
    labels.write.parquet(scratch_dir + "/labels.parquet")
    docs = documents(spark, [(i, f"the river ran under bridge number {i} while people walked home", "en") for i in range(30)])
    docs = docs.selectExpr("*", "'a' as row", "'b' as row_", "'c' as _id", "'d' as _spans")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.filter("false")):
            found = stage(spark, given, scratch_dir)
            assert found.columns == docs.columns
            assert found.filter("row = 'a' and row_ = 'b' and _id = 'c' and _spans = 'd'").count() == found.count()
