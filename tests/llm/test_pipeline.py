"""The corpus pipeline from end to end, on documents made up for the test."""

import random

import corpus_pipeline


def test_stages_drop_copies_and_repeats_and_encode_the_rest(spark, workdir):
    pick = random.Random(11)
    words = {"en": "the and of with house water river often green under".split(), "de": "der und von mit haus wasser fluss oft grün unter".split()}
    text = lambda lang, n: " ".join(pick.choices(words[lang], k=n))
    passage = text("en", 70)
    rows = [(i, text(lang, 150), lang, f"source {i % 3}", 0) for i in range(60) for lang in [["en", "de"][i % 2]]]
    rows += [(100, rows[0][1], "en", "source 0", 0), (101, None, None, None, None), (102, "1234 5678", None, "source 1", 9)]
    rows += [(i, f"{text('en', 60)} {passage} {text('en', 60)}", "en", "source 2", 0) for i in (110, 111)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, workdir), name)
        assert docs.columns == before.columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert 101 not in kept["language"] and 102 not in kept["language"] and 100 in kept["language"]
    assert kept["near_copies"].keys() == kept["language"].keys() - {100}
    assert {i for i, t in kept["repeats"].items() if t != kept["near_copies"][i]} == {110, 111}
    assert not any(passage in t for t in kept["repeats"].values())

    tokens = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in tokens.collect()} == kept["mix"].keys()
    assert tokens.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
