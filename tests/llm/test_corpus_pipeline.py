"""The stages one after the other on a few made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, make_docs):
    rng = random.Random(6)
    words = "the of and it was in to on a house river old light late boat lamp road green stone".split()

    def line(n):
        return " ".join(rng.choices(words, k=n)) + "."

    notice = "This page is shown to every visitor of the site until the end of the month."  # made up for this test
    fine = [(i, f"{line(30)}\n{notice}\n{line(40)}", "ab"[i % 2]) for i in range(60)]
    junk = [(i, "BUY!! NOW!! " * 20, "a") for i in range(60, 70)]
    copies = [(i, fine[i - 70][1], "b") for i in range(70, 75)]
    docs = make_docs([*fine, *junk, *copies, (75, None), (76, "")])
    seen = [docs]
    for _, stage in corpus_pipeline.STAGES:
        seen.append(stage(spark, seen[-1], "unused").cache())
    good, lines, groups, mixed, packed = seen[1:]
    assert {r.doc_id for r in good.collect()} == {*range(60), *range(70, 75)}
    assert sum(notice in r.text for r in lines.collect()) == 1
    kept = {r.doc_id for r in groups.collect()}
    assert kept >= set(range(60)) and len(kept) == 61  # the copies lost all lines, and one empty text stays
    assert {r.doc_id for r in mixed.collect()} <= kept and mixed.columns == docs.columns
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in mixed.collect()}


def test_empty_table(spark, make_docs):
    docs = make_docs([(1, "x")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "unused")
    assert docs.count() == 0


def test_stages_take_any_extra_columns(spark, make_docs, tmp_path):
    names = ["of", "mix", "gone", "row", "nth", "text2"]
    texts = ["It was late when the last of the boats came in, and nobody had thought to light the lamps %d." % i for i in range(30)]
    docs = make_docs([(i, text, "ab"[i % 2]) for i, text in enumerate(texts)])
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in names})
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(number)))
        after = spark.read.parquet(str(tmp_path / str(number)))
        assert after.count() > 0, name
        if number < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns
            assert after.select(*names).distinct().collect() == [tuple(f"own {n}" for n in names)], name
        docs = after
