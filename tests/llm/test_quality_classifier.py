"""The classifier against labels that it never sees."""

import os

from pyspark.sql import functions as F

from folioflow.llm.quality_classifier import WordShapes, document_quality, good_documents, rule_posteriors, votes


def test_agrees_with_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    rows = document_quality(spark, sf001).join(labels, "doc_id").collect()
    good, bad = ([r.accepted for r in rows if r.label == label] for label in (1, 0))
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.15 * len(bad)


def test_odd_rows(spark, make_docs):
    fine = "It was late when the last of the boats came in, and nobody had thought to light the lamps."
    docs = make_docs([(1, None), (2, ""), (3, " \n"), (4, fine), (4, fine), *((i, f"{fine} {i}") for i in range(5, 60))])
    kept = good_documents(spark, docs).collect()
    assert sorted(r.doc_id for r in kept) == [4, 4, *range(5, 60)]
    assert kept[0].asDict().keys() == set(docs.columns)
    assert good_documents(spark, docs.limit(0)).count() == 0
    assert good_documents(spark, docs.limit(3)).count() == 0


def test_posteriors_need_no_labels():
    found = rule_posteriors({"ggg": 900, "bbg": 40, "gbb": 40, "bgb": 15, "---": 5})
    assert found["ggg"] > 0.9 and max(found["bbg"], found["gbb"], found["bgb"]) < 0.1


def test_clean_texts_in_scripts_with_vowel_signs(spark, make_docs):
    # Plain sentences and junk, made up for this test.
    hindi = "गाँव के बच्चे सुबह नदी के किनारे खेलते थे और शाम को अपने घर लौट आते थे। उनकी दादी उन्हें पुरानी कहानियाँ सुनाती थीं।"
    persian = "بچه‌ها هر روز به مدرسه می‌روند و عصر به خانه برمی‌گردند، سپس کتاب‌های تازه را کنار پنجره می‌خوانند."
    english = "It was late when the last of the boats came in, and nobody had thought to light the lamps."
    assert all("b" not in votes(*WordShapes(1024).read(text)) for text in (hindi, persian, english))
    docs = [(i, f"{text} {i}") for i, text in enumerate([english] * 60 + [hindi] * 20 + [persian] * 20)]
    docs += [(i, f"$$$ BUY!! NOW!! #{i} >>> ### CLICK!! HERE!! *** $$$ FREE!! ===") for i in range(200, 220)]
    assert sorted(r.doc_id for r in good_documents(spark, make_docs(docs)).collect()) == list(range(100))


def test_clean_texts_without_spaces_and_with_quotes(spark, make_docs):
    # Plain sentences and junk, made up for this test.
    english = "It was late when the last of the boats came in, and nobody had thought to light the lamps."
    clean = [
        "村里的孩子们早上在河边玩耍，傍晚才回到自己的家。他们的奶奶常常讲古老的故事：“从前，山上住着一位老人。”大家都听得很认真。",
        "村の子供たちは朝、川のほとりで遊び、夕方になると家に帰りました。「今日は楽しかったね」と、おばあさんは静かに言いました。",
        "เด็กๆ ในหมู่บ้านเล่นอยู่ริมแม่น้ำในตอนเช้า และกลับบ้านในตอนเย็น คุณยายเล่านิทานเก่าให้พวกเขาฟังทุกคืนก่อนนอน",
        "“It’s late,” she said. “Nobody has thought to light the lamps.” “Then we’ll wait,” he answered, “and see who comes.”",
        '"It\'s late," she said. "Nobody has thought to light the lamps." "Then we\'ll wait," he answered, "and see who comes."',
        "« Il est tard », dit-elle. « Personne n’a pensé aux lampes. » Les bateaux rentraient l’un après l’autre dans le port.",
    ]
    junk = [
        "★★★ 免费！！ 点击！！ $$$ >>> ### 立即！！ 购买！！ *** ★★★ 中奖！！ === ￥￥￥",
        "★★★ 無料！！ クリック！！ $$$ >>> ### 今すぐ！！ 購入！！ *** ★★★ 当選！！ === ￥￥￥",
        "$$$ BUY!! NOW!! >>> ### CLICK!! HERE!! *** $$$ FREE!! ===",
    ]
    texts = [english] * 200 + [text for text in clean for _ in range(20)] + [text for text in junk for _ in range(20)]
    docs = make_docs([(i, f"{text} {i}") for i, text in enumerate(texts)])
    kept = {r.doc_id for r in good_documents(spark, docs).select("doc_id").collect()}
    assert kept == set(range(200 + 20 * len(clean)))
