"""The corpus pipeline from end to end, over a small corpus with planted copies, passages and test items.

All texts are made up for the test.
"""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tramline.llm import packing, repeats


def sentences(seed, n):
    """Lines of made-up prose, which the quality rules take for content."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuv") for _ in range(rng.randint(3, 9)))
    return "\n".join(" ".join(word() for _ in range(rng.randint(14, 20))).capitalize() + "." for _ in range(n))


def test_each_stage_does_its_part(spark, tmp_path):
    passage, item = sentences("passage", 4), sentences("item", 3)
    texts = [sentences(i, 12) for i in range(40)]
    texts += [texts[0], texts[1].replace("\n", " ", 1)]  # 40, 41: copies
    texts += [f"{sentences(42, 9)}\n{passage}\n{sentences(43, 6)}", f"{sentences(44, 7)}\n{passage}\n{sentences(45, 8)}"]  # 42, 43: one passage
    texts += [f"{sentences(46, 9)}\n{item}", "too short", "Menu\nHome\nLogin\n" * 40, None, ""]  # 44: a test item; 45 to 48: nothing to keep
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 45), 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path))
    own = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.start)):
        own.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u4").tolist())
    assert set(own) == {*range(40), 42, 43}
    encode = Tokenizer.from_file(packing.tokenizer_path()).encode
    assert all(own[i] == encode(texts[i], add_special_tokens=False).ids + [2] for i in range(40))
    assert all(len(own[i]) < len(encode(texts[i]).ids) - 150 for i in (42, 43))  # the passage is gone from both

    stored = packed.inputFiles()[0].removeprefix("file:")
    stored = stored[stored.index("/") :].replace("//", "/")
    assert os.listdir(os.path.dirname(os.path.dirname(stored))) == [str(len(corpus_pipeline.STAGES) - 1)]


def test_cutting_repeats_keeps_all_other_columns(spark):
    shared = sentences("shared", 5)
    texts = [f"{sentences(1, 2)}\n{shared}", f"{shared}\n{sentences(2, 2)}", sentences(3, 4), None, ""]
    docs = spark.createDataFrame([(i, t, f"own {i}") for i, t in enumerate(texts)], "doc_id long, text string, repeats string")
    got = {r.doc_id: r for r in repeats.drop_repeats(docs).orderBy("doc_id").collect()}
    assert repeats.drop_repeats(docs).columns == docs.columns
    assert [got[i].repeats for i in range(5)] == [f"own {i}" for i in range(5)]
    assert (got[0].text.strip(), got[1].text.strip()) == (sentences(1, 2), sentences(2, 2))
    assert [got[i].text for i in (2, 3, 4)] == [texts[2], "", ""]
    assert repeats.drop_repeats(docs.filter(F.lit(False))).count() == 0
