"""The filter audit against counting, for each order and step, the documents one by one."""

import re
from itertools import permutations

from tramline.llm.filter_audit import failure_cells, filter_interactions

LONG = " ".join(f"word{i}" for i in range(120))


def failures(doc, docs) -> set[str]:
    text = doc["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": any((d["text"] or "") == text and d["doc_id"] < doc["doc_id"] for d in docs)}
    return {letter for letter, failed in tests.items() if failed}


def counted(docs, labels) -> dict:
    failed = {d["doc_id"]: failures(d, docs) for d in docs}
    good, toxic = ({x["doc_id"] for x in labels if x[c] == 1} for c in ("quality", "toxic"))
    rows, removed_in_all = {}, {}
    for part in {d["lang"] or "" for d in docs}:
        ids = [d["doc_id"] for d in docs if (d["lang"] or "") == part]
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                earlier = set(order[:step - 1])
                left = [i for i in ids if not failed[i] & earlier]
                gone = [i for i in left if letter in failed[i]]
                rows[part, "".join(order), step] = [
                    len(left) - len(gone), len(gone), sum(letter in failed[i] for i in ids) - len(gone),
                    sum(failed[i] == {letter} for i in ids), len(good & set(gone)), len(toxic & set(gone))]
                removed_in_all[part, letter] = removed_in_all.get((part, letter), 0) + len(gone)
    return {(p, o, s): (*row, removed_in_all[p, o[s - 1]]) for (p, o, s), row in rows.items()}


def audit(spark, docs, labels) -> dict:
    cells = failure_cells(spark.createDataFrame(docs, "doc_id long, text string, lang string, mask int"),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_interactions(cells, "ABCDE").collect()}


def test_every_order_and_step(spark):
    texts = [None, "", "a few words", "a few words", LONG, LONG, LONG + " $", LONG.upper(), "same " * 150, LONG + "\n\t ",
             "SHOUT & repeat " * 90, "A", "é\U0001f600 " * 200, LONG]
    docs = [{"doc_id": 7 * i % 100, "text": t, "lang": ("en", "de", None, "")[i % 4], "mask": i} for i, t in enumerate(texts)]
    labels = [{"doc_id": d["doc_id"], "quality": i % 2, "toxic": i % 3 or None} for i, d in enumerate(docs) if i % 5]
    assert audit(spark, docs, labels + labels[:1]) == counted(docs, labels)


def test_empty_tables(spark):
    assert audit(spark, [], []) == {}
