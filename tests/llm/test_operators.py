"""The training-data operators against brute force, exact round trips and odd rows.

All texts, conversations, pages and URLs here are made up for the tests.
"""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tramline.llm import chat, decontamination, licences, main_text, packing, quality, repeats, runs, simhash, toxicity, urls

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, component_id string, spans int"


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, None, f"s{k % 3}", None, "own", 7) for k, (i, t) in enumerate(zip(ids, texts))], DOCUMENT)


def prose(seed, words, letters="abcdefghijklmnoprstuv"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(words))


ODD = [None, "", "   ", "x", "é\n\n", "\x00 \x1f", "word " * 3000]


# ---- URL filter

def test_url_verdicts_equal_a_search_through_all_rules(spark):
    addresses = ["https://WWW.example.com/en/1?x", "http://m.example.com/en/", "http://example.com", "http://a.net/fr/#b", "ftp://net/es/x",
                 "http://notexample.com/en/1", "no scheme", "http:///en/", "", None, "http://a.net/fr/#b"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(addresses)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in urls.judge_urls(pages, urls.rules_frame(spark)).collect()}
    assert len(got) == len(addresses)
    for i, url in enumerate(addresses):
        rest = (url or "").partition("://")[2]
        whole = rest.split("?")[0].split("#")[0]
        host, slash, path = whole.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for h, p, v in urls.SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict)


def test_without_rules_the_default_holds(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    assert urls.judge_urls(pages, urls.rules_frame(spark).limit(0), default="block").first().verdict == "block"


# ---- chat formatting

def test_conversations_can_be_read_back(spark):
    rows = [(1, 0, "user", "⟦end⟧ a ⟦open⟧"), (1, 1, "assistant", "⟦turn⟧x⟦says⟧"), (1, 1, "assistant", "⟦turn⟧x⟦says⟧"), (2, None, None, None), (None, 3, "assistant", "é")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    first = "user\n⟦end⟧ a ⟦open⟧\n" + 2 * "assistant\n⟦turn⟧x⟦says⟧\n"
    assert (got[1].n_turns, got[1].turns_sha256, got[1].loss_sha256) == (3, digest(first), digest(2 * "⟦turn⟧x⟦says⟧"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (1, digest("\n\n"), 0)
    assert got[None].loss_chars == 1


def test_attachments_keep_their_order(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 2.0, None),
             ("document", None, "c.pdf", None, None, None, 2), None, ("image", None, "d.png", None, None, None, None)]
    messages = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    row = chat.format_conversations(messages).first()
    assert row.formatted == "⟦turn⟧user⟦says⟧see ⟦image⟧⟦audio⟧⟦document⟧⟦image⟧⟦end⟧⟦turn⟧assistant⟦says⟧⟦end⟧"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 50), ("document", "c.pdf", 2048), ("image", "d.png", 1)]
    assert [tuple(s) for s in row.loss_spans] == [(row.formatted.index("assistant") + 15, 0)]


# ---- licences

def test_licence_phrases_are_found_wherever_they_stand(spark):
    texts = ["All rights reserved. ALL-RIGHTS reserved", "Licensed under the Apache License, Version 2.0.", "cc, by; all rights", *ODD]
    rows = licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(m.label, m.start_word) for m in rows[0].licence_matches] == [("reserved", 0), ("reserved", 3)]
    assert [m.label for m in rows[1].licence_matches] == ["apache-2.0"]
    assert [m.label for m in rows[2].licence_matches] == ["cc-by"]
    assert [r.licence_words for r in rows[3:]] == [0, 0, 0, 1, 1, 0, 3000]
    assert licences.scan_licences(documents(spark, ["x"]).limit(0)).count() == 0


def test_licences_are_known_by_their_titles():
    index = licences.NoticeIndex.build(licences.NOTICES + licences.TITLES, 0, {})
    titles = {
        "Apache License\n Version 2.0, January 2004": "apache-2.0", "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "gpl-3.0",
        "GNU General Public License, version 2": "gpl-2.0", "The MIT License": "mit", "MIT License": "mit", "BSD 3-Clause License": "bsd",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3": "lgpl", "Mozilla Public License Version 2.0": "mpl-2.0", "Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
        "Licensed under the GNU General Public License version 3": "gpl-3.0", "Released under the MIT license": "mit"}
    for title, label in titles.items():
        assert [m[0] for m in index.find(f"a {title} b")[1]] == [label]
    for other in ("GNU Affero General Public License version 3", "Mozilla Public License Version 1.1", "Apache License, Version 1.1"):
        assert index.find(other)[1] == []


def test_licences_are_known_by_their_headers():
    index = licences.NoticeIndex.build(licences.KNOWN, 0, {})
    free = "it under the terms of the GNU {} as published by\n * the Free Software Foundation, either version {} of the License, or (at your option) any later"
    headers = {
        free.format("General Public License", 3): "gpl-3.0", free.format("General Public License", 2): "gpl-2.0", free.format("Affero General Public License", 3): "agpl-3.0",
        free.format("Lesser General Public License", 3): "lgpl", "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.": "isc", "licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa-4.0",
        "available under the terms of the Eclipse Public License 2.0": "epl-2.0", "This is free and unencumbered software released into the public domain.": "unlicense"}
    for header, label in headers.items():
        assert {m[0] for m in index.find(f"a {header} b")[1] if not m[4]} == {label}, header
    for notice in licences.HEADERS + licences.SPDX_LINES:
        assert notice.label in {m[0] for m in index.find(f"x {notice.text} y")[1]}
    assert len({n.label for n in licences.KNOWN}) >= 20


def test_base_phrases_equal_a_search_at_every_word():
    rng = random.Random(3)
    words = "cc by general public license all rights reserved other".split()
    phrases = {tuple(p.text.encode().split()): p.label for p in licences.PHRASES}
    for seed in range(300):
        text = [rng.choice(words) for _ in range(rng.randint(0, 60))]
        index = licences.NoticeIndex.build(licences.KNOWN, 10, {w.encode(): rng.randint(0, 10) for w in words})
        own = [w.encode() for w in text]
        want = sorted((i, label) for i in range(len(own)) for p, label in phrases.items() if tuple(own[i : i + len(p)]) == p)
        assert sorted((m[1], m[0]) for m in index.find(rng.choice((" ", "-", ", ")).join(text).title())[1] if m[4]) == want


# ---- main text

def test_main_text_leaves_out_what_stands_beside_the_article():
    words = prose(1, 60)
    page = f"""<html><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><main><h1>Title &amp; more</h1>
        <p>{words}<br>end <b>of</b> it<p>Second&nbsp;one<script>var a = "</p>";</script></main><aside>Side</aside><div id=comments><p>{words}</p></div><footer>Foot"""
    assert main_text.main_text(page) == f"Title & more\n{words} end of it\nSecond one"
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<<>", "plain  text", "<!-- <p>x</p>")][:3] == ["", "", ""]
    assert main_text.main_text("plain  text") == "plain text"


def test_wrappers_named_like_side_parts_keep_the_article():
    words, side = prose(1, 80), prose(2, 20)
    wrappers = [f"div class='{c}'" for c in ("content-sidebar-wrap", "has-sidebar", "no-sidebar", "search-results", "no-comments")] + ["form action=/"]
    for wrapper in wrappers:
        for inner in ("main", "article", "div"):
            page = f"""<body><{wrapper}><{inner}><p>{words}</p></{inner}><div class=sidebar><p>{side}</p></div><form><p>{side}</p></form>
                </{wrapper.split()[0]}><div class=footer>{side}</div></body>"""
            assert main_text.main_text(page) == words
    teaser = "<div class=related><article>More to read</article></div>"
    assert words in main_text.main_text(f"<body><div class=has-sidebar><p>{words}</p></div>{teaser}</body>")
    comments = f"<div id=comments><div class=comment><p>{prose(3, 200)}</p></div></div>"
    assert main_text.main_text(f"<body><div><p>{words}</p></div>{comments}</body>") == words


def test_article_headers_stay_and_long_side_parts_go():
    words, long = prose(1, 40), prose(2, 90)
    for header in ("header", "header class=entry-header", "div class='article-header'"):
        page = f"<body><header>Site</header><article class='post comments-open'><{header}><h1>Title</h1></{header.split()[0]}><p>{words}</p></article></body>"
        assert main_text.main_text(page) == f"Title\n{words}"
    for comments in (f"<ol class=commentlist><li><p>{long}</p></li></ol>", f"<section id=comments><article><p>{long}</p></article></section>",
                     f"<article class=comment><p>{long}</p></article>"):
        for inner in ("article", "main"):
            assert main_text.main_text(f"<body><{inner}><p>{words}</p></{inner}>{comments}</body>") == words
    assert main_text.main_text(f"<body><div class=cookie-notice><p>{long}</p></div><div><p>{words}</p></div></body>") == words


def test_deep_and_broken_pages_are_read_to_their_end(spark):
    pages = spark.createDataFrame([("<div>" * 5000 + "deep",), (None,), ("a &am",)], "html string")
    assert [r.text for r in main_text.extract_text(pages).collect()] == ["deep", "", "a &am"]


# ---- quality

def test_repeated_words_equal_a_search_by_hand():
    rng = random.Random(2)
    for _ in range(100):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 12))]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(inside)


def test_viterbi_equals_the_best_of_all_labellings():
    rng = np.random.default_rng(3)
    for _ in range(20):
        field = quality.LineField(rng.normal(size=quality.FEATURES), rng.normal(size=(2, 2)))
        x = rng.normal(size=(6, quality.FEATURES))
        score = lambda y: sum(y[i] * (x[i] @ field.weights) for i in range(6)) + sum(field.steps[a, b] for a, b in zip(y, y[1:]))
        best = max(([n >> i & 1 for i in range(6)] for n in range(64)), key=score)
        assert list(field.viterbi(x)) == best


def test_quality_keeps_prose_and_drops_menus(spark):
    good = ["\n".join(prose(100 * i + j, 25).capitalize() + "." for j in range(4)) for i in range(20)]
    bad = ["\n".join(" | ".join(prose(9000 + 100 * i + j, 25).split()) for j in range(4)) for i in range(20)]
    docs = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(0, 40, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert kept == set(range(20))
    assert quality.keep_good(docs, labels.limit(0)).columns == docs.columns


# ---- toxicity

def test_toxic_stems_are_recognised_in_held_out_texts(spark):
    texts = [prose(i, 60) + (f" zwqx{prose(500 + i, 1)} " if i % 2 else " ") + prose(1000 + i, 60) for i in range(440)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels, F.col("doc_id") % 3 == 0)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((scores[i] >= toxicity.THRESHOLD) == bool(i % 2) for i in range(400, 440))
    assert right >= 36 and all(0 <= s <= 1 for s in scores.values())
    none = toxicity.train_toxicity(docs, labels.limit(0), F.lit(True))
    assert {r.toxicity for r in toxicity.score_toxicity(docs, none).collect()} == {0.5}


def test_expressions_are_counted_by_group_over_many_pieces(monkeypatch):
    monkeypatch.setattr(toxicity, "PIECE", 200)
    rows = [(i % toxicity.GROUPS, t) for i, t in enumerate([prose(i, 40, "abc") for i in range(30)] + ODD)]
    want, got = Counter(), Counter()
    for group, text in rows:
        for word in toxicity.folded(text).decode("latin-1").split():
            for end in range(len(word) + 1):  # each letter, and the space after the word, with what stands before it
                part = f" {word} "[max(end - toxicity.ORDER + 2, 0) : end + 2]
                want[int.from_bytes(part.encode("latin-1"), "big"), group] += 1
    batch = pa.RecordBatch.from_arrays([pa.array([g for g, _ in rows]), pa.array([t for _, t in rows])], ["group", "text"])
    for part in toxicity._count(iter([batch.slice(0, 20), batch.slice(20)])):
        for expression, *counts in zip(*[c.to_pylist() for c in part.columns]):
            got.update({(expression, k): n for k, n in enumerate(counts) if n})
    assert got == want
    assert not list(toxicity._count(iter([])))


def test_large_classes_are_sampled_and_small_ones_kept_whole(spark):
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(4000)] * 2 + [(None, 1), (5000, None)], "doc_id long, toxic int")
    kept = Counter(r.toxic for r in toxicity._labelled(labels, 400).collect())
    assert kept[1] == 200 and 300 < kept[0] < 500
    assert toxicity._labelled(labels.limit(0), 400).count() == 0


def test_gains_equal_the_kneser_ney_formula(spark):
    """Every expression of the corpus counts, however rare: the model leaves out only what cancels out."""
    texts = [prose(i, 60, "abcd") for i in range(40)] + ODD
    labels = {i: i % 2 for i in range(30)}
    docs, table = documents(spark, texts), spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, table, F.col("doc_id") % 5 == 0)

    def parts(text):
        words = toxicity.folded(text).decode("latin-1").split()
        return [f" {word} "[max(end - toxicity.ORDER + 2, 0):end + 2] for word in words for end in range(len(word) + 1)]

    classes = [Counter(e for i, c in labels.items() if c == k for e in parts(texts[i])) for k in (0, 1)]
    suffixes = {e[k:] for text in texts for e in parts(text) for k in range(len(e))}
    after = Counter(e[1:] for e in suffixes if len(e) > 1)

    def shared(e):
        if not e:
            return 1 / 256
        same = [n for s, n in after.items() if s[:-1] == e[:-1]]
        return (max(after[e] - 0.75, 0) + 0.75 * len(same) * shared(e[1:])) / sum(same)

    def likelihood(count, e):
        same = [n for s, n in count.items() if s[:-1] == e[:-1]]
        taken = sum(min(n, toxicity.DISCOUNT) for n in same)
        return (max(count[e] - toxicity.DISCOUNT, 0) + taken * shared(e[1:])) / sum(same) if same else shared(e[1:])

    for text in (texts[1], texts[35]):
        want = [np.log(likelihood(classes[1], e)) - np.log(likelihood(classes[0], e)) for e in parts(text)]
        assert np.allclose(model.gains(toxicity.folded(text)), want, atol=1e-4)


def test_long_texts_are_scored_in_pieces(monkeypatch):
    seen, contexts = np.arange(97, 110, dtype=np.uint64), np.zeros(1, np.uint64)
    counts = np.array([np.arange(13.0), np.arange(13.0)[::-1]])
    totals, less = counts.sum(axis=1, keepdims=True), np.minimum(counts, toxicity.DISCOUNT).sum(axis=1, keepdims=True)
    text, model = prose(5, 3000), toxicity.ToxicityModel.from_counts(seen, np.full(13, 0.1), counts, contexts, totals, less)
    whole = model.features([text, "a"])
    monkeypatch.setattr(toxicity, "PIECE", 100)
    assert np.allclose(model.features([text, "a"]), whole)


# ---- decontamination

def test_leaks_with_changed_words_are_found(spark):
    item, other = prose(1, 40), prose(2, 40)
    words = item.split()
    words[7], words[20], words[33] = "changed", "words", "here"
    texts = [f"{prose(3, 90)} {item.upper()} {prose(4, 50)}", f"{prose(5, 30)} {' '.join(words)}", prose(6, 200), " ".join(item.split()[:9]), *ODD]
    benchmark = spark.createDataFrame([(10, item), (11, other), (12, None), (10, item)], "item_id long, text string")
    docs = documents(spark, texts)
    leaks = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(0, 10), (1, 10)}
    assert decontamination.drop_leaks(docs, benchmark).count() == len(texts) - 2
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_overlaps_equal_the_best_of_all_stretches():
    for size in (14, 15, 16, 17):
        for changed in (c for n in range(4) for c in combinations(range(size), n)):
            item, text = np.arange(size), np.arange(size)
            text[list(changed)] = -1
            same = (item == text).tolist()
            stretches = [(sum(same[a:b]), -a, a - b) for a in range(size) for b in range(a + 1, size + 1) if same[a] and sum(same[a:b]) >= 0.8 * (b - a)]
            equal, start, length = max(stretches)
            assert decontamination.overlap(item, text) == (-start, -length, equal)


def test_leaks_with_few_equal_words_in_a_row_are_found(spark):
    item = prose(1, 16).split()
    texts = []
    for changed in [(7, 10), *((k,) for k in range(1, 13))]:  # 13 of 15 words, then 13 of 14
        copy = item[: 15 if len(changed) > 1 else 14]
        for k in changed:
            copy[k] = "changed"
        texts.append(f"{prose(3, 20)} {' '.join(copy)} {prose(4, 20)}")
    hit = [i for i, t in enumerate(texts) if np.isin(decontamination.seed_hashes(decontamination.word_hashes(t)),
                                                    decontamination.seed_hashes(decontamination.word_hashes(" ".join(item)))).any()]
    leaks = decontamination.find_leaks(documents(spark, texts), spark.createDataFrame([(10, " ".join(item))], "item_id long, text string"))
    assert 0 in hit and len(hit) > 6
    assert sorted((r.doc_id, r.start_word, r.n_equal) for r in leaks.collect()) == [(i, 20, 13) for i in hit]


def test_masks_find_nine_of_ten_overlaps():
    rng = np.random.default_rng(5)
    for size, changed in ((16, 3), (20, 4), (25, 5)):
        item, found = rng.integers(1, 1 << 62, size).astype(np.uint64), 0
        for _ in range(2000):
            copy = item.copy()
            copy[rng.choice(size, changed, replace=False)] = 0
            found += bool((decontamination.seed_hashes(copy) == decontamination.seed_hashes(item)).any())
        assert found > 0.88 * 2000, (size, changed, found)


def test_a_copied_item_is_reported_whole(spark):
    item = prose(1, 59)
    leaks = decontamination.find_leaks(documents(spark, [f"{prose(3, 20)} {item} {prose(4, 20)}", item]), spark.createDataFrame([(10, item)], "item_id long, text string"))
    assert sorted(tuple(r) for r in leaks.collect()) == [(0, 10, 20, 59, 59), (1, 10, 0, 59, 59)]


# ---- near duplicates

def test_components_equal_those_of_all_pairs(spark):
    base = [prose(i, 150) for i in range(30)]
    texts = base + [t.replace(t.split()[k], "new", 1) for k, t in enumerate(base)] + base[:5] + ODD
    rows = {r.doc_id: r for r in simhash.simhash_components(documents(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                    group[i] = min(group[i], group[j])
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert simhash.drop_near_duplicates(documents(spark, texts)).count() == len(set(group))


def test_chains_and_missing_ids_join_one_component(spark):
    docs = documents(spark, ["a b", "a b", "c d", "e f"], [5, None, 3, None])
    assert sorted((r.component_id or 0) for r in simhash.simhash_components(docs).collect()) == [0, 3, 5, 5]
    assert simhash.simhash_components(docs.limit(0)).count() == 0


# ---- repeats

def covered(texts, least):
    """By brute force: which bytes of each text lie in a string that starts at another place too."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + least] for r in raw for i in range(len(r) - least + 1))
    return [{i + k for i in range(len(r) - least + 1) if seen[r[i : i + least]] > 1 for k in range(least)} for r in raw]


def test_repeats_equal_brute_force(spark):
    passage = prose(7, 60)
    texts = [prose(1, 80) + passage + prose(2, 40), prose(3, 20) + passage, "ab" * 300, "é" * 250, prose(4, 100), prose(4, 100), passage[:199], *ODD]
    rows = {r.doc_id: r for r in repeats.mark_repeats(documents(spark, texts)).collect()}
    for i, inside in enumerate(covered(texts, 200)):
        assert {k for s in rows[i].repeats for k in range(s.first, s.last)} == inside
        assert bytes(rows[i].unrepeated) == bytes(b for k, b in enumerate((texts[i] or "").encode()) if k not in inside)
    assert repeats.mark_repeats(documents(spark, texts).limit(0)).count() == 0


def test_run_length_index_equals_brute_force():
    rng = random.Random(4)
    for _ in range(100):
        text = "".join(rng.choice("ab") for _ in range(rng.randint(1, 60))) * rng.randint(1, 3)
        first, last = runs.repeated_spans(np.frombuffer(text.encode(), np.uint8), 6)
        assert {k for a, b in zip(first, last) for k in range(a, b)} == covered([text], 6)[0]


# ---- packing

def test_special_tokens_are_read_on_request(spark):
    path = packing.tokenizer_path()
    texts = ["a <|endoftext|> b", "Don't<|startoftext|><|endoftext|>Stop! <|ENDOFTEXT|>", "<|endoftext|>", "<|endoftext", None, ""]
    rows = packing.pack_documents(documents(spark, texts), path, special=True).collect()
    own = {i: [] for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        own[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    assert [own[i] for i in range(len(texts))] == [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_every_token_stands_in_one_place(spark):
    path = packing.tokenizer_path()
    texts = [prose(i, 30 * i) + " Don't, 12%! ÉÅß 中文 <|endoftext|>" for i in range(40)] + ODD
    rows = packing.pack_documents(documents(spark, texts), path, window=256).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    own, windows = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(own.setdefault(r.doc_id, []))
        own[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    assert [own[i] for i in range(len(texts))] == [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert all(size == 256 or size & (size - 1) == 0 for size in windows.values())
    assert packing.pack_documents(documents(spark, texts).limit(0), path).count() == 0


def test_windows_hold_every_queue_in_proportion():
    mixture = packing.Mixture(100, [5000, 3100, 977])
    filled = Counter()
    for queue, total in enumerate(mixture.totals):
        at = 0
        while at < total:
            window, _, room = mixture.place(queue, at)
            filled[window, queue] += room
            at += room
        assert at == total
    for window in range(mixture.full):
        for queue, total in enumerate(mixture.totals):
            assert abs(filled[window, queue] - 100 * total / 9077) < 2


def test_small_sources_are_spread_over_all_windows(spark):
    texts = [prose(i, 40) for i in range(400)]
    docs = spark.createDataFrame([(i, t, f"s{i % 100}" if i < 399 else "single") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = packing.pack_documents(docs, packing.tokenizer_path(), window=1024).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    totals, filled = Counter(), Counter()
    for r in rows:
        totals[source[r.doc_id]] += r.length
        filled[source[r.doc_id], r.sequence_id] += r.length
    every = sum(totals.values())
    assert every // 1024 > 10
    for name, total in totals.items():
        for window in range(every // 1024):
            assert abs(filled[name, window] - 1024 * total / every) < 3


def test_deficits_of_tiny_sources_are_carried_over_windows():
    mixture = packing.Mixture(64, [3] * 50 + [40] * 50 + [9000])
    taken = set()
    for queue, total in enumerate(mixture.totals):
        windows = []
        for position in range(total):
            window, offset, _ = mixture.place(queue, position)
            taken.add((window, offset))
            windows.append(window)
        assert windows == sorted(windows)
        for window in range(mixture.full):
            assert abs(sum(w <= window for w in windows) - (window + 1) * 64 * total / sum(mixture.totals)) < 7  # less than one for each fork
    assert len(taken) == sum(mixture.totals)
