"""The corpus operators on small made-up rows, odd ones included, against plain versions."""

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
import zstandard

from studyloom.llm import (
    components,
    decontaminate,
    html_text,
    language_id,
    mixing,
    quality_neighbours,
    quality_rules,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, kept string"
WORDS = "river stone garden window letter market winter summer bridge forest".split()


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "er", "ly"]) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, blank and very long texts, repeated rows and a clashing column name."""
    rows = [(1, None, None, None, "x"), (2, "", "en", "a1", None), (3, " \t\n", "en", "a1", "x"),
            (4, prose(4), "en", "a1", "x"), (4, prose(4), "en", "a1", "x"), (5, prose(4), "de", None, "x"),
            (None, prose(6), "de", "b2", "x"), (7, prose(7, 40_000), "en", "b2", "x"), (8, "é 𝒳 word", "fr", "b2", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate({c: 32 for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "one two", "É É x A\x0bB c", prose(1), "a b c a b c"])
def test_fingerprint_is_the_majority_of_shingle_bits(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_near_links_join_the_same_groups_as_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 20)      # so that large buckets are cut
    pick = np.random.default_rng(1)
    codes = {int(c) for c in pick.integers(0, 2 ** 63, 200)}
    for base in sorted(codes)[:3]:      # dense groups around a few codes
        for _ in range(80):
            base ^= sum(1 << int(b) for b in pick.integers(0, 64, pick.integers(1, 5)))
            codes.add(base & (2 ** 63 - 1))
    codes = sorted(codes)
    group = {c: c for c in codes}

    def top(c):
        while group[c] != c:
            c = group[c]
        return c

    for i, a in enumerate(codes):
        for b in codes[i + 1:]:
            if (a ^ b).bit_count() <= 3:
                group[max(top(a), top(b))] = min(top(a), top(b))
    links = simhash.near_links(spark.createDataFrame([(c,) for c in codes], "code long"), 3)
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert {c: found.get(c, c) for c in codes} == {c: top(c) for c in codes}


def test_components_of_a_long_path_and_of_nothing(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 900)], "a long, b long")
    assert {(r.node, r.root) for r in components.connected_components(path).collect()} \
        == {(i, 0) for i in range(301)}
    assert components.connected_components(path.limit(0)).count() == 0


def test_simhash_groups_of_odd_rows(odd_docs, no_docs):
    found = simhash.simhash_groups(odd_docs).collect()
    assert len(found) == 9
    group = {r.doc_id: r.component_id for r in found}
    assert group[1] == group[2] == group[3] == 1 and group[4] == group[5] == 4
    assert {r.fingerprint for r in found if r.doc_id == 2} == {"0" * 16}
    assert simhash.simhash_groups(no_docs).count() == 0


def test_reordered_passages_are_found_and_shared_words_are_not(spark, odd_docs, no_docs):
    item = "the quick brown fox jumps over a lazy dog while seven old wizards brew some green tea"
    half = item.split()
    docs = [(1, f"Intro. {item.upper()}! End"), (2, " ".join(half[8:] + ["and"] + half[:8])),
            (3, " ".join(half[:8])), (4, " ".join(reversed(half))), (5, None), (6, "brew, tea now")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame([(9, item), (8, "Brew tea!"), (7, ""), (None, "x"), (6, None)],
                                  "item_id long, text string")
    found = {r.doc_id: r["items"] for r in decontaminate.contamination(docs, tests).collect()}
    assert found == {1: [9], 2: [9], 3: [], 4: [], 5: [], 6: [8]}
    assert decontaminate.contamination(odd_docs, tests.limit(0)).where("contaminated").count() == 0
    assert decontaminate.contamination(no_docs, tests).count() == 0


def plain_coverage(text, item, k=5):
    """The share of an item covered by greedy tiles, by trying all pairs of places."""
    text, item = decontaminate.words_of(text), decontaminate.words_of(item)
    k = min(k, len(item))
    free_text, free_item = [True] * len(text), [True] * len(item)
    while True:
        best = (k - 1, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                       and free_text[i + n] and free_item[j + n]):
                    n += 1
                best = max(best, (n, -(i - j), -i))
        if best[0] < k:
            return 1 - sum(free_item) / len(item)
        n, i = best[0], -best[2]
        j = i + best[1]
        free_text[i:i + n] = free_item[j:j + n] = [False] * n


def test_coverage_matches_plain_tiling():
    pick = random.Random(8)
    items = [(n, " ".join(pick.choices(WORDS, k=pick.choice([3, 12, 30])))) for n in range(25)]
    seeds = decontaminate.Seeds(items)
    for _ in range(25):
        parts = [text.split() for _, text in pick.sample(items, 3)]
        words = sum((p[a:] + p[:a] for p in parts for a in [pick.randrange(len(p))]), pick.choices(WORDS, k=5))
        found = dict(seeds.leaks(" ".join(words), 0.5))
        plain = {n: plain_coverage(" ".join(words), text) for n, text in items}
        assert found == pytest.approx({n: share for n, share in plain.items() if share >= 0.5})


def test_a_phrase_that_many_items_share_is_no_burden():
    phrase = "which of the following statements is true"
    seeds = decontaminate.Seeds([(n, f"{phrase} {prose(n, 20)}") for n in range(8000)])
    start = time.perf_counter()
    assert seeds.leaks(f"So, {phrase}?", 0.8) == []
    assert [n for n, _ in seeds.leaks(f"So, {phrase} {prose(77, 20)}", 0.8)] == [77]
    assert time.perf_counter() - start < 0.2


def test_rows_are_judged_by_their_own_text(spark):
    item = prose(9, 20)
    docs = spark.createDataFrame([(None, item, 1), (1, item, 2), (1, prose(2), 3)], "doc_id long, text string, leaks int")
    tests = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = decontaminate.contamination(docs, tests, keep=("doc_id", "leaks")).orderBy("leaks").collect()
    assert [r.contaminated for r in found] == [True, True, False]


def test_tiles_count_each_word_once():
    words = np.arange(10)      # a document that repeats half of the item
    i, j = np.r_[words[:6], words[:6] + 20], np.r_[words[:6], words[:6]]
    assert decontaminate.tile(i, j, 5, 20) == 10


def test_toxic_words_are_met_with_inserted_letters(spark, odd_docs, no_docs, no_labels):
    # made-up insults that mark the toxic texts of this test
    docs = [(i, prose(i) + (" you zurgblat and vexnorp" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity_model(docs, labels, F.col("doc_id") < 150)
    found = toxicity.toxicity_scores(docs, model).where("doc_id >= 150").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in found)
    gapped, clean = model.words(["zurxgblat", "gardenly"])
    assert gapped > clean
    assert [r.predicted for r in toxicity.toxicity_scores(odd_docs, model).collect()] == [0] * 9
    blank = toxicity.train_toxicity_model(no_docs, no_labels)
    assert toxicity.toxicity_scores(odd_docs, blank).where("score between 0 and 0.5").count() == 9
    assert toxicity.toxicity_scores(no_docs, model).count() == 0


def test_insults_that_always_come_together_are_all_learned(spark):
    # made-up insults: the second never comes without the first
    docs = [(i, prose(i) + (" you zurgblat and vexnorp" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    assert (toxicity.train_toxicity_model(docs, labels).words(["zurgblat", "vexnorp"]) > 0.5).all()


def test_the_cause_of_most_toxic_texts_is_learned_among_many_rare_ones():
    pick = random.Random(5)
    # made-up words: rare causes of one text each, eight frequent causes, and clean words
    rare, clean = ({"".join(pick.choices(letters, k=7)) for _ in range(600)} for letters in ("abcdefg", "hijklmn"))
    often = [a + b + a + b + a + a for a, b in ("op", "qr", "st", "uv", "wx", "yz", "01", "23")]
    words = [*sorted(rare), *often, *sorted(clean)]
    texts = np.array([1] * len(rare) + [50] * len(often) + [0] * len(clean))
    fold = toxicity._fold(Counter("".join(words)))
    model = toxicity.ToxicityModel(fold, *toxicity._machine(words, texts, fold, 240))
    assert (model.words(often) > model.bias + 0.1).all()      # the bias is what unknown letters score
    assert (model.words(sorted(clean)) < 0).all()


def plain_repeats(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


@pytest.mark.parametrize("words", [[], ["a"] * 9, list("abcdefgh") * 2, list("abcdefghxabcdefgh"),
                                   prose(2, 20).split() + prose(3, 9).split() + prose(2, 20).split()])
def test_repeated_words_match_a_plain_count(words):
    assert quality_rules.repeated_words([w.encode() for w in words]) == plain_repeats(words)


def test_quality_rules_reject_symbol_lines_and_keep_prose(spark, odd_docs, no_docs, no_labels):
    # deliberately corrupted text: symbols after each word
    docs = [(i, prose(i) + "\n" + prose(i + 999) if i % 2 else prose(i).replace(" ", "### ")) for i in range(80)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality_rules.train_line_model(docs, labels)
    found = quality_rules.quality_rules(docs, model).collect()
    assert all(r.kept == bool(r.doc_id % 2) for r in found)
    odd = {r.doc_id: r for r in quality_rules.quality_rules(odd_docs, model).collect()}
    assert (odd[1].n_words, odd[1].kept, odd[8].word_chars, odd[4].n_words) == (0, False, 6, 60)
    assert not quality_rules.train_line_model(no_docs, no_labels).step.any()
    assert quality_rules.quality_rules(no_docs, model).count() == 0


def test_boilerplate_late_in_long_texts_is_learned(spark):
    # deliberately corrupted text: poor documents end in lines of symbols
    tail = "\n".join(["## $$ river ** stone %% &&"] * 60)
    docs = [(i, "\n".join(prose(50 * i + k, 8) for k in range(45)) + ("" if i % 2 else "\n" + tail))
            for i in range(40)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality_rules.train_line_model(docs, labels)
    assert model.content_share(quality_rules.line_features(tail.encode().split(b"\n"))[0]) < 0.1
    assert model.content_share(quality_rules.line_features([prose(k, 8).encode() for k in range(9)])[0]) > 0.9


def test_viterbi_finds_the_best_of_all_label_sequences():
    pick = np.random.default_rng(3)
    model = quality_rules.LineModel(pick.normal(size=(9, 2)), pick.normal(size=(2, 2)))
    lines = np.c_[pick.normal(size=(7, 9)), np.ones(7)]
    scores = lines[:, :-1] @ model.emit

    def total(labels):
        return sum(scores[i, x] for i, x in enumerate(labels)) \
            + sum(model.step[a, b] for a, b in zip(labels, labels[1:]))

    best = max(([n >> i & 1 for i in range(7)] for n in range(128)), key=total)
    assert model.content(lines).astype(int).tolist() == best


def test_languages_are_told_apart_and_probabilities_add_up(spark, odd_docs, no_docs):
    tongues = {"aa": "tar mel kor sun vi".split(), "bb": "ösch lix quo jyp ew".split()}
    docs = [(i, " ".join(random.Random(i).choices(tongues[name], k=30)), name)
            for i in range(60) for name in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs, F.col("doc_id") < 40)
    found = language_id.identify_languages(docs, model).collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in found)
    whole = np.exp(model.shorter[:, 0]).reshape(-1, language_id.CLASSES).sum(axis=1)
    assert np.allclose(whole, 1, atol=1e-4)
    odd = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd_docs, model).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" != odd[8]
    none = language_id.train_language_model(no_docs)
    assert {r.lang_pred for r in language_id.identify_languages(odd_docs, none).collect()} == {"und"}


def test_a_rare_language_has_a_limit_too(spark):
    docs = [(i, "tar mel kor sun vi", "aa") for i in range(6000)]
    docs += [(6010, "ösch lix quo jyp ew", "bb")]
    model = language_id.train_language_model(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert np.isfinite(model.limits).all()
    assert model.judge("ösch lix quo jyp ew")[::2] == ("bb", True)
    assert model.judge("ösch zzgh wwpf ddbn ccfg hhqz")[::2] == ("bb", False)


def test_archives_give_back_every_page(spark):
    page = "<p>" + "same words " * 20
    rows = [(i, f"http://x.org/{i} é", f"<p>{prose(i)}\r\n\r\n{i}") for i in range(30)]
    rows += [(40, None, page), (41, "http://x.org/a\nb", page), (42, "u", "short"), (43, "u", "short"),
             (44, "u", None), (45, "u", ""), (None, "u", "no id " * 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = warc.write_archives(pages)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert found[page_id].payload_bytes == len(data)
        assert found[page_id].payload_digest == hashlib.sha256(data).hexdigest()
    assert {r.page_id: r.refers_to for r in found.values() if r.record_type == "revisit"} == {41: 40}
    one = spark.read.format("binaryFile").load(path).first().content
    assert one[:4] == b"\x5d\x2a\x4d\x18" or zstandard.get_frame_parameters(one).has_checksum
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0))).count() == 0


def test_archived_urls_keep_their_escapes():
    head = warc.record(1, "http://x.org/a%20b?q=é", b"", "", None).decode()
    assert "WARC-Target-URI: http://x.org/a%20b?q=%C3%A9\r\n" in head


def test_neighbours_vote_for_quality(spark, odd_docs, no_docs, no_labels):
    # deliberately corrupted text: capitals and exclamation marks
    docs = [(i, prose(i) if i % 2 else prose(i).upper().replace(" ", "!! ")) for i in range(100)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality_neighbours.train_quality_model(docs, labels, F.col("doc_id") < 70)
    found = quality_neighbours.quality_scores(docs, model).collect()
    assert all(r.predicted == r.doc_id % 2 for r in found)
    odd = {r.doc_id: r.score for r in quality_neighbours.quality_scores(odd_docs, model).collect()}
    assert odd[1] == odd[2] == odd[3] == 0 and odd[4] > 0.9
    none = quality_neighbours.train_quality_model(no_docs, no_labels)
    assert quality_neighbours.quality_scores(odd_docs, none).where("score = 0").count() == 9


def test_urls_follow_the_longest_rule(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Example.NET/en/x?y=1", "https://example.net/de/", "ftp://net/", "http://net",
            "http://badnet/x", "no scheme.net/", None, "", "http://b.org/p/q?u=http://net/#z", "x" * 50_000]
    rows = [(i, u, "x") for i, u in enumerate(urls * 3)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rules)
    found = {r.page_id: r for r in found.collect()}
    assert len(found) == 30
    assert (found[0].host, found[0].path, found[0].rule) == ("a.example.net", "/en/x", "example.net/en/")
    assert [found[i].rule for i in range(1, 10)] == ["net/", "net/"] + [None] * 7
    assert (found[8].host, found[8].path) == ("b.org", "/p/q") and found[6].host == found[5].host == ""
    assert {r.verdict for r in found.values()} <= {"allow", "block"}


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain", "plain"), ("<nav>Menu</nav><script>if (a<b) x</script>", ""),
    ("<title>T</title><nav>a b</nav><article><h1>Big&nbsp; news</h1><p>One &amp;\n two<p>Three <b>four</b>"
     "<div class='ad'>Buy</div><p>Five</article><div id=comments><p>me too</div><footer>&copy;", "Big news\nOne & two\nThree four\nFive"),
    (f"<div class=sidebar>{prose(1)}</div><div><p>{prose(2)}</p><p>Short.</p></div><p hidden>no</p>",
     f"{prose(2)}\nShort."),
    ("<article><p>a<aside>b</aside><!-- <p>c --><ul><li>d<li>e</ul>", "a\nd\ne")])
def test_main_text_of_pages(page, text):
    assert html_text.main_text(page) == text


LONG = prose(3)


@pytest.mark.parametrize("page, text", [
    (f"<div class='content-sidebar-wrap'><article><p>{LONG}</p></article></div>", LONG),
    (f"<div class='layout has-sidebar'><div><p>{LONG}</p></div><div class=sidebar>Links</div></div>", LONG),
    (f"<form><nav>Menu</nav><div><p>{LONG}</p></div></form>", LONG),
    (f"<form><div class=popup><article><p>{LONG}</p></article></div></form>", LONG),
    (f"<article><p>{LONG}</p><p class='share-price'>Up by 3.</p></article>", f"{LONG}\nUp by 3."),
    (f"<div><p>{LONG}</p><div class=ad>Buy</div><p>So.</p><p>It.</p><p>Ends.</p></div>", f"{LONG}\nSo.\nIt.\nEnds."),
    (f"<aside><article><p>{prose(4)}</p></article></aside><article><p>{LONG}</p></article>", LONG)])
def test_articles_are_kept_whatever_they_lie_in(page, text):
    assert html_text.main_text(page) == text


def test_the_window_leaves_out_menus_that_no_name_gives_away():
    links = "".join(f"<div><a href=/{i}>A menu entry of some length {i}</a></div>" for i in range(9))
    page = f"<div>{links}</div><div><h1>Title</h1><p>{LONG}</p><p>{prose(5)}</p></div>" \
           f"<div>{links}</div><div><div>All rights</div></div>"
    assert html_text.main_text(page) == f"Title\n{LONG}\n{prose(5)}"


def test_extraction_keeps_all_rows(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", "<p>x"), (None, None, "<" * 20_000)],
                                  "page_id long, url string, html string")
    assert sorted(r.n_chars for r in html_text.extract_main_text(pages).collect())[:2] == [0, 1]


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("p", "a", 10), ("p", "b", 1000), ("q", "c", 1000), ("r", "d", 5)],
                                   "top string, leaf string, tokens long")
    plan = mixing.plan_budgets(leaves, ["top", "leaf"], {"top": {"r": 2.0}}, 400, 1)
    found = {r.leaf: round(r.budget, 6) for r in plan.collect()}
    assert found == {"a": 10.0, "b": 187.5, "c": 197.5, "d": 5.0}


def test_what_weighs_nothing_leaves_its_share_to_others(spark):
    leaves = spark.createDataFrame([("p", "a", 1000), ("p", "b", 100), ("q", "c", 1000)],
                                   "top string, leaf string, tokens long")
    plan = mixing.plan_budgets(leaves, ["top", "leaf"], {"leaf": {"a": 0.0}}, 400, 1)
    assert {r.leaf: round(r.budget, 6) for r in plan.collect()} == {"a": 0.0, "b": 100.0, "c": 300.0}


def test_mix_takes_whole_epochs_and_a_prefix(spark, odd_docs, no_docs):
    docs = [(i, prose(i, 10), "en" if i < 90 else "de") for i in range(100)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("whole", F.lit(1))
    mixed = mixing.mix_sources(docs, {"language": F.col("lang")}, {}, share=0.5, epochs=4)
    found = {r.lang: r for r in mixed.groupBy("lang").agg(
        F.sum("n_tokens").alias("n"), F.countDistinct("doc_id").alias("ids"), F.max("epoch").alias("last")).collect()}
    assert (found["de"].n, found["de"].ids, found["de"].last) == (250, 10, 2)
    assert (found["en"].n, found["en"].ids, found["en"].last) == (250, 25, 0)
    assert "whole" in mixed.columns
    tree = {"language": F.col("lang"), "source": F.col("source")}
    assert mixing.mix_sources(odd_docs, tree, {}, share=1.0).select("kept").count() >= 7
    assert mixing.mix_sources(no_docs, tree, {}).count() == 0
