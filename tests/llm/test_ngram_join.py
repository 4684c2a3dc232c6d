"""Groups by shared n-grams against comparing all pairs, on made-up texts."""

import random

import pytest

from studyloom.llm import ngram_join


def plain_groups(rows, size=4, percent=85):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return {(doc, len(s), least[r]) for (doc, _), s, r in zip(rows, sets, root)}


@pytest.fixture(scope="module")
def texts():
    """Families of near copies, chains of ever more edits, passages shared by all, and short texts."""
    pick = random.Random(4)
    names = [f"w{i}" for i in range(3000)]
    passage = " ".join(pick.choices(names, k=60))
    found = []
    for family in range(6):
        words = pick.choices(names, k=pick.choice([12, 40, 150]))
        for _ in range(pick.choice([3, 30, 90])):
            found.append(" ".join(words))
            if family % 2:      # each text differs a little from the one before
                words = list(words)
            copy = list(words)
            for _ in range(pick.choice([0, 1, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = pick.choice(names)
            words = copy if family % 2 else words
            found.append(" ".join(copy).upper())
    found += [passage + " " + " ".join(pick.choices(names, k=pick.choice([5, 30]))) for _ in range(60)]
    found += [" ".join(names[:k]) for k in range(14)] * 2 + ["a b c d e f", "b c d e f a"]
    pick.shuffle(found)
    return list(enumerate(found))


def test_groups_are_those_of_all_pairs(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    found = {tuple(r) for r in ngram_join.jaccard_groups(docs).collect()}
    assert found == plain_groups(texts)


@pytest.mark.parametrize("few, piece", [(2, 20), (10_000, 20)])
def test_blocks_and_single_pairs_give_the_same_groups(spark, texts, monkeypatch, few, piece):
    monkeypatch.setattr(ngram_join, "FEW", few)
    monkeypatch.setattr(ngram_join, "PIECE", piece)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.jaccard_groups(docs).collect()} == plain_groups(texts)


def test_odd_rows_have_a_group(spark):
    long = " ".join(f"word{i}" for i in range(60_000))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (5, "One two", "x"), (4, "one TWO", None), (4, "one TWO", "x"),
            (None, "one two", "x"), (None, "alone here", "x"), (7, long, "x"), (8, long + " end", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    found = sorted(((r.doc_id or 0), r.n_shingles, r.component_id) for r in ngram_join.jaccard_groups(docs).collect()
                   if r.component_id is not None)
    assert found == [(0, 1, 4), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (5, 1, 4), (7, 59_997, 7), (8, 59_998, 7)]
    assert ngram_join.jaccard_groups(docs.limit(0)).count() == 0
