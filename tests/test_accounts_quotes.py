"""Account rules and quote operators on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from studyloom.operators import quotes

T = dt.datetime(2024, 2, 7, 12, 0)

# Made-up accounts for the test: addresses and metadata are invented.
ACCOUNTS = [
    (1, " Ada.Lovelace@Example.org ", '{"full_name": "Ada L"}', "  Ada   Lovelace "),
    (2, "bad..dots@example.org", '{"name": "B"}', "B"),
    (3, "no-at-sign.example.org", None, "C"),
    (4, "x@-edge.example.org", '{"display_name": "Dee"}', "D"),
    (5, ("l" * 65) + "@example.org", '{"name": ""}', "E"),
    (6, "ok_name@example.org", '{"name": ""}', "   "),
    (7, None, None, "G"),
]
SCHEMA = "id long, email string, raw_user_meta_data string, name string"


def test_quotes_resolve_columns_and_word_limits(spark):
    # made-up quote rows for the test
    df = spark.createDataFrame([
        ("  Keep   going. ", " Someone "),
        ("nan", "X"),
        (" ".join(["w"] * 21), "Y"),
        ("Short one", None),
        ("Tabs\tand\nnew lines", "NaN"),
    ], "Quotation string, SPEAKER string")
    got = [tuple(r) for r in quotes.extract_quotes(df).collect()]
    assert got == [("Keep going.", "Someone"), ("Short one", "Inspiration"),
                   ("Tabs and new lines", "Inspiration")]


def test_daily_quote_is_reproducible_and_falls_back(spark):
    corpus = spark.createDataFrame([("A b", "x"), ("C d", "y"), ("E f", "z")], "quote string, author string")
    users = spark.createDataFrame([(i,) for i in range(50)], "user_id long")
    first = {r.user_id: (r.quote, r.source) for r in quotes.daily_quote(corpus, users, "2024-02-07", 3).collect()}
    again = {r.user_id: (r.quote, r.source) for r in quotes.daily_quote(corpus, users, "2024-02-07", 3).collect()}
    assert first == again and len(first) == 50
    assert len({q for q, _ in first.values()}) > 1
    empty = corpus.where("false")
    fb = quotes.daily_quote(empty, users, "2024-02-07", 3).collect()
    assert len(fb) == 50 and {r.source for r in fb} == {"fallback"}


def test_daily_quote_ignores_partitioning(spark):
    corpus = spark.createDataFrame([(f"Quote {i}", "a") for i in range(40)] + [("Quote 3", "a")],
                                   "quote string, author string")
    users = spark.createDataFrame([(i,) for i in range(30)], "user_id long")
    small = {tuple(r) for r in quotes.daily_quote(corpus, users, "2024-02-07", 1).collect()}
    split = corpus.orderBy(F.desc("quote")).repartition(7)
    assert small == {tuple(r) for r in quotes.daily_quote(split, users, "2024-02-07", 1).collect()}
    assert len(small) == 30
