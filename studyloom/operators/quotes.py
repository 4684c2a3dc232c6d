"""Motivational-quote corpus: cleaning, extraction from any table, a daily pick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.text import squish, word_count
from .ordering import running_totals

MAX_WORDS = 20
DEFAULT_AUTHOR = "Inspiration"
TEXT_COLUMNS = ("quote", "text", "quotation", "quotes")
AUTHOR_COLUMNS = ("author", "name", "speaker", "person")

# Our own short fallback quotes, used when the corpus is empty: (quote, author).
FALLBACK_QUOTES = (
    ("Small steps every day add up to big results.", "Inspiration"),
    ("Start where you are and finish what you start.", "Inspiration"),
    ("Focus on the next page, not the whole book.", "Inspiration"),
    ("Practice makes progress.", "Inspiration"),
    ("Rest is part of the plan.", "Inspiration"),
)


def _blank(c):
    return c.isNull() | (F.lower(F.trim(c)) == "nan") | (squish(c) == "")


def clean_quotes(corpus: DataFrame, text: str = "Quote", author: str = "Category") -> DataFrame:
    """Squished quotes of 1 to 20 words, with an author (Inspiration when blank)."""
    q = squish(F.col(text))
    a = squish(F.col(author))
    out = corpus.select(q.alias("quote"),
                        F.when(a.isNull() | (a == ""), F.lit(DEFAULT_AUTHOR)).otherwise(a)
                        .alias("author"))
    n = word_count(F.coalesce(F.col("quote"), F.lit("")))
    return out.where((n >= 1) & (n <= MAX_WORDS))


def resolve_column(df: DataFrame, candidates) -> str | None:
    """The first candidate present in ``df``, names compared case-insensitively."""
    by_lower = {c.lower(): c for c in df.columns}
    for cand in candidates:
        if cand.lower() in by_lower:
            return by_lower[cand.lower()]
    return None


def extract_quotes(df: DataFrame) -> DataFrame:
    """Quotes from any table: the text and author columns are resolved by name."""
    text_col = resolve_column(df, TEXT_COLUMNS)
    if text_col is None:
        raise ValueError("no quote text column among " + ", ".join(TEXT_COLUMNS))
    author_col = resolve_column(df, AUTHOR_COLUMNS)
    t = F.col(text_col).cast("string")
    text = F.when(_blank(t), F.lit("")).otherwise(squish(t))
    if author_col is None:
        author = F.lit(DEFAULT_AUTHOR)
    else:
        a = F.col(author_col).cast("string")
        author = F.when(_blank(a), F.lit(DEFAULT_AUTHOR)).otherwise(squish(a))
    out = df.select(text.alias("quote"), author.alias("author"))
    n = word_count(F.col("quote"))
    return out.where((n >= 1) & (n <= MAX_WORDS))


def daily_quote(corpus: DataFrame, learner_ids: DataFrame, as_of, seed: int = 0) -> DataFrame:
    """One quote per learner and day, drawn reproducibly from the corpus.

    The corpus is numbered in the order of an md5 of the quote and author,
    then the text, with distributed running totals, so the numbering does not
    depend on partitioning. Each
    learner's pick is the first 32 bits of ``md5("user:day:seed")`` modulo n, joined
    to that number:
    an equi-join, no cross product. With an empty corpus a fixed fallback
    list stands in.
    """
    spark = corpus.sparkSession
    size = corpus.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if size == 0:
        numbered = spark.createDataFrame(
            [(q, a, i) for i, (q, a) in enumerate(FALLBACK_QUOTES)],
            "quote string, author string, _n long")
        size, source = len(FALLBACK_QUOTES), "fallback"
    else:
        order = [F.md5(F.concat_ws("\u0001", "quote", "author")), F.col("quote"), F.col("author")]
        ones = corpus.select("quote", "author", F.lit(1).alias("one"))
        numbered = running_totals(ones, order, ["one"]).select(
            "quote", "author", (F.col("cum_one") - 1).alias("_n"))
        source = "corpus"
    key = F.concat_ws(":", F.col("user_id").cast("string"), F.lit(str(as_date(as_of))),
                      F.lit(str(int(seed))))
    pick = F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(size))
    chosen = learner_ids.select("user_id", pick.cast("long").alias("_n"))
    return (chosen.join(numbered, "_n")
            .select("user_id", "quote", "author", F.lit(source).alias("source")))
