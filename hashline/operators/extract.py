"""Words and hashtag mentions of posts.

Posts may be redelivered: copies share a ``post_id`` and are equal in every
column, so a post counts once however many copies arrive. Deduplication runs
on the narrowest rows that still identify a word or mention, which keeps the
shuffle small: tweet text crosses the network at most once per post.

Because copies are equal, removing equal rows removes exactly the copies.
That is written as ``distinct()`` over the narrow rows rather than
``dropDuplicates`` on the id: every column is a grouping key, so Spark runs a
hash aggregate (``dropDuplicates`` keeps a string with ``first``, which falls
back to a sort aggregate), and a later filter or semi join on ``hashtag`` can
be pushed below the deduplication, before its shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.functions.text import HASHTAG_MARK, WORD_SEPARATOR, hashtag_of, split_words
from hashline.functions.timefmt import utc_day


def unique_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per post, keeping ``post_id`` and ``columns`` (all when none)."""
    cols = ["post_id", *[c for c in columns if c != "post_id"]] if columns else posts.columns
    return posts.select(*cols).distinct()


def tokenize(
    posts: DataFrame,
    text_col: str = "tweet",
    id_col: str = "post_id",
    separator: str = WORD_SEPARATOR,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per non-empty word: ``id_col, pos, word`` plus ``carry`` columns.

    ``pos`` is the word's 0-based index in the full split list, empty pieces
    included. Duplicates are not removed here; see :func:`unique_posts`.
    """
    return (
        posts.select(
            id_col,
            *carry,
            F.posexplode(split_words(F.col(text_col), separator)).alias("pos", "word"),
        )
        .where(F.col("word") != "")
        .select(id_col, "pos", "word", *carry)
    )


def mentions(
    posts: DataFrame,
    text_col: str = "tweet",
    id_col: str = "post_id",
    separator: str = WORD_SEPARATOR,
    carry: tuple[str, ...] = ("ts",),
) -> DataFrame:
    """Hashtag mentions: ``id_col, pos, hashtag`` plus ``carry`` columns.

    Posts without a ``#`` anywhere are dropped before the split. Copies are
    not removed; see :func:`unique_mentions`.
    """
    with_mark = posts.where(F.col(text_col).contains(HASHTAG_MARK))
    words = tokenize(with_mark, text_col, id_col, separator, carry)
    return words.where(F.col("word").startswith(HASHTAG_MARK)).select(
        id_col, "pos", hashtag_of(F.col("word")).alias("hashtag"), *carry
    )


def posts_mentioning(posts: DataFrame, tags: list[str], text_col: str = "tweet") -> DataFrame:
    """Posts whose text holds ``#tag`` for some tag: a cheap exact pre-filter.

    Every mention of ``tag`` puts ``#tag`` in the text, so no mention is lost;
    the filter runs inside the scan stage, before any text is split.
    """
    if not tags:
        return posts.where(F.lit(False))
    cond = None
    for tag in tags:
        c = F.col(text_col).contains(HASHTAG_MARK + tag)
        cond = c if cond is None else cond | c
    return posts.where(cond)


def unique_mentions(posts: DataFrame, separator: str = WORD_SEPARATOR) -> DataFrame:
    """Mentions of posts with copies removed: ``post_id, pos, hashtag, ts``.

    A mention is identified by ``(post_id, pos)``; copies give equal rows, so
    one of each is kept. The partial aggregation before the shuffle drops
    copies that share an input split.
    """
    m = mentions(posts.select("post_id", "ts", "tweet"), separator=separator)
    return m.distinct()


def extract_hashtags(posts: DataFrame, separator: str = WORD_SEPARATOR) -> DataFrame:
    """``post_id, pos, hashtag, day``: one row per mention, day in UTC."""
    return unique_mentions(posts, separator).select(
        "post_id", "pos", "hashtag", utc_day(F.col("ts")).alias("day")
    )


def tokenize_posts(posts: DataFrame, separator: str = WORD_SEPARATOR) -> DataFrame:
    """``post_id, pos, word`` of every post, each post once."""
    return tokenize(unique_posts(posts, "tweet"), separator=separator)
