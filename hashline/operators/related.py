"""Hashtags that posts name together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashline.functions.text import HASHTAG_MARK, hashtag_of, split_words


def hashtags_of_posts(posts: DataFrame) -> DataFrame:
    """``post_id, hashtags``: the different hashtags of each post in order, each post once.

    Posts with fewer than two are left out: they relate nothing.
    """
    said = F.filter(split_words(F.col("tweet")), lambda word: word.startswith(HASHTAG_MARK))
    hashtags = F.sort_array(F.array_distinct(F.transform(said, hashtag_of)))
    marked = posts.where(F.col("tweet").contains(HASHTAG_MARK)).select("post_id", hashtags.alias("hashtags"))
    return marked.where(F.size("hashtags") > 1).distinct()


def shared_posts(posts: DataFrame) -> DataFrame:
    """``first, second, posts``: how many posts name both hashtags, for ``first`` before ``second``.

    Pairs are made within one post and counted before their shuffle, so what a task sends grows
    with the different pairs, not with the posts of a popular hashtag.
    """
    later = F.slice("hashtags", F.col("pos") + 2, F.size("hashtags"))
    firsts = hashtags_of_posts(posts).select("hashtags", F.posexplode("hashtags").alias("pos", "first"))
    pairs = firsts.select("first", F.explode(later).alias("second"))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("posts"))


def related_hashtags(posts: DataFrame, n: int) -> DataFrame:
    """``hashtag, rank, related, posts``: the ``n`` others that share the most posts with each hashtag.

    Equal numbers rank by the other hashtag, compared by code point. Spark keeps ``n`` rows of a
    hashtag for each task before it brings them together.
    """
    both = F.array(
        F.struct(F.col("first").alias("hashtag"), F.col("second").alias("related")),
        F.struct(F.col("second").alias("hashtag"), F.col("first").alias("related")),
    )
    sides = shared_posts(posts).select(F.inline(both), "posts")
    order = Window.partitionBy("hashtag").orderBy(F.desc("posts"), "related")
    ranked = sides.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("hashtag", "rank", "related", "posts")
