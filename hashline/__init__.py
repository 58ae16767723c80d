"""hashline: hashtag timelines on Spark.

A post stream is split into words and hashtag mentions, counted per hashtag and
UTC day or hour (the live or *speed* view), and merged with precomputed hourly
counts (the *batch* view). Where both views hold a day, the batch count wins.
Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL built-ins, so the same code serves static tables and streaming DataFrames.
"""

__version__ = "0.1.0"
