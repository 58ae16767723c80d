"""Word and hashtag rules.

Text splits on one separator character (a plain space by default); the split
keeps empty pieces so that a word's position is its index in the full split
list. A word that starts with ``#`` is a mention and its hashtag is the word
without that first character. Nothing is trimmed, case-folded or normalised.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATOR = " "
HASHTAG_MARK = "#"

# Characters with a meaning in Java regular expressions.
_REGEX_META = set(".$|()[]{}^?*+\\")


def _split_pattern(separator: str) -> str:
    if len(separator) == 1 and separator not in _REGEX_META:
        return separator
    return "\\Q" + separator.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_words(text: Column, separator: str = WORD_SEPARATOR) -> Column:
    """All pieces of ``text`` between separators, empty pieces included.

    A null text gives a null array, so exploding it yields no rows.
    """
    return F.split(text, _split_pattern(separator), -1)


def hashtag_of(word: Column) -> Column:
    """The hashtag a word mentions, or null when the word is no mention."""
    return F.when(
        word.startswith(HASHTAG_MARK), F.substring(word, 2, 2147483647)
    )
