"""Tokenisers and stop-word removal as native Spark column expressions.

Two tokenisers are offered, one per classifier path:

* ``tokenize_whitespace`` lower-cases and splits at every single white-space
  character, keeping punctuation attached (neural path).
* ``tokenize_regex`` lower-cases and keeps the maximal runs of ASCII word
  characters (linear path).

Both return an empty array for null text instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in the library's order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom this "
    "that these those am is are was were be been being have has had having do does did doing a an "
    "the and but if or because as until while of at by for with about against between into through "
    "during before after above below to from up down in out on off over under again further then "
    "once here there when where why how all any both each few more most other some such no nor not "
    "only own same so than too very s t can will just don should now i'll you'll he'll she'll we'll "
    "they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've "
    "you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't "
    "wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's "
    "there's what's when's where's who's why's would"
).split()

# The six white-space characters of Java's \s: space, tab, newline, vertical tab, form feed, CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
# ASCII word characters after lower-casing.
WORD_RUN = r"[a-z0-9_]+"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def tokenize_whitespace(text: Column) -> Column:
    """Lower-case and split at each white-space character.

    Adjacent separators give empty tokens and leading separators give leading
    empty tokens; trailing separators give none. ``''`` gives ``['']``, text of
    only white space gives ``[]`` and null gives ``[]``.
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when(text.isNull(), _empty_strings())
        .when(lowered == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), _empty_strings())
        .otherwise(F.split(stripped, WHITESPACE_CLASS, -1))
    )


def tokenize_regex(text: Column) -> Column:
    """Lower-case and keep each maximal run of ASCII letters, digits and ``_``."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0), _empty_strings())


def remove_stop_words(tokens: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; keep order and repeats."""
    words = list(stop_words)
    return F.filter(tokens, lambda t: ~F.lower(t).isin(words))


def lexicon_logit(tokens: Column, weights: dict[str, float], bias: float) -> Column:
    """Score tokens with a fixed word-weight lexicon: ``bias + sum of weights``.

    Evaluated with array expressions per row, so no explode or shuffle is needed.
    """
    total = F.lit(float(bias))
    by_weight: dict[float, list[str]] = {}
    for word, weight in weights.items():
        by_weight.setdefault(float(weight), []).append(word)
    for weight, words in sorted(by_weight.items()):
        total = total + F.lit(weight) * F.size(F.filter(tokens, _member_of(words)))
    return total


def _member_of(words: list[str]):
    """A one-argument predicate for ``F.filter`` (a second argument would receive the index)."""
    def test(token):
        return token.isin(words)
    return test
