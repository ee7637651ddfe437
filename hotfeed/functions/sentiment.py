"""Lexicon sentiment of titles.

Two passes feed the same positive and negative counters:

* the token pass lower-cases the title, cuts it into ASCII word tokens and
  counts every token equal to a lexicon word (``good good bad`` is 2 to 1);
* the substring pass counts each ideographic lexicon word once if it occurs
  anywhere in the title as given (``好好好 差`` is 1 to 1).

The score is the sign of positive minus negative hits.  There is no negation
or weighting: ``不好`` and ``not good`` are positive.

Everything is a native Spark expression (no Python UDF), so scoring runs in
the JVM next to the decoder and works on batch and streaming frames alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from hotfeed.functions.text import OUTER_SPACE, col_of, english_tokens

# Built-in lexicon of the feed: English words matched as whole tokens.
POSITIVE_ENGLISH = ("good", "great", "happy", "love", "like", "excellent", "positive", "awesome")
NEGATIVE_ENGLISH = ("bad", "sad", "hate", "dislike", "terrible", "poor", "negative", "angry")

# Built-in lexicon of the feed: Chinese words matched as substrings.
POSITIVE_CHINESE = ("支持", "赞", "好", "不错", "开心", "喜爱", "正面")
NEGATIVE_CHINESE = ("差", "糟糕", "失望", "不满", "愤怒", "反对", "骂")

POSITIVE = "POSITIVE"
NEUTRAL = "NEUTRAL"
NEGATIVE = "NEGATIVE"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)

_IDEOGRAPHIC = regex.compile(r"\p{Ideographic}")
_TOKEN_WORD = regex.compile(r"^[a-z0-9_]+$")


def is_ideographic_word(word: str) -> bool:
    """A word takes the substring pass if any of its code points is ideographic."""
    return bool(_IDEOGRAPHIC.search(word))


@dataclass(frozen=True)
class Lexicon:
    """Positive and negative words, split once into token and substring words."""

    positive_tokens: tuple[str, ...]
    negative_tokens: tuple[str, ...]
    positive_substrings: tuple[str, ...]
    negative_substrings: tuple[str, ...]

    @classmethod
    def from_words(cls, positive: Iterable[str], negative: Iterable[str]) -> "Lexicon":
        """Build a lexicon from plain word lists.

        Words with an ideographic character are matched as substrings of the
        title as given.  Other words are lower-cased and matched as whole
        tokens; a word that is not a single token (a space, a hyphen, an
        accented letter) can never equal a token and is left out.
        """

        def split(words: Iterable[str]) -> tuple[tuple[str, ...], tuple[str, ...]]:
            tokens: list[str] = []
            subs: list[str] = []
            for w in words:
                if w is None or w == "":
                    continue
                if is_ideographic_word(w):
                    if w not in subs:
                        subs.append(w)
                else:
                    lw = w.lower()
                    if _TOKEN_WORD.match(lw) and lw not in tokens:
                        tokens.append(lw)
            return tuple(tokens), tuple(subs)

        pt, ps = split(positive)
        nt, ns = split(negative)
        return cls(pt, nt, ps, ns)

    @property
    def size(self) -> int:
        return (len(self.positive_tokens) + len(self.negative_tokens)
                + len(self.positive_substrings) + len(self.negative_substrings))


BUILTIN_LEXICON = Lexicon(POSITIVE_ENGLISH, NEGATIVE_ENGLISH, POSITIVE_CHINESE, NEGATIVE_CHINESE)


def token_hits(text: Column | str, words: Iterable[str]) -> Column:
    """Number of tokens of the title equal to one of ``words`` (every occurrence).

    A token equals a word exactly when the word occurs in the lower-cased
    title with no token character right before or after it, so the count is
    one regular-expression scan (code-generated, no per-row array).  Words
    must be lower-case runs of token characters, as :class:`Lexicon` keeps
    them.
    """
    words = [w for w in words if _TOKEN_WORD.match(w)]
    if not words:
        return F.lit(0)
    alternation = "|".join(regex.escape(w) for w in sorted(set(words), key=lambda w: (-len(w), w)))
    pattern = f"(?<![A-Za-z0-9_])(?:{alternation})(?![A-Za-z0-9_])"
    return F.regexp_count(F.lower(F.coalesce(col_of(text), F.lit(""))), F.lit(pattern)).cast("int")


def token_hits_by_split(text: Column | str, words: Iterable[str]) -> Column:
    """:func:`token_hits` stated literally: split into tokens, count the equal ones."""
    words = list(words)
    if not words:
        return F.lit(0)
    return F.size(F.filter(english_tokens(text), lambda tok: tok.isin(words))).cast("int")


def substring_hits(text: Column | str, words: Iterable[str]) -> Column:
    """Number of ``words`` occurring in the title as substrings (each word once)."""
    words = list(words)
    t = F.coalesce(col_of(text), F.lit(""))
    total = F.lit(0)
    for w in words:
        total = total + (F.instr(t, w) > 0).cast("int")
    return total.cast("int")


def positive_hits(text: Column | str, lexicon: Lexicon = BUILTIN_LEXICON) -> Column:
    return (token_hits(text, lexicon.positive_tokens)
            + substring_hits(text, lexicon.positive_substrings)).cast("int")


def negative_hits(text: Column | str, lexicon: Lexicon = BUILTIN_LEXICON) -> Column:
    return (token_hits(text, lexicon.negative_tokens)
            + substring_hits(text, lexicon.negative_substrings)).cast("int")


def score_of_hits(pos: Column | str, neg: Column | str) -> Column:
    """1 when positive hits win, -1 when negative hits win, 0 on a tie."""
    return F.signum(col_of(pos) - col_of(neg)).cast("int")


def sentiment_score(text: Column | str, lexicon: Lexicon = BUILTIN_LEXICON) -> Column:
    return score_of_hits(positive_hits(text, lexicon), negative_hits(text, lexicon))


def label_of_score(score: Column | str) -> Column:
    s = col_of(score)
    return (F.when(s > 0, F.lit(POSITIVE))
            .when(s < 0, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def sentiment_label(text: Column | str, lexicon: Lexicon = BUILTIN_LEXICON) -> Column:
    return label_of_score(sentiment_score(text, lexicon))


def normalize_rated_label(sentiment: Column | str) -> Column:
    """A human rating trimmed and upper-cased; null unless it names a label."""
    s = F.upper(F.regexp_replace(col_of(sentiment), OUTER_SPACE, ""))
    return F.when(s.isin(list(LABELS)), s)
