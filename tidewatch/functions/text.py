"""Column expressions for post text: decoding, cleaning and keyword rules.

Everything here is a built-in Spark expression, so it runs in the JVM inside
whole-stage code generation (array lambdas are interpreted but stay in the
JVM); no Python runs per row.

Two cleaners exist on purpose. The stream cleaner prepares text for the
TF-IDF features; the offline cleaner prepared the labelled corpus. They differ
in token splitting, URL handling and stop words, and both are kept exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of the white-space characters the keyword and hashtag rules
# accept as delimiters: space, tab, LF, VT, FF and CR.
WS_CLASS = r"[ \t\n\x0B\f\r]"

# Characters the stream cleaner deletes outright.
STREAM_DELETED = "@#.,!?:"

# Everything up to U+0020 counts as trimmable at token edges (Java String.trim).
_EDGE_CONTROLS = "".join(map(chr, range(0x21)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_computed(arr: Column | str) -> Column:
    """Explode an array computed by an expression.

    A plain ``explode`` makes the optimizer infer a ``size(array) > 0``
    filter and push it below the projection, which evaluates the whole
    expression (e.g. the cleaning chain) again inside the filter.
    ``explode_outer`` infers nothing; callers drop its null rows (emitted for
    empty or null arrays) with ``.where(col.isNotNull())``.
    """
    return F.explode_outer(_col(arr))


# --------------------------------------------------------------------------
# Decoding
# --------------------------------------------------------------------------

def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, each maximal ill-formed subpart becoming U+FFFD."""
    return F.make_valid_utf8(_col(data).cast("string"))


def is_valid_utf8(data: Column | str) -> Column:
    """True when the bytes decode without replacement; null for null."""
    return F.is_valid_utf8(_col(data).cast("string"))


# --------------------------------------------------------------------------
# Stream cleaner: normalize, split, drop URLs, drop stop words
# --------------------------------------------------------------------------

def normalize_text(text: Column | str) -> Column:
    """Line feed to space, delete ``@#.,!?:``, spell out ``% / -``, lower-case."""
    t = F.translate(_col(text), "\n" + STREAM_DELETED, " ")
    t = F.replace(t, F.lit("%"), F.lit(" percent"))
    t = F.replace(t, F.lit("/"), F.lit(" slash "))
    t = F.replace(t, F.lit("-"), F.lit(" hyphen "))
    return F.lower(t)


def split_tokens(normalized: Column | str) -> Column:
    """Split on U+0020 only, trim control characters at token edges, drop empties."""
    pieces = F.split(_col(normalized), " ", -1)
    trimmed = F.transform(pieces, lambda p: F.btrim(p, F.lit(_EDGE_CONTROLS)))
    return F.filter(trimmed, lambda p: F.length(p) > 0)


def drop_url_tokens(tokens: Column | str) -> Column:
    """Drop tokens whose first five characters are ``https``."""
    return F.filter(_col(tokens), lambda t: ~t.startswith("https"))


def remove_stopwords(tokens: Column | str, stopwords: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word (case-sensitive), keeping order and repeats.

    A long literal ``isin`` is planned as a hash-set membership test (INSET).
    """
    words = sorted(set(stopwords))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(*words))


def stream_tokens(text: Column | str, stopwords: Iterable[str]) -> Column:
    """All four stream cleaning steps: the token list of ``processed_text``."""
    return remove_stopwords(drop_url_tokens(split_tokens(normalize_text(text))), stopwords)


def processed_text(text: Column | str, stopwords: Iterable[str]) -> Column:
    """Cleaned text joined with single spaces; '' when no token remains."""
    return F.array_join(stream_tokens(text, stopwords), " ")


# --------------------------------------------------------------------------
# Feature tokenizer
# --------------------------------------------------------------------------

def feature_tokens(cleaned: Column | str) -> Column:
    """Lower-case and split at every single white-space character.

    Adjacent separators give empty tokens and '' gives one empty token, as the
    feature stage expects.
    """
    return F.split(F.lower(_col(cleaned)), WS_CLASS, -1)


# --------------------------------------------------------------------------
# Offline corpus cleaner
# --------------------------------------------------------------------------

# Unicode White_Space characters (the property, as a Java regex class).
UNICODE_WS_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_STRIP_UNICODE_WS = f"^{UNICODE_WS_CLASS}+|{UNICODE_WS_CLASS}+$"


def clean_corpus_text(text: Column | str) -> Column:
    """The offline cleaner, applied piece by piece.

    Split on spaces; drop pieces containing ``https``; for each other piece
    strip white space, delete ``@#.,?!:``, map LF to a space, ``%`` to
    `` percent `` and ``-`` to `` hyphen ``, lower-case, split on spaces and
    remove only the first empty string. The pieces' lists are concatenated
    and joined with spaces. Slashes and stop words stay.
    """
    pieces = F.filter(F.split(_col(text), " ", -1), lambda p: ~p.contains("https"))

    def clean_piece(p: Column) -> Column:
        p = F.regexp_replace(p, _STRIP_UNICODE_WS, "")
        p = F.translate(p, "@#.,?!:", "")
        p = F.replace(p, F.lit("\n"), F.lit(" "))
        p = F.replace(p, F.lit("%"), F.lit(" percent "))
        p = F.replace(p, F.lit("-"), F.lit(" hyphen "))
        parts = F.split(F.lower(p), " ", -1)
        first_empty = F.array_position(parts, "")
        return F.when(first_empty > 0, F.concat(
            F.slice(parts, 1, first_empty - 1),
            F.slice(parts, first_empty + 1, F.size(parts)),
        )).otherwise(parts)

    return F.array_join(F.flatten(F.transform(pieces, clean_piece)), " ")


# --------------------------------------------------------------------------
# Keyword rules
# --------------------------------------------------------------------------

def _regex_literal(term: str) -> str:
    """Escape ASCII punctuation and white space so the term matches literally."""
    out = []
    for ch in term:
        if ch.isascii() and not ch.isalnum():
            out.append("\\" + ch if ch not in "\t\n\r\x0b\x0c" else f"\\x{{{ord(ch):X}}}")
        else:
            out.append(ch)
    return "".join(out)


def _any_of(terms: list[str]) -> str:
    """Regex for any of the sorted, distinct terms, sharing their beginnings.

    At each character only the branches that start with it go on, so the time
    per position follows the length of the terms, not their number.
    """
    branches = []
    for first, group in groupby(terms, key=lambda t: t[:1]):
        same = list(group)
        if first:
            start = os.path.commonprefix([same[0], same[-1]])
            branches.append(_regex_literal(start) + (_any_of([t[len(start):] for t in same]) if len(same) > 1 else ""))
    return f"(?:{'|'.join(branches)})" + ("?" if terms[0] == "" else "")


def keyword_token_pattern(keywords: Iterable[str]) -> str | None:
    """Regex capturing each keyword that stands as a white-space delimited token."""
    terms = sorted({k for k in keywords if k})
    if not terms:
        return None
    return f"(?<![^ \\t\\n\\x0B\\f\\r])({_any_of(terms)})(?![^ \\t\\n\\x0B\\f\\r])"


def has_keyword_token(text: Column | str, keywords: Iterable[str]) -> Column:
    """Stream rule: some keyword is a whole, case-sensitive token of the raw text.

    Null text never passes; an empty keyword list passes nothing.
    """
    pattern = keyword_token_pattern(keywords)
    if pattern is None:
        return F.lit(False)
    return F.coalesce(_col(text).rlike(pattern), F.lit(False))


def keyword_tokens(text: Column | str, keywords: Iterable[str]) -> Column:
    """Distinct keywords carried by the raw text under the stream rule."""
    keywords = list(keywords)
    # A phrase may hold another keyword, so each phrase is looked for on its own.
    phrases = sorted({k for k in keywords if re.search(WS_CLASS, k)})
    pattern = keyword_token_pattern([k for k in keywords if k not in phrases])
    found = F.array(*[F.when(has_keyword_token(text, [p]), F.lit(p)) for p in phrases]).cast("array<string>")
    if pattern is not None:
        found = F.concat(F.regexp_extract_all(_col(text), F.lit(pattern), 1), found)
    return F.array_distinct(F.array_compact(found))


def has_keyword_substring(cleaned: Column | str, keywords: Iterable[str]) -> Column:
    """Labelling rule: some lower-cased keyword occurs anywhere in the text.

    False for null text, so 'dispatch' carries 'patch'.
    """
    terms: list[str] = []
    for k in sorted({k for k in keywords if k}):
        if not terms or not k.startswith(terms[-1]):  # a text with the longer keyword has the shorter one too
            terms.append(k)
    if not terms:
        return F.lit(False)
    return F.coalesce(_col(cleaned).rlike(_any_of(terms)), F.lit(False))


# --------------------------------------------------------------------------
# Hashtags in free text
# --------------------------------------------------------------------------

HASHTAG_PATTERN = r"(?<![^ \t\n\x0B\f\r])#([A-Za-z0-9_]+)"


def text_hashtags(text: Column | str) -> Column:
    """Every hashtag occurrence: '#' at text start or after white space, then
    a run of ASCII letters, digits and underscores; case kept, repeats kept."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 1)
