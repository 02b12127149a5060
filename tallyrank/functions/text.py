"""Three line tokenizers. Each returns an array, or null for a null line.

* *Words* are delimited by ASCII whitespace and preserve case and punctuation.
* *Boundary tokens* are runs of letters, digits and underscores, plus the separators between them.
* *Terms* are those runs only, lowercased.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, LF, CR and form feed. Vertical tab and Unicode spaces are treated as part of a word.
_WORD_SEPARATORS = r" \t\n\r\f"

# Listed explicitly because the meaning of \w and \b differs between Java versions.
_WORD_CHARACTERS = r"\p{L}\p{Nd}_"
_WORD_PATTERN = f"[{_WORD_CHARACTERS}]+"
_NON_WORD_PATTERN = f"[^{_WORD_CHARACTERS}]+"
# A run of non-word characters with no leading or trailing whitespace, except at a line boundary.
_PUNCTUATION_PATTERN = rf"(?:\A|(?!\s)){_NON_WORD_PATTERN}(?:\z|(?<!\s))"


def words(line: Column | str) -> Column:
    """Split a line on whitespace: ``'The cat,  sat'`` yields ``The``, ``cat,`` and ``sat``."""
    return F.array_remove(F.split(line, f"[{_WORD_SEPARATORS}]"), "")


def has_word(line: Column | str) -> Column:
    """Return whether `words` would be non-empty, without tokenizing the line."""
    return F.regexp_like(line, F.lit(f"[^{_WORD_SEPARATORS}]"))


def boundary_tokens(line: Column | str) -> Column:
    """Split a line at word boundaries, dropping only the whitespace adjacent to a word token.

    For example, ``'a, - b'`` yields ``a``, ``, -`` and ``b``.
    """
    return F.regexp_extract_all(
        line, F.lit(f"{_WORD_PATTERN}|{_PUNCTUATION_PATTERN}"), 0
    )


def extract_word_tokens(line: Column | str) -> Column:
    """Extract the boundary tokens that are words rather than punctuation, preserving case."""
    return F.regexp_extract_all(line, F.lit(_WORD_PATTERN), 0)


def terms(line: Column | str) -> Column:
    """Extract lowercase terms: ``"Don't STOP"`` yields ``don``, ``t`` and ``stop``."""
    # Find token boundaries first: lowercasing can add a combining mark, which would split a token.
    return F.array_remove(
        F.split(F.lower(F.regexp_replace(line, _NON_WORD_PATTERN, " ")), " "), ""
    )


def has_term(line: Column | str) -> Column:
    """Return whether `terms` would be non-empty, without tokenizing the line."""
    return F.regexp_like(line, F.lit(f"[{_WORD_CHARACTERS}]"))


def is_word_token(token: Column | str) -> Column:
    """Return whether a boundary token is a word rather than punctuation."""
    return F.regexp_like(token, F.lit(rf"\A[{_WORD_CHARACTERS}]"))


def token_pairs(tokens: Column | str, distance: int = 1) -> Column:
    """Return the ``(first_word, second_word)`` pairs of tokens ``distance`` positions apart."""
    n_pairs = F.greatest(F.size(tokens) - distance, F.lit(0))
    pairs = F.arrays_zip(
        F.slice(tokens, 1, n_pairs), F.slice(tokens, 1 + distance, n_pairs)
    )
    return pairs.cast("array<struct<first_word: string, second_word: string>>")


def span_text(
    tokens: Column | str, start: Column | str, length: Column | str | int
) -> Column:
    """Join up to ``length`` tokens from the 1-based position ``start`` with single spaces."""
    return F.array_join(F.slice(tokens, start, length), " ")
