"""Tokenising text with Unicode letter classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token: a maximal run of letters of any script. ``\w`` would miss accented letters.
LETTER_RUN = r"\p{L}+"

#: Leading or trailing white space: spaces, tabs and line breaks.
EDGE_SPACE = r"^\s+|\s+$"


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space, not only spaces."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def letter_runs(col: Column) -> Column:
    """The maximal runs of letters in ``col``, in order; an empty list for null."""
    return F.coalesce(
        F.regexp_extract_all(col, F.lit(LETTER_RUN), 0),
        F.array().cast("array<string>"),
    )


def article_tokens(title: Column | str = "title", description: Column | str = "description") -> Column:
    """Tokens of an article: letter runs of lower-cased ``title || ' ' || description``.

    A null part is skipped, so an article with neither part has no tokens.
    """
    title = F.col(title) if isinstance(title, str) else title
    description = F.col(description) if isinstance(description, str) else description
    return letter_runs(F.lower(F.concat_ws(" ", title, description)))


def shingles(tokens: Column, width: int = 3) -> Column:
    """The distinct runs of ``width`` consecutive tokens, joined by spaces; empty if too short.

    Built from ``width`` shifted slices zipped together, so ``tokens`` is evaluated a fixed
    number of times rather than once per element.
    """
    n = F.size(tokens)
    length = F.greatest(n - (width - 1), F.lit(0))
    shifted = [F.slice(tokens, k + 1, length) for k in range(width)]
    zipped = F.arrays_zip(*[s.alias(f"t{k}") for k, s in enumerate(shifted)])
    grams = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[f"t{k}"] for k in range(width)]))
    return F.when(n >= width, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))
