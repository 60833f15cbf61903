"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from article_lake.functions.category import normalize_category_col
from article_lake.functions.ids import is_uuid
from article_lake.functions.json import encode_article_json
from article_lake.functions.text import (
    article_tokens,
    letter_runs,
    shingles,
    trim_ws,
)

__all__ = [
    "article_tokens",
    "encode_article_json",
    "is_uuid",
    "letter_runs",
    "normalize_category_col",
    "shingles",
    "trim_ws",
]
