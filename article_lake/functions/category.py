"""Free-text categories mapped onto the fixed vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from article_lake.functions.text import trim_ws
from article_lake.policy import CATEGORY_VOCABULARY


def normalize_category_col(category: Column | str = "category") -> Column:
    """Lower-cased and trimmed; null or blank gives ``general``, unknown text ``other``."""
    category = F.col(category) if isinstance(category, str) else category
    clean = F.lower(trim_ws(category))
    return (
        F.when(category.isNull() | (clean == ""), F.lit("general"))
        .when(clean.isin(*CATEGORY_VOCABULARY), clean)
        .otherwise(F.lit("other"))
    )
