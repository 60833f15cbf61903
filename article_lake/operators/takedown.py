"""Finding every row that a takedown of some articles has to remove."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_lake.functions import trim_ws
from article_lake.session import checkpoint_root

#: Columns that :func:`mark_takedown` adds.
ARTICLE, REQUESTED, REMOVED = "_article", "_requested", "_removed"


def article_id(column: str = "id") -> Column:
    """Ids as they are compared across stores: without white space around them, in lower case."""
    return F.lower(trim_ws(F.col(column)))


def mark_takedown(stores: dict[str, tuple[DataFrame, Column]], ids: DataFrame) -> dict[str, DataFrame]:
    """The rows of each store with ``_article`` (the id as compared), ``_requested`` and ``_removed``.

    ``stores`` gives each store's rows and what its description is; ``ids`` has the column ``id``. A row goes
    if its article is requested, or if its description equals that of any requested row in any store. Missing
    and blank descriptions equal nothing. Descriptions are compared by SHA-256, so no long text is shuffled as a key.
    """
    asked = ids.select(article_id().alias(ARTICLE)).where(F.col(ARTICLE).isNotNull()).distinct()
    keyed = {
        name: rows.withColumns({ARTICLE: article_id(), "_text": F.when(trim_ws(text) != "", F.sha2(text, 256))})
        for name, (rows, text) in stores.items()
    }
    texts = reduce(DataFrame.unionAll, (rows.select(ARTICLE, "_text").where("_text IS NOT NULL") for rows in keyed.values()))
    checkpoint_root(ids.sparkSession)
    copied = texts.join(asked, ARTICLE, "left_semi").select("_text").distinct().checkpoint()
    asked, copied = asked.withColumn("_asked", F.lit(True)), copied.withColumn("_copied", F.lit(True))
    marked = {}
    for name, rows in keyed.items():
        found = rows.join(asked, ARTICLE, "left").join(copied, "_text", "left")
        flags = {REQUESTED: F.col("_asked").isNotNull(), REMOVED: F.col("_asked").isNotNull() | F.col("_copied").isNotNull()}
        marked[name] = found.withColumns(flags).select(*stores[name][0].columns, ARTICLE, *flags)
    return marked
