"""Article id checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A UUID in 8-4-4-4-12 hexadecimal digits, either case, with nothing before or after.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_uuid(col: Column | str = "id") -> Column:
    """True when ``col`` is exactly a UUID; null when ``col`` is null."""
    col = F.col(col) if isinstance(col, str) else col
    return col.rlike(UUID_PATTERN)
