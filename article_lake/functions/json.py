"""Articles serialised to the wire's JSON form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from article_lake.schemas import PAYLOAD_FIELDS

#: UTC text with six fractional digits and no zone, which parsing reads back exactly.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_article_json(fields: tuple[str, ...] = PAYLOAD_FIELDS) -> Column:
    """A compact JSON object of ``fields`` in order, null fields omitted."""
    return F.to_json(
        F.struct(*[F.col(f) for f in fields]),
        {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"},
    )
