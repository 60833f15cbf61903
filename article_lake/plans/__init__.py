"""Jobs over stored tables. Each takes ``(spark, tables)``, where ``tables`` is the folder holding
the Parquet tables, plus keyword parameters with the defaults of a standard run.
"""

import datetime as dt

#: Default job date of the reports: the end of January 2024, UTC, when the topic's data ends.
REPORT_DATE = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
