"""Ready jobs: each takes ``(spark, folder)``, loads the exports it needs from
``folder`` and returns a DataFrame (jobs that write tables return what they
wrote, read back).

Jobs that report "as of" a day take ``as_of``; its default is the reporting
day the packaged jobs run for. Thresholds default to the ERP's own values.

Beside several jobs is a ``*_SQL`` constant: the same result stated in plain
SQL over the raw tables (registered as views under their table names). The
test suite runs it on DuckDB and compares it with the Spark job.
"""

import datetime as dt

DEFAULT_AS_OF = dt.date(2026, 11, 20)
