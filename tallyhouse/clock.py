"""Default as-of timestamp for reports.

Reports never read the wall clock. Lookback windows are relative to an ``as_of`` argument and exclude rows dated after
it, which makes reruns reproducible. If ``as_of`` is omitted, windows are relative to ``AS_OF`` and later rows are
included.
"""

from datetime import datetime

AS_OF = datetime(2026, 7, 1)
