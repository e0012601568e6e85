"""Default run parameters of the jobs.

``AS_OF`` is the reporting date the jobs classify stock and orders against
(replacing a read of the clock), and ``NOW`` the wall-clock time stamped on
rows the write jobs create. Both are plain arguments of every job, so a
scheduled run passes its own.
"""

import datetime as dt

AS_OF = dt.date(2026, 11, 30)
NOW = dt.datetime(2026, 11, 30, 18, 0, 0)
