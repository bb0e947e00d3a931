"""Default arguments of the jobs.

Every job takes its clock and ranges as arguments; these are the values used
when a caller gives none. They fit the event tables the jobs are usually
pointed at, whose traffic runs to June 2026 and whose stored hourly rollup
ends on the morning of 2026-06-09.
"""

# Clock of the rollup, query and dashboard jobs.
AS_OF = "2026-06-09 12:30"
# Clock of the retention jobs: 02:00, when the daily purge runs.
PURGE_AS_OF = "2026-06-09 02:00"
RETENTION_DAYS = 30
# Purge cutoff recorded by an earlier run; hours before it are frozen.
FROZEN_BEFORE = "2026-05-10 02:00"

HOURLY_START = "2026-06-07 00:00"
DAILY_START = "2026-05-25 00:00"
RANGE_END = "2026-06-09 12:30"

READ_ROLLUP_START = "2026-06-07 12:30"
READ_DAILY_START = "2026-01-15 00:00"

# Earliest hour the drift check compares with raw events.
DRIFT_CHECK_FROM = "2026-05-01 00:00"

# Midnight from which raw events are complete, where a repair of the rollups starts.
REPAIR_FROM = "2026-05-11 00:00"
