"""Constants shared by the jobs.

Values that must match the live log format are stated here once.
"""

# Zone of every local day, hour and minute key.
DEFAULT_TZ = "Asia/Shanghai"

# Length of one counter micro-batch in milliseconds (a 5-second trigger).
BATCH_MS = 5000

# Ingest cap of the counter: records per second per bus partition, and the
# resulting per-partition cap of one 5-second batch.
MAX_RATE_PER_PARTITION = 100
MAX_RECORDS_PER_PARTITION_BATCH = MAX_RATE_PER_PARTITION * BATCH_MS // 1000

# Marker field names used to recognise the three log kinds without parsing.
STARTUP_MARKER = "activeTimeInMs"
PAGE_MARKER = "stayDurationInSec"
ERROR_MARKER = "errorMajor"
VERSION_MARKER = "appVersion"
CURRENT_PAGE_MARKER = "currentPage"

# The city text used for a startup log with a null or missing city.
NULL_CITY = "null"

# Width of a zero-padded user id in behaviour rows and device keys.
ID_WIDTH = 10

# Number of leading characters of userId that precede the numeric user number.
USER_PREFIX_LEN = 4
