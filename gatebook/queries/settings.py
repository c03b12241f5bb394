"""Default parameters for the named queries. Override them per query with keyword arguments."""

from datetime import datetime, timedelta

AS_OF = datetime(2024, 1, 31)
"""Default reference timestamp, fixed so that query results are reproducible."""

LOCKOUT_THRESHOLD = 3
LOCKOUT_WINDOW = timedelta(minutes=15)
TOKEN_LIFETIME = timedelta(days=7)
IDLE_PERIOD = timedelta(days=30)
LOG_RETENTION = timedelta(days=90)
UNLOCK_COOLDOWN = timedelta(days=14)
WATERMARK_DELAY = timedelta(hours=1)
