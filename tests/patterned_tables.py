"""Generate a small synthetic portal dataset with known account patterns for the models to detect."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import AS_OF, attempt, user, write_tables

START_TIME = datetime(2023, 9, 4)
NUM_ACCOUNTS = 240


def write_patterned_tables(data_dir: Path, seed: int = 4) -> str:
    """Write user and login tables that simulate normal activity and brute-force attacks.

    Users log in from a home IP address during business hours until they churn. Most attacked accounts are locked.
    Edge cases include null flags and timestamps, an attempt for an unknown account, an empty IP address, double
    submits and a timestamp that is decades too early.
    """
    rng = random.Random(seed)
    days = (AS_OF - START_TIME).days
    users, events = [], [(-1, "", datetime(1969, 12, 31), True)]
    for user_id in range(NUM_ACCOUNTS):
        is_attacked = rng.random() < 0.3
        churn_day = rng.choice([days, rng.randrange(days)])
        is_locked = rng.random() < (0.8 if is_attacked else 0.05)
        users.append(
            user(
                user_id,
                is_locked_out=is_locked or None,
                created_at=rng.choice([START_TIME, None]),
            )
        )
        for day in range(churn_day):
            if day % 7 < 5 and rng.random() < 0.5:
                time = START_TIME + timedelta(days=day, hours=rng.gauss(11, 2))
                events.append(
                    (user_id, f"192.0.2.{user_id}", time, rng.random() < 0.95)
                )
        for _ in range(4 if is_attacked else 0):
            start, attacker_ip = (
                START_TIME + timedelta(days=rng.uniform(0, days)),
                f"203.0.113.{rng.randrange(20)}",
            )
            events += [
                (user_id, attacker_ip, start + timedelta(seconds=20 * n), False)
                for n in range(6)
            ]
    events += events[::100]
    logs = [
        attempt(
            log_id, ok=ok, user_id=user_id, ip_address=ip_address, attempted_at=time
        )
        for log_id, (user_id, ip_address, time, ok) in enumerate(events)
    ]
    return write_tables(data_dir, users=users, login_logs=logs)
