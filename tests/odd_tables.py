"""Generate a small dataset of edge cases that the schemas allow. All values are synthetic.

Timestamps fall on five-minute boundaries, plus or minus a microsecond, so ties and exact window boundaries are
common. The log is skewed: one account and one IP address each appear in a third of its rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from gatebook.schema import CONTACT_COLUMNS, LOGIN_LOGS, USERS, Kind
from tests.builders import AS_OF, ONE_MICROSECOND, TOKEN, user, write_tables

# Query cutoffs, the Unix epoch, a month end, and both daylight saving time transitions.
TIMESTAMPS = [
    AS_OF,
    datetime(2024, 1, 1),
    datetime(2023, 11, 2),
    datetime(2023, 12, 20, 12),
    datetime(2024, 1, 10, 6),
    datetime(2024, 1, 11, 6),
    datetime(1970, 1, 1),
    datetime(2023, 8, 31, 23),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
]
ACCOUNT_IDS = [-70, -1, 0, *range(1, 31), 62, 63, 64, 65, 127, 129, 2**40]
UNKNOWN_IDS = [-5, 999]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "-",
    'say "hi", \\',
    "two\nlines",
    "Åsa 🙂",
    " padded\t",
]
IP_ADDRESSES = [
    *(f"203.0.113.{host}" for host in range(12)),
    *(
        "",
        "unknown",
        "203.0.113.01",
        "::ffff:203.0.113.9",
        "2001:DB8::1",
        "2001:db8:0:0:1::",
        "1.2.3.4\n",
    ),
]
MALFORMED_VALUES = [
    "",
    "yes",
    "1.5",
    "2024-02-30 00:00:00",
    "2024-01-01T00:00:00",
    "0000-01-01 00:00:00",
    "1\n",
    "١",
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.9 else self.pick(*alternatives)

    def time(self) -> datetime:
        step = self.pick(0, self.random.randint(-12, 12), self.random.randint(-24, 24))
        return (
            self.pick(*TIMESTAMPS)
            + step * timedelta(minutes=5)
            + self.mostly(0, -1, 1) * ONE_MICROSECOND
        )

    def user_id(self) -> int:
        return self.pick(
            1,
            self.pick(*ACCOUNT_IDS[:28]),
            self.mostly(self.pick(*ACCOUNT_IDS[:34]), *UNKNOWN_IDS),
        )

    def email(self, number: int) -> str:
        email = f"usér{number}@shop.example"
        variant = self.pick(email, email, email, email.upper(), f" {email} ")
        return self.mostly(
            variant,
            email[1:],
            email + "🙂",
            email.replace("@", "a"),
            "\t" + email,
            "",
            "x",
        )

    def account(self, user_id: int | None, email_number: int) -> dict:
        return user(
            user_id,
            email=self.email(email_number),
            password_hash=self.mostly(f"{user_id}".ljust(128, "é"), "short", ""),
            salt=self.mostly(f"salt{user_id}", "same", "Same"),
            first_name=self.pick("Kim", " KIM", "Åsa", ""),
            last_name=self.pick("Test", "test ", "🙂" * 50),
            role=self.pick("A", "C", "C"),
            phone_number=self.pick(
                None, "123456", "+999 123-4567", "9991234567", f"555000{user_id}"
            ),
            address=self.pick("Main St 1", "MAIN ST 1 ", self.pick(*EDGE_CASE_STRINGS)),
            postal_code=self.pick("00123", "00124", "", None),
            city=self.pick(*EDGE_CASE_STRINGS),
            country=self.pick("Norland", *EDGE_CASE_STRINGS[:4]),
            verification_token=self.pick(TOKEN, TOKEN, TOKEN.upper(), None, ""),
            **{
                c.name: self.pick(True, False, None)
                for c in USERS.columns
                if c.kind is Kind.FLAG
            },
            **{
                c.name: self.mostly(self.time(), None)
                for c in USERS.columns
                if c.kind is Kind.TIME
            },
        )

    def attempt(self, log_id: int) -> dict:
        user_id = self.user_id()
        ip_address = self.pick(
            "198.51.100.1", self.pick(*IP_ADDRESSES), self.pick(*IP_ADDRESSES)
        )
        return {
            "log_id": log_id,
            "user_id": user_id,
            "ip_address": self.mostly(ip_address, f"192.0.2.{user_id % 256}"),
            "email": self.email(user_id),
            "attempted_at": self.time(),
            "is_success": self.random.random() < 0.3,
        }

    def damaged(self, row: dict) -> dict:
        """Return a copy of the row, sometimes with one field set to null or an oversized string."""
        column = self.pick(*row)
        oversized_value = "ü" * 256 if isinstance(row[column], str) else None
        return {
            **row,
            column: self.pick(
                row[column], row[column], row[column], None, oversized_value
            ),
        }

    def as_text(self, value) -> str | None:
        text = None if value is None else str(value)
        return self.mostly(text, f" {text} ", self.pick(*MALFORMED_VALUES))

    def signup(self) -> dict:
        row = self.damaged(
            {
                **self.account(None, self.random.randint(20, 90)),
                "role": self.mostly("C", "a", "C "),
            }
        )
        non_text_columns = [c.name for c in USERS.columns if c.kind is not Kind.TEXT]
        omitted = self.mostly(
            self.random.sample([*non_text_columns, "role", "email", "ROLE", None], 6),
            None,
            [],
        )
        return {
            **row,
            **{name: self.as_text(row[name]) for name in non_text_columns},
            "omitted": omitted,
        }

    def imported(self, users: list[dict]) -> dict:
        user_id = self.pick(self.pick(*ACCOUNT_IDS), self.random.randint(200, 230))
        row = self.account(user_id, self.mostly(user_id, 5, 500))
        return self.damaged(self.mostly(row, self.pick(*users), {**row, "role": "X"}))

    def export_line(self, logs: list[dict]) -> dict:
        row = self.damaged(
            self.attempt(
                self.mostly(self.random.randint(3000, 3200), self.pick(*logs)["log_id"])
            )
        )
        line = "\t".join(self.as_text(row[name]) or "" for name in LOGIN_LOGS.names)
        return {
            "line_text": self.mostly(
                line, None, "", line + "\t", "\t" * 5, "\t".join(LOGIN_LOGS.names)
            )
        }

    def change(self, change_id: int) -> dict:
        return {
            "change_id": change_id,
            "user_id": self.mostly(self.user_id(), None),
            "changed_at": self.mostly(self.time(), None),
            "field": self.mostly(
                self.pick("country", "country", *CONTACT_COLUMNS), "email", "City", None
            ),
            "value": self.pick("Norland", "Sudland", None, "", "é" * 10, "é" * 61),
        }

    def answer(self, review_id: int, label_column: str, **subject_ids) -> dict:
        row = {
            **subject_ids,
            "reviewed_at": self.time(),
            label_column: self.pick(True, False),
        }
        return {**self.damaged(row), "review_id": review_id}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    gen = _RowGenerator(seed)
    users = [gen.account(user_id, gen.mostly(user_id, 5)) for user_id in ACCOUNT_IDS]
    logs = [
        gen.attempt(log_id) for log_id in gen.random.sample(range(-100, 1300), 1200)
    ]
    logs += [{**row, "log_id": 2000 + i} for i, row in enumerate(logs[:40])]
    changes = [gen.change(change_id) for change_id in range(300)]
    feed_rows = (
        gen.pick(gen.pick(*logs), gen.attempt(gen.random.randint(2020, 2150)))
        for _ in range(300)
    )
    return write_tables(
        data_dir,
        users=users,
        login_logs=logs,
        signups=[gen.signup() for _ in range(200)],
        user_imports=[gen.imported(users) for _ in range(150)],
        login_attempts=[gen.damaged(gen.attempt(0)) for _ in range(400)],
        login_feed=[
            {**gen.damaged(row), "received_at": gen.time()} for row in feed_rows
        ],
        log_export_lines=[gen.export_line(logs) for _ in range(200)],
        profile_changes=changes + changes[::7],
        token_submissions=[
            gen.damaged(
                {
                    "user_id": gen.user_id(),
                    "token": gen.as_text(TOKEN),
                    "submitted_at": gen.time(),
                }
            )
            for _ in range(80)
        ],
        deletion_requests=[
            gen.damaged(
                {
                    "user_id": gen.pick(*ACCOUNT_IDS, *UNKNOWN_IDS),
                    "requested_at": gen.time(),
                }
            )
            for _ in range(40)
        ],
        person_reviews=[
            gen.answer(
                review_id, "same_person", user_a=gen.user_id(), user_b=gen.user_id()
            )
            for review_id in range(200)
        ],
        login_reviews=[
            gen.answer(
                review_id,
                "disowned",
                log_id=gen.mostly(gen.pick(*logs[:150])["log_id"], 9999),
            )
            for review_id in range(200)
        ],
    )
