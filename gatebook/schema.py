"""Schemas and constraints for the two stored tables, and schemas for the raw inputs.

Parquet does not enforce constraints, so they are declared here as data and enforced by
:mod:`gatebook.operators.conform` and :mod:`gatebook.operators.constraints`.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROW_REF = "row_ref"
"""Column holding a raw row's unique, ordered position in its source. The row's key may be null or duplicated."""

ADMIN_ROLE = "A"
CUSTOMER_ROLE = "C"
CONTACT_COLUMNS = ("phone_number", "address", "postal_code", "city", "country")
VALIDITY_MONTHS = 6


class Kind(Enum):
    """A column's logical type, which determines its Spark type and how it is parsed from a string."""

    ID = "id"
    TEXT = "text"
    FLAG = "flag"
    TIME = "time"
    TOKEN = "token"

    @property
    def data_type(self) -> DataType:
        spark_types = {
            Kind.ID: LongType(),
            Kind.FLAG: BooleanType(),
            Kind.TIME: TimestampNTZType(),
        }
        return spark_types.get(self, StringType())


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its row-level constraints.

    ``max_length`` counts code points. ``default`` fills an omitted value; a ``stamped`` column defaults to
    the insert timestamp instead.
    """

    name: str
    kind: Kind
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    default: str | bool | None = None
    stamped: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition and its table-level constraints.

    ``identity`` is the generated primary key. ``unique`` is compared ignoring case and surrounding spaces.
    ``foreign_key`` references the parent table's column of the same name. If ``validity_months`` is set,
    ``valid_to`` is derived from ``created_at``.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    identity: str
    unique: str | None = None
    foreign_key: str | None = None
    validity_months: int | None = None

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        return _build_schema(**self.types)

    @property
    def types(self) -> dict[str, DataType]:
        return {column.name: column.kind.data_type for column in self.columns}

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.names.index(name)]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


USERS = TableSpec(
    name="users",
    columns=(
        ColumnSpec("user_id", Kind.ID),
        ColumnSpec("email", Kind.TEXT, required=True, max_length=255),
        ColumnSpec("password_hash", Kind.TEXT, required=True, max_length=128),
        ColumnSpec("salt", Kind.TEXT, required=True, max_length=50),
        ColumnSpec("first_name", Kind.TEXT, required=True, max_length=50),
        ColumnSpec("last_name", Kind.TEXT, required=True, max_length=50),
        ColumnSpec(
            "role",
            Kind.TEXT,
            required=True,
            max_length=1,
            allowed=(ADMIN_ROLE, CUSTOMER_ROLE),
            default=CUSTOMER_ROLE,
        ),
        ColumnSpec("phone_number", Kind.TEXT, max_length=20),
        ColumnSpec("address", Kind.TEXT, max_length=255),
        ColumnSpec("postal_code", Kind.TEXT, max_length=10),
        ColumnSpec("city", Kind.TEXT, max_length=50),
        ColumnSpec("country", Kind.TEXT, max_length=60),
        ColumnSpec("is_verified", Kind.FLAG, default=False),
        ColumnSpec("verification_token", Kind.TOKEN),
        ColumnSpec("verification_token_expiry", Kind.TIME),
        ColumnSpec("is_active", Kind.FLAG, default=False),
        ColumnSpec("is_locked_out", Kind.FLAG, default=False),
        ColumnSpec("created_at", Kind.TIME, stamped=True),
        ColumnSpec("updated_at", Kind.TIME, stamped=True),
        ColumnSpec("valid_to", Kind.TIME),
    ),
    identity="user_id",
    unique="email",
    validity_months=VALIDITY_MONTHS,
)

LOGIN_LOGS = TableSpec(
    name="login_logs",
    columns=(
        ColumnSpec("log_id", Kind.ID),
        ColumnSpec("user_id", Kind.ID, required=True),
        ColumnSpec("ip_address", Kind.TEXT, required=True, max_length=45),
        ColumnSpec("email", Kind.TEXT, required=True, max_length=255),
        ColumnSpec("attempted_at", Kind.TIME, required=True, stamped=True),
        ColumnSpec("is_success", Kind.FLAG, required=True),
    ),
    identity="log_id",
    foreign_key="user_id",
)

INPUT_SCHEMAS: dict[str, StructType] = {
    # New accounts as unvalidated strings. ``omitted`` lists missing columns, as opposed to explicit nulls.
    "signups": _build_schema(
        row_ref=LongType(),
        **{
            name: StringType()
            for name in USERS.names
            if name not in ("user_id", "valid_to")
        },
        omitted=ArrayType(StringType()),
    ),
    # Accounts from an external system, typed but unvalidated.
    "user_imports": _build_schema(row_ref=LongType(), **USERS.types),
    # Front-end attempts with no IDs assigned yet. A null timestamp means it was omitted.
    "login_attempts": _build_schema(
        row_ref=LongType(),
        ip_address=StringType(),
        email=StringType(),
        attempted_at=TimestampNTZType(),
        is_success=BooleanType(),
    ),
    # Attempts with IDs already assigned, delivered at least once.
    "login_feed": _build_schema(
        row_ref=LongType(), received_at=TimestampNTZType(), **LOGIN_LOGS.types
    ),
    # Log export from another server, with the six log columns separated by tabs.
    "log_export_lines": _build_schema(row_ref=LongType(), line_text=StringType()),
    # Changes to contact columns, one field per row. Redeliveries are exact duplicates.
    "profile_changes": _build_schema(
        change_id=LongType(),
        user_id=LongType(),
        changed_at=TimestampNTZType(),
        field=StringType(),
        value=StringType(),
    ),
    "token_submissions": _build_schema(
        user_id=LongType(), token=StringType(), submitted_at=TimestampNTZType()
    ),
    "deletion_requests": _build_schema(
        user_id=LongType(), requested_at=TimestampNTZType()
    ),
}

# Manual review labels, which reference stored rows by ID only. A null label counts as unanswered.
REVIEW_SCHEMAS: dict[str, StructType] = {
    # Staff labels for whether two accounts (an unordered pair) belong to the same person.
    "person_reviews": _build_schema(
        review_id=LongType(),
        user_a=LongType(),
        user_b=LongType(),
        reviewed_at=TimestampNTZType(),
        same_person=BooleanType(),
    ),
    # Account owner labels for whether a successful login was made by someone else.
    "login_reviews": _build_schema(
        review_id=LongType(),
        log_id=LongType(),
        reviewed_at=TimestampNTZType(),
        disowned=BooleanType(),
    ),
}
