"""Definitions of the three CDC source tables and the schemas of all job inputs."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

# Normalized transaction types and statuses recognized by the reports.
DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"
TRANSFER = "transfer"
TXN_TYPES = (DEPOSIT, WITHDRAWAL, TRANSFER)
COMPLETED, FAILED = "completed", "failed"

CURRENCY_LENGTH = 3


class FieldKind(Enum):
    """A column's logical type, which determines how it is parsed. The value is its Spark type."""

    ID = "bigint"
    TEXT = "string"
    MONEY = MONEY
    TIME = "timestamp"


@dataclass(frozen=True)
class Field:
    """A data column of a CDC source table."""

    name: str
    kind: FieldKind
    nullable: bool = False


@dataclass(frozen=True)
class Entity:
    """A source table definition shared by the change feed, landing files and warehouse."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def money_column(self) -> str | None:
        return next(
            (field.name for field in self.fields if field.kind is FieldKind.MONEY), None
        )

    @property
    def typed_schema(self) -> str:
        return ", ".join(f"{field.name} {field.kind.value}" for field in self.fields)

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)


CUSTOMERS = Entity(
    "customers",
    (
        Field("id", FieldKind.ID),
        Field("first_name", FieldKind.TEXT),
        Field("last_name", FieldKind.TEXT),
        Field("email", FieldKind.TEXT),
        Field("created_at", FieldKind.TIME),
    ),
)
ACCOUNTS = Entity(
    "accounts",
    (
        Field("id", FieldKind.ID),
        Field("customer_id", FieldKind.ID),
        Field("account_type", FieldKind.TEXT),
        Field("balance", FieldKind.MONEY),
        Field("currency", FieldKind.TEXT),
        Field("created_at", FieldKind.TIME),
    ),
)
TRANSACTIONS = Entity(
    "transactions",
    (
        Field("id", FieldKind.ID),
        Field("account_id", FieldKind.ID),
        Field("txn_type", FieldKind.TEXT),
        Field("amount", FieldKind.MONEY),
        Field("related_account_id", FieldKind.ID, nullable=True),
        Field("status", FieldKind.TEXT),
        Field("created_at", FieldKind.TIME),
    ),
)
ENTITIES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)
ENTITY_NAMES = [entity.name for entity in ENTITIES]

# These columns identify a message; a redelivered message has the same values.
MESSAGE_ID = ["topic", "partition_no", "msg_offset"]
MESSAGE_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, "
    "msg_key binary, msg_value binary, received_at timestamp"
)

# A landed row is identified by its file and its position in that file.
LINEAGE_COLUMNS = ["object_key", "row_no"]
LINEAGE_SCHEMA = "object_key string, row_no bigint"

# A loaded row also records its source file's modification time and its load number.
ARRIVAL_SCHEMA = "landed_at timestamp, load_no int"

LISTING_SCHEMA = (
    "object_key string, etag string, size_bytes bigint, modified_at timestamp"
)
FILE_COLUMNS_TYPE = "array<struct<column_name: string, column_type: string>>"
LEDGER_SCHEMA = "object_key string, etag string, loaded_at timestamp"

TABLE_SCHEMAS = {
    **{f"bank_{e.name}": f"{e.typed_schema}, lsn bigint" for e in ENTITIES},
    **{f"landed_{e.name}": f"{LINEAGE_SCHEMA}, {e.text_schema}" for e in ENTITIES},
    "change_messages": MESSAGE_SCHEMA,
    "landing_objects": f"{LISTING_SCHEMA}, file_columns {FILE_COLUMNS_TYPE}",
    "loaded_objects": LEDGER_SCHEMA,
    "source_accounts": f"{ACCOUNTS.typed_schema}, group_id bigint",
    "payment_requests": (
        f"id bigint, account_id bigint, txn_type string, amount {MONEY}, "
        "related_account_id bigint, created_at timestamp"
    ),
    "deletion_requests": "customer_id bigint, requested_at timestamp",
}
