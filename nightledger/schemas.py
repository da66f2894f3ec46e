"""Warehouse data model: table schemas, dimensions and sentinel timestamps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sentinels for the effective_to of a current version and the watermark of a never-loaded table.
OPEN_END = datetime(2999, 12, 31)
INITIAL_WATERMARK = datetime(1899, 1, 1)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
COUNT = LongType()
FLAG = BooleanType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


@dataclass(frozen=True)
class Dimension:
    """A slowly changing dimension (SCD Type 2).

    ``entity`` holds the business key followed by the tracked attributes. With ``blank_is_null``,
    change detection treats empty strings and the placeholder date 1899-01-01 as equal to null.
    """

    name: str
    entity: StructType
    blank_is_null: bool = False

    @property
    def columns(self) -> list[str]:
        return self.entity.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def source_table(self) -> str:
        return f"source_{self.name}"

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def keys_table(self) -> str:
        return f"stg_{self.name}_del"

    @property
    def history_table(self) -> str:
        return f"{self.name}_hist"

    @property
    def source_schema(self) -> StructType:
        return build_schema(*self.entity, create_dt=TIME, update_dt=TIME)

    @property
    def staging_schema(self) -> StructType:
        return build_schema(*self.entity, update_dt=TIME)

    @property
    def history_schema(self) -> StructType:
        return build_schema(
            *self.entity, effective_from=TIME, effective_to=TIME, deleted_flg=FLAG
        )

    def comparable(self, column: str, expr: str | None = None) -> str:
        """Return SQL that normalizes a history ``column``, or ``expr`` in its place, for change detection."""
        expr = expr or column
        data_type = self.history_schema[column].dataType
        if self.blank_is_null and data_type == TEXT:
            return f"coalesce({expr}, '')"
        if self.blank_is_null and data_type == DATE:
            return f"coalesce({expr}, DATE'1899-01-01')"
        return expr


CLIENTS = Dimension(
    "clients",
    build_schema(
        client_id=TEXT,
        last_name=TEXT,
        first_name=TEXT,
        patronymic=TEXT,
        date_of_birth=DATE,
        passport_num=TEXT,
        passport_valid_to=DATE,
        phone=TEXT,
    ),
    blank_is_null=True,
)
ACCOUNTS = Dimension("accounts", build_schema(account=TEXT, valid_to=DATE, client=TEXT))
CARDS = Dimension("cards", build_schema(card_num=TEXT, account=TEXT))
TERMINALS = Dimension(
    "terminals",
    build_schema(
        terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
    ),
)
SOURCE_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSIONS = (*SOURCE_DIMENSIONS, TERMINALS)

TRANSACTION_SCHEMA = build_schema(
    trans_id=TEXT,
    trans_date=TIME,
    card_num=TEXT,
    oper_type=TEXT,
    amt=MONEY,
    oper_result=TEXT,
    terminal=TEXT,
)
BLACKLIST_SCHEMA = build_schema(passport_num=TEXT, entry_dt=TIME)
REPORT_SCHEMA = build_schema(
    event_dt=TIME, passport=TEXT, fio=TEXT, phone=TEXT, event_type=TEXT, report_dt=DATE
)
ALERT_SCHEMA = build_schema(*build_schema(trans_id=TEXT, card_num=TEXT), *REPORT_SCHEMA)
HIT_SCHEMA = build_schema(
    *ALERT_SCHEMA, client=TEXT, terminal=TEXT, terminal_city=TEXT, amt=MONEY
)
WATERMARK_SCHEMA = build_schema(schema_name=TEXT, table_name=TEXT, max_update_dt=TIME)
FILE_SCHEMA = build_schema(
    file_kind=TEXT, file_name=TEXT, path=TEXT, file_size=COUNT, modified_ns=COUNT
)
FILE_AUDIT_SCHEMA = build_schema(
    *FILE_SCHEMA,
    feed=TEXT,
    status=TEXT,
    staged_rows=COUNT,
    reason=TEXT,
    header_position=ArrayType(COUNT),
)

FACT_TRANSACTIONS = "fact_transactions"
FACT_BLACKLIST = "fact_blacklist"
FRAUD_REPORT = "fraud_report"
LOAD_WATERMARKS = "load_marks"
STG_TRANSACTIONS = "stg_transactions"
STG_BLACKLIST = "stg_blacklist"

STAGING_SCHEMAS = {
    STG_TRANSACTIONS: build_schema(*TRANSACTION_SCHEMA, file_name=TEXT),
    STG_BLACKLIST: build_schema(*BLACKLIST_SCHEMA, update_dt=TIME, file_name=TEXT),
    TERMINALS.staging_table: build_schema(*TERMINALS.staging_schema, file_name=TEXT),
    **{
        dimension.staging_table: dimension.staging_schema
        for dimension in SOURCE_DIMENSIONS
    },
    **{
        dimension.keys_table: build_schema(dimension.entity[0])
        for dimension in DIMENSIONS
    },
}
TARGET_SCHEMAS = {
    **{dimension.history_table: dimension.history_schema for dimension in DIMENSIONS},
    FACT_TRANSACTIONS: TRANSACTION_SCHEMA,
    FACT_BLACKLIST: BLACKLIST_SCHEMA,
    FRAUD_REPORT: REPORT_SCHEMA,
}
WAREHOUSE_SCHEMAS = {
    **STAGING_SCHEMAS,
    **TARGET_SCHEMAS,
    LOAD_WATERMARKS: WATERMARK_SCHEMA,
}


class Histories(NamedTuple):
    """The SCD Type 2 history tables of the four dimensions."""

    clients: DataFrame
    accounts: DataFrame
    cards: DataFrame
    terminals: DataFrame

    @classmethod
    def read_with(cls, read_table: Callable[[str], DataFrame]) -> Histories:
        return cls(
            **{
                dimension.name: read_table(dimension.history_table)
                for dimension in DIMENSIONS
            }
        )

    def by_dimension(self) -> Iterator[tuple[Dimension, DataFrame]]:
        return ((dimension, getattr(self, dimension.name)) for dimension in DIMENSIONS)
