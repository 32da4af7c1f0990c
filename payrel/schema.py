"""The seven tables of the payment star schema and the constraints that the warehouse enforces."""

from dataclasses import dataclass

ID = "bigint"
TEXT = "string"
AMOUNT = "decimal(12,2)"
DATE = "date"
TIME = "timestamp_ntz"

SUCCESS = "SUCCESS"
FAILED = "FAILED"
STATUSES = (SUCCESS, FAILED)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``max_length`` counts code points, ignoring trailing spaces."""

    name: str
    data_type: str
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    references: "Table | None" = None


@dataclass(frozen=True)
class Table:
    """A table whose first field is its primary key. Files and SQL may also use its ``aliases``."""

    name: str
    fields: tuple[Field, ...]
    aliases: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


USERS = Table(
    "users",
    (
        Field("user_id", ID, unique=True),
        Field("name", TEXT, max_length=120),
        Field("city", TEXT, required=False, max_length=80),
        Field("signup_date", DATE, required=False),
    ),
)
BANKS = Table(
    "banks",
    (
        Field("bank_id", ID, unique=True),
        Field("bank_name", TEXT, unique=True, max_length=80),
    ),
)
MODES = Table(
    "payment_modes",
    (
        Field("mode_id", ID, unique=True),
        Field("mode_name", TEXT, unique=True, max_length=40),
    ),
)
DEVICES = Table(
    "devices",
    (
        Field("device_id", ID, unique=True),
        Field("device_type", TEXT, max_length=20),
        Field("os_version", TEXT, required=False, max_length=20),
    ),
)
MERCHANTS = Table(
    "merchants",
    (
        Field("merchant_id", ID, unique=True),
        Field("merchant_name", TEXT, max_length=120),
        Field("category", TEXT, required=False, max_length=40),
    ),
)
REASONS = Table(
    "failure_reasons",
    (Field("reason_id", ID, unique=True), Field("reason_text", TEXT, max_length=80)),
)
TXNS = Table(
    "txns",
    (
        Field("txn_id", ID, unique=True),
        Field("user_id", ID, references=USERS),
        Field("bank_id", ID, references=BANKS),
        Field("mode_id", ID, references=MODES),
        Field("device_id", ID, references=DEVICES),
        Field("merchant_id", ID, references=MERCHANTS),
        Field("amount", AMOUNT),
        Field("txn_time", TIME),
        Field("status", TEXT, max_length=10, allowed=STATUSES),
        Field("reason_id", ID, required=False, references=REASONS),
    ),
    aliases=("transactions",),
)
# The most frequently filtered payment columns; storage is optimized for these filters.
FILTER_COLUMNS = ("status", "bank_id", "mode_id", "txn_time")

DIMENSIONS = (USERS, BANKS, MODES, DEVICES, MERCHANTS, REASONS)
# Load order: dimensions come before the fact table to satisfy its foreign keys.
TABLES = (*DIMENSIONS, TXNS)
# Small lookup dimensions; users and merchants are excluded because they grow with the business.
LOOKUPS = (BANKS, MODES, DEVICES, REASONS)
# The lookup tables that define a payment's route.
ROUTE_LOOKUPS = (BANKS, MODES, DEVICES)

# Surrogate key for rows in the data lake, where source keys may be null or duplicated.
ROW_ID = "row_id"

# Each gateway message contains a full snapshot of one payment.
FEED = Table(
    "txn_feed", (Field("message_id", ID), Field("sent_at", TIME), *TXNS.fields)
)
# The receiver's log: one row per message arrival, including redeliveries.
ARRIVALS = Table(
    "feed_arrivals",
    (Field("arrival_id", ID), Field("message_id", ID), Field("arrived_at", TIME)),
)
# The (bank, mode) pairs that users have saved as payment methods.
SAVED_ROUTES = Table(
    "user_routes",
    tuple(Field(name, ID) for name in ("route_id", "user_id", "bank_id", "mode_id")),
)
