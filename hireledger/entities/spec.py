"""Schema definitions for CRM entities: fields, formats and warehouse column names."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireledger.functions import instants, values

# Fields present in every dated extract.
CREATED = "createddate"
MODIFIED = "lastmodifieddate"
EXTRACT_DATE = "extract_date"
# When a streamed row was delivered. If rows tie on modification time and extract date, the latest delivery wins.
DELIVERED = "delivered_on"

# Excluded from change detection: these columns can differ without a real change, so they never create a version.
UNTRACKED_COLUMNS = (
    "days_open",
    "last_modified_by_id",
    "last_modified_date_dt",
    "last_modified_date_ts",
)


@dataclass(frozen=True)
class Form:
    """A field's source type, its target type and the parser that converts between them."""

    raw_type: str
    data_type: str
    read: Callable[[str], Column]

    @property
    def can_fail(self) -> bool:
        """Whether parsing can fail. Always false for plain strings."""
        return self.data_type != "string"


ID = Form("string", "string", F.col)
TEXT = Form("string", "string", values.clean_text)
FLAG = Form("boolean", "boolean", F.col)
FLAG_TEXT = Form("string", "boolean", values.parse_flag)
COUNT = Form("bigint", "double", values.finite_number)
NUMBER = Form("double", "double", values.finite_number)
MONEY = Form("double", values.MONEY_TYPE, values.parse_money)
DATE_TEXT = Form("string", "date", values.parse_date)
TIME_TEXT = Form("string", "timestamp_ntz", values.parse_time)
UTC_DATE = Form("bigint", "date", instants.epoch_ms_to_date)
UTC_TIME = Form("bigint", "timestamp_ntz", instants.from_epoch_ms)
LOCAL_DATE = Form("bigint", "date", instants.local_date)
LOCAL_TIME = Form("bigint", "timestamp_ntz", instants.local_time)

# Unmigrated history tables store dates, timestamps and booleans as strings, and money as floats.
_STORED_FORMATS = {
    fmt.data_type: fmt for fmt in (TEXT, FLAG_TEXT, NUMBER, MONEY, DATE_TEXT, TIME_TEXT)
}


@dataclass(frozen=True)
class Field:
    """A mapping from a CRM source field to a warehouse column.

    An unparseable value rejects the row if the field is ``strict``; otherwise the value becomes null.
    """

    source: str
    form: Form = TEXT
    to: str | None = None
    strict: bool = False

    @property
    def name(self) -> str:
        """The warehouse column name: ``to`` if set, otherwise the source name without its custom-field suffix."""
        return self.to or self.source.removesuffix("__c")


def split_local_time(source: str, prefix: str) -> tuple[Field, Field]:
    """Map an epoch-millisecond field to a local date (``<prefix>_dt``) and a local timestamp (``<prefix>_ts``)."""
    return Field(source, LOCAL_DATE, f"{prefix}_dt"), Field(
        source, LOCAL_TIME, f"{prefix}_ts"
    )


CREATED_FIELDS = split_local_time(CREATED, "created_date")
MODIFIED_FIELDS = split_local_time(MODIFIED, "last_modified_date")


@dataclass(frozen=True)
class Entity:
    """A CRM entity. The first field is its business key.

    A ``dated`` entity arrives in daily extracts that may contain several rows per key; other entities arrive
    with one row per key. If ``compared`` is false, change detection is skipped and every update creates a version.
    """

    name: str
    fields: tuple[Field, ...]
    dated: bool = True
    compared: bool = True

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def source_key(self) -> str:
        return self.fields[0].source

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def tracked(self) -> list[str]:
        """The columns whose changes create a new SCD2 version."""
        return [name for name in self.columns[1:] if name not in UNTRACKED_COLUMNS]

    @property
    def untracked(self) -> list[str]:
        return [name for name in self.columns if name in UNTRACKED_COLUMNS]

    @property
    def source_types(self) -> dict[str, str]:
        """The raw type of each CRM source field."""
        return {field.source: field.form.raw_type for field in self.fields}

    @property
    def stored_forms(self) -> dict[str, Form]:
        """The format of each column in an unmigrated history table, excluding the row number."""
        formats = {
            field.name: _STORED_FORMATS[field.form.data_type] for field in self.fields
        }
        return formats | {
            self.key: ID,
            "effective_date": DATE_TEXT,
            "end_date": DATE_TEXT,
        }

    def only(self, columns: Iterable[str]) -> "Entity":
        """Return a copy pruned to the key and ``columns``, so that no other columns are read or shuffled."""
        fields_by_name = {field.name: field for field in self.fields}
        return replace(
            self,
            fields=tuple(
                fields_by_name[name] for name in dict.fromkeys([self.key, *columns])
            ),
        )
