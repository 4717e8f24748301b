"""Parse and validate ERP sync payloads: JSON arrays of records, each holding one account and one user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, as_column
from orderloom.functions.text import label, match_key
from orderloom.operators.conform import Field
from orderloom.operators.frames import with_columns_evaluated_once
from orderloom.runtime import checkpoint_df, repartition_if_small
from orderloom.sources.json_records import (
    BAD_JSON,
    BAD_NUMBER,
    explode_records,
    parse_records,
)
from orderloom.sources.store import TableStore, Version

# Record schema: column name, type and width, plus the ERP source field name where it differs.
RECORD_FIELDS = (
    Field("card_code", width=60, source="cardcode"),
    Field("card_name", width=255, source="cardname"),
    Field("name", width=255),
    Field("username", width=120),
    Field("password", width=255),
    Field("email"),
    Field("alias", width=255),
    Field("address", width=255),
    Field("zip_code", width=15, source="zipcode"),
    Field("city", width=255),
    Field("country", width=255),
    Field("company_id", "bigint", source="companyId"),
    Field("price_list", "int", source="priceList"),
    Field("seller_id", "bigint", source="sellerId"),
    Field("warehouse_code", width=50, source="warehouseCode"),
)

REPEATED_ACCOUNT = "repeated_account"
REPEATED_USER = "repeated_user"
REJECTION_MESSAGES = {
    BAD_JSON: "its body is not a JSON object or an array of objects",
    BAD_NUMBER: "an integer field holds something other than a 32-bit whole number",
    REPEATED_ACCOUNT: "two of its records have the same cardcode and companyId",
    REPEATED_USER: "two of its records have the same username",
}

RECORDS = "payload_records"
QUARANTINE = "payload_quarantine"
SEQUENCE_COLUMN = "turn"


def account_key(
    company_id: ColumnOrName = "company_id", card_code: ColumnOrName = "card_code"
) -> Column:
    """Return an account's composite natural key as a single value, or null if either part is null."""
    return F.concat(
        as_column(company_id).cast("string"), F.lit(":"), match_key(card_code)
    )


def user_key(username: ColumnOrName = "username") -> Column:
    """Return a user's natural key, which is not scoped to a company."""
    return match_key(username)


def with_record_keys(records: DataFrame) -> DataFrame:
    """Add the normalized join keys ``account_key``, ``user_key``, ``card_key`` and ``warehouse_key``.

    Null keys never match, so a null account or user key is replaced by a unique fallback whose uppercase prefix
    prevents collisions with real keys. ``turn``, the order in which records apply, defaults to ``payload_id``.
    """
    fallback_key = label("RECORD ", F.col("payload_id"), "/", F.col("record_no"))
    return records.withColumns(
        {
            "account_key": F.coalesce(account_key(), fallback_key),
            "user_key": F.coalesce(user_key(), fallback_key),
            "card_key": match_key("card_code"),
            "warehouse_key": match_key("warehouse_code"),
            SEQUENCE_COLUMN: payload_sequence(records),
        }
    )


def payload_sequence(payloads: DataFrame) -> Column:
    return F.col(
        SEQUENCE_COLUMN if SEQUENCE_COLUMN in payloads.columns else "payload_id"
    )


def has_complete_account_key() -> Column:
    """Return whether both parts of a keyed record's account key are non-null."""
    return F.isnotnull("company_id") & F.isnotnull("card_key")


def with_key_lists(parsed: DataFrame) -> DataFrame:
    """Add ``account_keys`` and ``user_keys`` arrays to parsed payloads, with one nullable key per record."""
    return with_columns_evaluated_once(
        parsed,
        account_keys=F.transform(
            "records",
            lambda record: account_key(record["company_id"], record["card_code"]),
        ),
        user_keys=F.transform("records", lambda record: user_key(record["username"])),
    )


def has_duplicates(keys: str) -> Column:
    """Return whether an array column contains duplicate keys, ignoring nulls."""
    return F.size(F.array_distinct(F.array_compact(keys))) < F.size(
        F.array_compact(keys)
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload body into ``records``, setting ``fault`` if it is malformed."""
    return parse_records(
        repartition_if_small(payloads, "payload_id"), "body", RECORD_FIELDS
    )


def extract_well_formed_records(payloads: DataFrame) -> DataFrame:
    """Return the keyed records of all well-formed payloads."""
    return with_record_keys(explode_records(parse_payloads(payloads), "payload_id"))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Parse the payloads and add a rejection ``reason``, which is null for valid payloads.

    Payloads with duplicate keys are also rejected, because it is ambiguous which record takes precedence.
    """
    duplicate_reason = F.when(has_duplicates("account_keys"), REPEATED_ACCOUNT).when(
        has_duplicates("user_keys"), REPEATED_USER
    )
    return with_columns_evaluated_once(
        with_key_lists(parse_payloads(payloads)),
        reason=F.coalesce("fault", duplicate_reason),
    )


def extract_accepted_records(payloads: DataFrame) -> DataFrame:
    """Return the keyed records of the payloads that pass validation."""
    return with_record_keys(
        explode_records(
            validate_payloads(payloads).filter(F.isnull("reason")), "payload_id"
        )
    )


def rejection_message() -> Column:
    """Build an error log message from ``payload_id`` and ``reason``. It never includes the payload body."""
    messages = F.create_map(
        *(F.lit(text) for pair in REJECTION_MESSAGES.items() for text in pair)
    )
    return F.format_string(
        "Payload %d was rejected: %s.", "payload_id", messages[F.col("reason")]
    )


def build_intake_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """Split parsed payloads into typed records and a quarantine table of malformed payloads with their bodies."""
    return {
        RECORDS: explode_records(parsed, "payload_id"),
        QUARANTINE: parsed.filter(F.col("fault").isNotNull()).select(
            "payload_id", "sent_at", "fault", "body"
        ),
    }


def parse_and_checkpoint(payloads: DataFrame) -> DataFrame:
    """Parse and checkpoint the payloads, retaining the raw body only for malformed ones."""
    body = F.when(F.col("fault").isNotNull(), F.col("body"))
    return checkpoint_df(parse_payloads(payloads).withColumn("body", body))


def stage_payloads(payloads: DataFrame, store: TableStore) -> Version:
    """Publish the records staging table together with the quarantine table."""
    return store.publish(build_intake_tables(parse_and_checkpoint(payloads)))
