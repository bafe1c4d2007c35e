"""Load raw device messages with inconsistently typed JSON fields into typed warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.operators.errors import Step, get_error_column, split_errors
from tableferry.operators.flatten import relationalize
from tableferry.operators.mapping import apply_mapping
from tableferry.operators.unbox import unbox_json
from tableferry.session import materialize, run_concurrently
from tableferry.sources.catalog import write_table
from tableferry.sources.stored_table import StoredTable

PARSE_STEP = Step("unbox", "parse payload")

# For each payload field, keep only the choice branch that matches the declared source type.
_SAMPLES_TYPE = "array<struct<ch: bigint, val: double>>"
MESSAGE_MAPPINGS = [
    ("message_id", "message_id"),
    ("device_id", "device_id"),
    ("received_at", "received_date", "date"),
    ("payload.kind", "string", "kind", "string"),
    ("payload.device.model", "string", "model", "string"),
    ("payload.level", "double", "level", "double"),
    ("payload.samples", _SAMPLES_TYPE, "samples", _SAMPLES_TYPE),
]
SAMPLE_MAPPINGS = [
    ("message_id", "message_id"),
    ("index", "sample_index"),
    ("val_ch", "channel"),
    ("val_val", "reading"),
]


def load_messages(
    raw_df: DataFrame, database: str, location: str, quarantine: StoredTable
) -> None:
    """Build and register the ``messages`` (partitioned by date) and ``samples`` tables.

    Redelivered messages are deduplicated. The quarantine table is overwritten with the messages
    that fail to parse, and a rerun overwrites both output tables. Payloads are parsed once, before
    the shuffle, so only the few typed fields are shuffled for deduplication.
    """
    typed_df = apply_mapping(
        unbox_json(raw_df, "payload", step=PARSE_STEP), MESSAGE_MAPPINGS
    )
    # Include parse status in the deduplication key so a malformed copy can't replace a valid one.
    deduped_df = typed_df.withColumn(
        "_ok", get_error_column(typed_df).isNull()
    ).dropDuplicates(["message_id", "_ok"])
    valid_df, errors_df = split_errors(materialize(deduped_df.drop("_ok"), "typed"))
    tables = relationalize(valid_df, "message_id", root="messages")
    samples_df = apply_mapping(tables["messages_samples"], SAMPLE_MAPPINGS)

    def publish_table(df: DataFrame, name: str, *partition_keys: str) -> None:
        write_table(
            df, database, name, f"{location}/{name}", partition_keys=partition_keys
        )

    run_concurrently(
        raw_df.sparkSession,
        lambda: publish_table(tables["messages"], "messages", "received_date"),
        lambda: publish_table(samples_df, "samples"),
        lambda: quarantine.replace(errors_df),
    )
