"""Streaming jobs that ingest, upsert and enrich rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spoolhouse.operators.dedupe import get_null_key_rows, filter_new_keys
from spoolhouse.operators.enrich import FactorLookups
from spoolhouse.operators.merge import MergeRule, merge_into
from spoolhouse.operators.normalize import normalize, snake_case_columns
from spoolhouse.operators.versions import INGESTED_AT, VERSION_ORDER, with_load_time
from spoolhouse.sources.lake import LakeTable
from spoolhouse.streaming.batches import MicroBatch, start
from spoolhouse.streaming.days import Days


def land_arrivals(
    stream: DataFrame, landing: LakeTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append raw rows to the landing table with a load timestamp.

    Progress is tracked per file rather than by watermark, so late commits are also ingested.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.append_once(landing, with_load_time(batch.rows))

    return start(stream, checkpoint, process_batch, interval)


def merge_arrivals(
    stream: DataFrame,
    curated: LakeTable,
    quarantine: LakeTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Normalize rows and upsert the latest version per ID. Rows with a null ID are quarantined."""
    rule = MergeRule(["id"], VERSION_ORDER, only_newer=True, skip_keyless=True)

    def process_batch(batch: MicroBatch) -> None:
        batch.append_once(
            quarantine, get_null_key_rows(snake_case_columns(batch.rows), rule.keys)
        )
        merge_into(curated, normalize(batch.rows), rule)

    return start(stream, checkpoint, process_batch, interval)


def enrich_arrivals(
    stream: DataFrame,
    enriched: LakeTable,
    lookups: FactorLookups,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate landed parts, enrich them with factored diameter inches and append them."""

    def process_batch(batch: MicroBatch) -> None:
        parts = snake_case_columns(batch.rows).dropDuplicates(list(VERSION_ORDER))
        days = Days.of(snake_case_columns(batch.rows), INGESTED_AT, "row_version")
        if enriched.exists():
            existing_parts = enriched.read_labelled(days.may_be_in).where(
                days.condition()
            )
            parts = filter_new_keys(parts, existing_parts.select(*VERSION_ORDER))
        enriched.append(
            lookups.enrich(parts).sortWithinPartitions(days.counter), label=days.label
        )

    return start(stream, checkpoint, process_batch, interval)
