"""Synthetic CDC test data for a small accounting database."""

from datetime import datetime
from tests.support import position

DELETE, INSERT, UPDATE = 1, 2, 4

COSTS = "dbo.dbo_costs__changes"
PAY = "dbo.hr_pay__changes"

CHANGE_COLUMNS = """
    capture_instance string, start_lsn binary, end_lsn binary, seqval binary, operation int,
    update_mask binary, commit_time timestamp_ntz, RecordId long, AmountCents long, Memo string
"""

_INSTANCE_COLUMNS = """
    capture_instance string, source_schema string, source_table string, is_ms_shipped boolean,
    start_lsn binary, supports_net_changes boolean
"""


def make_change(
    instance: str, day: int, operation=INSERT, record_id=1, amount_cents=100, memo=None
) -> tuple:
    """Build a change row committed on the given day of January, using ``day`` as its LSN."""
    cdc_metadata = (
        position(day),
        None,
        position(1),
        operation,
        b"\x01",
        datetime(2025, 1, day),
    )
    return instance, *cdc_metadata, record_id, amount_cents, memo
