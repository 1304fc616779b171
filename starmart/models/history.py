"""Order history derived from change data capture (CDC) records."""

from pyspark.sql import DataFrame

from starmart.operators import require_keys, with_previous
from starmart.scratch import pin
from starmart.sources.schemas import CHANGE_ORDER_DESC, CHANGE_ORDER_ASC


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order status interval, from ``valid_from``.

    Versions that do not change the status, such as duplicate deliveries, do not open an interval.
    ``valid_to`` is the start of the next interval, or null for the current one.
    """
    versions = require_keys(updates, "order_number").select(
        "order_number", "status", *CHANGE_ORDER_ASC
    )
    is_change = "previous IS NULL OR previous.status IS DISTINCT FROM status"
    changes = with_previous(
        versions, "status", CHANGE_ORDER_ASC, "order_number", where=is_change
    )
    changes = pin(changes.drop("previous"), "spell-starts")
    intervals = with_previous(
        changes, "captured_at", CHANGE_ORDER_DESC, "order_number", name="next"
    )
    return intervals.selectExpr(
        "order_number",
        "status",
        "captured_at AS valid_from",
        "next.captured_at AS valid_to",
    )
