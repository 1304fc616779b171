"""Structured Streaming jobs that keep tables up to date between the daily builds."""

from starmart.streaming.orders import track_order_state
from starmart.streaming.payments import total_daily_payments
from starmart.streaming.sales import append_sales

__all__ = ["append_sales", "total_daily_payments", "track_order_state"]
