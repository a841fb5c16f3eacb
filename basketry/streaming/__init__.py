"""Incremental ingestion of landing extracts with Structured Streaming."""

from basketry.streaming.order_ingest import ingest_orders, keyed_orders

__all__ = ["ingest_orders", "keyed_orders"]
