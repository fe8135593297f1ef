"""Structured Streaming jobs: incremental loads and streaming classification."""

from lakehold.streaming.incremental import incremental_ingest
from lakehold.streaming.images import classify_and_route_stream

__all__ = ["incremental_ingest", "classify_and_route_stream"]
