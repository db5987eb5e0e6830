"""Publish, evaluate and report a retail chain's monthly sales forecasts on Spark."""

from shelfcast.session import build_session
from shelfcast.sources.snapshot import Snapshot
from shelfcast.sources.store import Store

__all__ = ["Snapshot", "Store", "build_session"]
