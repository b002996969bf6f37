"""Spark analytics for phrase popularity in published books: frequency, ratings and forecasts."""

from phraseshelf.session import build_session
from phraseshelf.sinks.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
