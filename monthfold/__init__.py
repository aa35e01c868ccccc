"""Month-end business jobs and change-driven table maintenance on Apache Spark."""

from monthfold.session import build_session
from monthfold.sources.extracts import Extracts
from monthfold.sources.order_book import OrderBook
from monthfold.sources.store import Store

__all__ = ["Extracts", "OrderBook", "Store", "build_session"]
