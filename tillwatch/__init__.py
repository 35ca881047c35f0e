"""Weekly monitoring of retail sales and catalogue links on Spark."""

from tillwatch.session import build_session
from tillwatch.settings import AlertRule, Settings, StoreThresholds
from tillwatch.sources.tables import Tables

__all__ = ["AlertRule", "Settings", "StoreThresholds", "Tables", "build_session"]
