"""Order, delivery and demand analytics for online marketplaces, built on PySpark."""

from freightlens.session import build_session
from freightlens.sources.tables import Tables

__all__ = ["Tables", "build_session"]
