"""E-commerce data warehouse and marketing analytics built on PySpark."""

from tillwise.session import build_session
from tillwise.shop import Shop, Warehouse, open_shop

__all__ = ["Shop", "Warehouse", "build_session", "open_shop"]
