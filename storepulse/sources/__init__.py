"""Sources and sinks: shop tables, captured requests and published results."""

from storepulse.sources.requests import read_requests
from storepulse.sources.tables import ShopTables, load_table, read_table

__all__ = ["ShopTables", "load_table", "read_requests", "read_table"]
