"""The warehouse: four partitioned Parquet tables under one folder, and the load operations that update them."""

from tillbook.warehouse.layout import Warehouse, WarehouseReader

__all__ = ["Warehouse", "WarehouseReader"]
