"""Warehouse models: typed staging tables, the supply metric, the star schema and its marts."""

from routebeat.models.warehouse import Warehouse

__all__ = ["Warehouse"]
