"""A warehouse of planned public-transport supply, built and queried with PySpark."""

from routebeat.period import DEFAULT_WINDOW, Period

__all__ = ["DEFAULT_WINDOW", "Period"]
__version__ = "0.1.0"
