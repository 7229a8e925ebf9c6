"""Date expressions that are independent of the session's locale and time zone."""


def iso_weekday(date_expr: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({date_expr}) + 1)"


def is_weekend(date_expr: str) -> str:
    """Check whether the date is a Saturday or a Sunday."""
    return f"(weekday({date_expr}) >= 5)"


def day_key(entity_key: str, date_expr: str = "data") -> str:
    """Build the surrogate key `entity_key|yyyy-MM-dd`, or null if either part is null."""
    return f"concat({entity_key}, '|', string({date_expr}))"
