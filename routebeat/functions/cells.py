"""Parse raw string columns from source data into typed values. Malformed values become null and never raise."""

NUMBER_PATTERN = r" *+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *+"


def matches(column: str, pattern: str) -> str:
    """Check whether the entire value matches a regular expression."""
    return rf"{column} RLIKE r'\A{pattern}\z'"


def finite(value: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def number(column: str) -> str:
    """Parse a double from ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return f"CASE WHEN {matches(column, NUMBER_PATTERN)} THEN {finite(f'try_cast({column} AS double)')} END"


def integer(column: str) -> str:
    """Parse a number such as `3.0` as an int, rounding half away from zero. Return null on 32-bit overflow."""
    return f"""CASE
        WHEN {matches(column, "[0-9]{1,9}")} THEN try_cast({column} AS int)
        WHEN {matches(column, NUMBER_PATTERN)} THEN try_cast(round(try_cast({column} AS double)) AS int)
    END"""


def clock_seconds(column: str) -> str:
    """Parse `H:M:S` as seconds into the service day, which can exceed 24 hours for trips after midnight."""

    def to_seconds(parts: list[str]) -> str:
        return "3600L * {} + 60L * {} + {}".format(*parts)

    time_parts = (
        f"substring_index({column}, ':', 1)",
        f"substr({column}, -5, 2)",
        f"substr({column}, -2)",
    )
    fast_path = to_seconds([f"try_cast({part} AS int)" for part in time_parts])
    fallback = to_seconds(
        [integer(f"split_part({column}, ':', {position})") for position in (1, 2, 3)]
    )
    return f"CASE WHEN {matches(column, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')} THEN {fast_path} ELSE {fallback} END"


def compact_date(column: str) -> str:
    """Parse a date in strict eight-digit `yyyyMMdd` format, returning null if it is invalid."""
    iso_string = f"concat_ws('-', substr({column}, 1, 4), substr({column}, 5, 2), substr({column}, 7, 2))"
    return f"CASE WHEN {matches(column, '(?!0000)[0-9]{8}')} THEN try_cast({iso_string} AS date) END"


def iso_date(column: str) -> str:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if it is invalid."""
    return f"CASE WHEN {matches(column, '[0-9]{4}-[0-9]{2}-[0-9]{2}')} THEN try_cast({column} AS date) END"
