"""Device capability names, type casts and the generic fallback device."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, create_map, lit, when

from devicetrail.functions.text import digits_to_int, equals_ignoring_case, non_empty

# Capabilities present in nearly every detection result. A catalog may store others as strings.
TEXT_CAPABILITIES = (
    "device_id",
    "complete_device_name",
    "brand_name",
    "model_name",
    "form_factor",
    "device_os",
    "device_os_version",
)
FLAG_CAPABILITIES = ("is_smartphone", "is_mobile", "is_phone", "is_tablet", "is_robot")
RESOLUTION_CAPABILITIES = ("resolution_height", "resolution_width")
STANDARD_CAPABILITIES = TEXT_CAPABILITIES + FLAG_CAPABILITIES + RESOLUTION_CAPABILITIES

# Capabilities that the log jobs add to each record by default.
DEFAULT_CAPABILITIES = (
    "brand_name",
    "complete_device_name",
    "device_os",
    "device_os_version",
    "form_factor",
    "is_mobile",
    "is_tablet",
)

# Fallback capabilities for a missing or unknown user agent.
GENERIC_DEVICE = {
    **dict.fromkeys(TEXT_CAPABILITIES, ""),
    **dict.fromkeys(FLAG_CAPABILITIES, "false"),
    "device_id": "generic",
}


def normalize_capability_names(names: Iterable[str]) -> list[str]:
    """Deduplicate the names, with ``device_id`` first. Each must be a snake_case column name."""
    names = list(dict.fromkeys(["device_id", *names]))
    if invalid_names := [
        name for name in names if not re.fullmatch("[a-z][a-z0-9_]*", name)
    ]:
        raise ValueError(
            f"capability names must be in lower snake case: {invalid_names}"
        )
    return names


def generic_capabilities() -> Column:
    """Return the generic device's capabilities as a map column."""
    return create_map(*(lit(text) for pair in GENERIC_DEVICE.items() for text in pair))


def cast_capability(name: str, value: Column) -> Column:
    """Cast flags to booleans and resolutions to integers, null if invalid; others stay strings."""
    if name in FLAG_CAPABILITIES:
        is_true, is_false = (
            equals_ignoring_case(value, literal) for literal in ("true", "false")
        )
        return when(is_true, True).when(is_false, False)
    if name in RESOLUTION_CAPABILITIES:
        return digits_to_int(value)
    return value


def capability_columns(
    capabilities: Column, names: Iterable[str], typed: bool = False
) -> dict[str, Column]:
    """Extract ``device_id`` and the given entries of a capability map as columns keyed by name."""
    return {
        name: cast_capability(name, capabilities[name]) if typed else capabilities[name]
        for name in normalize_capability_names(names)
    }


def os_label() -> Column:
    """Concatenate ``device_os`` and ``device_os_version`` with a space; null if both are blank."""
    return non_empty(
        concat_ws(" ", non_empty("device_os"), non_empty("device_os_version"))
    )


def is_handset(exclude_tablets: bool = False) -> Column:
    """Return whether the boolean capability flags describe a handset; never null.

    Tablets flagged as mobile are included unless ``exclude_tablets`` is set.
    """
    is_mobile = col("is_smartphone") | col("is_mobile")
    is_not_tablet = ~col("is_tablet")
    if exclude_tablets:
        return ((is_mobile | col("is_phone")) & is_not_tablet).eqNullSafe(True)
    return (is_mobile | (col("is_phone") & is_not_tablet)).eqNullSafe(True)
