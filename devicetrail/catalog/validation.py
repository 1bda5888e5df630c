"""Data quality checks for catalog entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, size, when

from devicetrail.functions.capabilities import (
    DEFAULT_CAPABILITIES,
    FLAG_CAPABILITIES,
    RESOLUTION_CAPABILITIES,
    STANDARD_CAPABILITIES,
    normalize_capability_names,
)
from devicetrail.functions.text import digits_to_int, equals_ignoring_case
from devicetrail.operators.lookup import has_lookup_error


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Validate the entries that have no lookup error, returning one row per problem.

    The problems are ``no_answer`` for a row without capabilities, ``missing`` for an absent
    default capability, ``empty_id``, and ``bad_flag`` or ``bad_resolution`` for unparseable values.
    """
    has_capabilities = size("capabilities") > 0
    names_to_check = when(has_capabilities, lit(list(STANDARD_CAPABILITIES))).otherwise(
        lit([""])
    )
    name = col("capability_name")
    value = col("bad_value")
    is_boolean = equals_ignoring_case(value, "true", "false")
    problem = (
        when(name == "", "no_answer")
        .when(
            value.isNull(),
            when(
                name.isin(normalize_capability_names(DEFAULT_CAPABILITIES)), "missing"
            ),
        )
        .when((name == "device_id") & (value == ""), "empty_id")
        .when(name.isin(*FLAG_CAPABILITIES) & ~is_boolean, "bad_flag")
        .when(
            name.isin(*RESOLUTION_CAPABILITIES) & digits_to_int(value).isNull(),
            "bad_resolution",
        )
    )
    return (
        catalog.filter(~has_lookup_error())
        .withColumn("capability_name", explode(names_to_check))
        .withColumn("bad_value", col("capabilities")[name])
        .select("user_agent", problem.alias("problem"), name, value)
        .filter(isnotnull("problem"))
    )
