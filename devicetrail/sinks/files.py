"""Writers for JSON Lines, text reports and CSV."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnotnull, lit, struct, to_json

from devicetrail.filesystem import Location, drafting, publishing
from devicetrail.sources.capability_csv import CSV_OPTIONS

JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def json_object(*columns: Column | str, ascii_only: bool = False) -> Column:
    """Serialize the columns to a JSON object, omitting null fields."""
    options = {
        "ignoreNullFields": "true",
        "writeNonAsciiCharacterAsCodePoint": str(ascii_only),
    }
    return to_json(struct(*columns), JSON_OPTIONS | options)


def write_routes(
    df: DataFrame,
    output_dir: Location,
    routes: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Partition rows by ``route`` and write one subdirectory per route in a single pass."""
    df.write.partitionBy("route").format(file_format).save(output_dir.path)
    for route in routes:
        if (partition_dir := output_dir / f"route={route}").exists():
            partition_dir.move_to(output_dir / route)
        else:
            df.drop("route").limit(0).write.format(file_format).save(
                (output_dir / route).path
            )


def write_lines(
    df: DataFrame, output_dir: Location, lines_by_route: Mapping[str, Column]
) -> None:
    """Create ``output_dir`` with one subdirectory of text files per route, in a single pass.

    Each row emits one line for every route whose expression is not null.
    """
    candidate_lines = array(
        *(
            struct(lit(route).alias("route"), line.alias("value"))
            for route, line in lines_by_route.items()
        )
    )
    routed = df.select(inline(candidate_lines)).filter(isnotnull("value"))
    with publishing(output_dir) as staging_dir:
        write_routes(routed, staging_dir, list(lines_by_route), "text")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with header rows to a new directory."""
    df.write.options(**CSV_OPTIONS).csv(path)


def replace_csv_file(report: DataFrame, sort_col: str, target: Location) -> None:
    """Write an aggregated report to a single CSV file, sorting by ``sort_col`` and dropping it.

    An existing file at ``target`` stays readable until it is replaced.
    """
    with drafting(target.parent) as staging_dir:
        write_csv(
            report.coalesce(1).sortWithinPartitions(sort_col).drop(sort_col),
            staging_dir.path,
        )
        (part_file,) = (name for name in staging_dir.names() if name.endswith(".csv"))
        (staging_dir / part_file).replace_file(target)
