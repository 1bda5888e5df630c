"""Job that writes the four CSV reports on operating systems and screen sizes."""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from devicetrail.filesystem import Location
from devicetrail.plans.scratch import materialize
from devicetrail.reports import capabilities
from devicetrail.sinks.files import replace_csv_file
from devicetrail.sources.capability_csv import read_capability_csv

# Report file names and their CSV column headers.
REPORTS = {
    "os_counts": capabilities.os_counts,
    "os_version_counts": capabilities.os_version_counts,
    "smartphone_top_5_screensizes": capabilities.top_handset_resolutions,
    "tablet_top_5_screensizes": capabilities.top_tablet_resolutions,
}
GROUP_COLUMN_HEADERS = {
    "device_os": "OS",
    "device_os_version": "Version",
    "resolution_height": "Height",
    "resolution_width": "Width",
}
COUNT_COLUMN_HEADER = {"record_count": "Count"}


def write_csv_reports(
    spark: SparkSession, input_path: str, output_path: str, line_breaks: bool = True
) -> DataFrame:
    """Read capability CSV and write or overwrite each ``<report>.csv`` in ``output_path``.

    Returns the rows of all four reports with ``report`` and ``report_rank`` columns.
    ``line_breaks`` is passed to ``read_capability_csv``.
    """
    records = read_capability_csv(spark, input_path, line_breaks)
    counts = materialize(capabilities.count_capability_records(records))
    reports = {name: build_report(counts) for name, build_report in REPORTS.items()}
    combined = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True),
        (report.withColumn("report", lit(name)) for name, report in reports.items()),
    )
    rank_window = Window.partitionBy("report").orderBy(
        desc("record_count"), *GROUP_COLUMN_HEADERS
    )
    rank = row_number().over(rank_window).alias("report_rank")
    ranked = materialize(
        combined.select("report", rank, *GROUP_COLUMN_HEADERS, *COUNT_COLUMN_HEADER)
    )

    for name, report in reports.items():
        report_rows = ranked.filter(col("report") == name).select(
            "report_rank", *report.columns
        )
        replace_csv_file(
            report_rows.withColumnsRenamed(GROUP_COLUMN_HEADERS | COUNT_COLUMN_HEADER),
            "report_rank",
            Location(spark, output_path) / f"{name}.csv",
        )
    return ranked
