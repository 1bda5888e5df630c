"""Queries that train the models on the tables in a data directory and log their test metrics."""

from pyspark.sql import DataFrame, SparkSession

from devicetrail.catalog.agents import find_unknown_agents
from devicetrail.functions.events import typed_device_agent
from devicetrail.models.form_factors import predict_form_factors
from devicetrail.models.playback import score_failure_risk
from devicetrail.models.robots import score_visitors
from devicetrail.models.screens import cluster_screens
from devicetrail.sources.capability_csv import cast_capability_records
from devicetrail.sources.tables import read_table, read_tables


def form_factor_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the form factor of each catalog or unknown user agent from its text."""
    events, catalog = read_tables(spark, data_dir, "video_events", "agent_catalog")
    unknown_agents = find_unknown_agents(events, catalog, typed_device_agent())
    return predict_form_factors(catalog, unknown_agents).logged(
        "form factor classifier"
    )


def video_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each play."""
    tables = read_tables(spark, data_dir, "video_events", "agent_catalog")
    return score_failure_risk(*tables).logged("playback failure model")


def robot_behaviour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visitor in the access log for robot-like behaviour."""
    tables = read_tables(spark, data_dir, "access_log", "agent_catalog")
    return score_visitors(*tables).logged("robot behaviour model")


def screen_size_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the screen sizes seen in traffic into five clusters."""
    records = read_table(spark, data_dir, "capability_records")
    return cluster_screens(cast_capability_records(records))
