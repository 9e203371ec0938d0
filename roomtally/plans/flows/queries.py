"""Entry points that run the flow analyses on the rooms table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.plans.flows import outcomes, paths, structure
from roomtally.sources.tables import load_rooms


def bot_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's containment rate (chats closed without a human) and mean ratings."""
    return outcomes.containment(load_rooms(spark, data_dir))


def recipe_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's name history, for tracking renamed recipes across reports."""
    return outcomes.name_history(load_rooms(spark, data_dir))


def flow_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rooms that reach each recipe step, repeat it, or are closed there by the bot."""
    return paths.step_funnel(load_rooms(spark, data_dir))


def flow_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's observed transition graph, with counts and transition probabilities."""
    return paths.transitions(load_rooms(spark, data_dir))


def top_flow_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common paths per recipe and how often they end with an agent."""
    return paths.top_paths(load_rooms(spark, data_dir))


def frequent_drop_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent step sequences in each client's bot-closed rooms."""
    return paths.drop_off_sequences(load_rooms(spark, data_dir))


def flow_handover_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent handover probability and expected number of remaining steps per step."""
    return structure.handover_probability(load_rooms(spark, data_dir))


def flow_cycle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of steps that form cycles, and the depth of each step."""
    return structure.cycle_groups(load_rooms(spark, data_dir))


def flow_journey_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each recipe's paths into a few representative journeys for designers to review."""
    return structure.cluster_journeys(load_rooms(spark, data_dir))
