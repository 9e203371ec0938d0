"""Recipe-level flow analysis: cycles, handover probabilities and journey clusters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.measures import row_count
from roomtally.operators.graphs import describe_nodes
from roomtally.operators.kmodes import cluster_sets
from roomtally.operators.linear import NEGLIGIBLE_MAGNITUDE, solve
from roomtally.plans.flows.paths import count_transitions, count_paths
from roomtally.sources.scratch import materialize


def handover_probability(rooms: DataFrame) -> DataFrame:
    """Compute the agent handover probability and expected remaining steps from each step.

    Each recipe is modelled as a Markov chain with the observed transition frequencies. Both
    metrics are the mean, over a step's outgoing transitions, of the transition reward plus the
    next step's value. The linear system is solved rather than simulated, so long loops do not
    reduce accuracy.
    """
    transitions = materialize(
        count_transitions(rooms).filter(F.col("from_step").isNotNull())
    )
    count = F.col("moves").cast("double")
    has_next = F.col("to_step").isNotNull()
    handovers = F.when(has_next, 0.0).otherwise(F.col("agent_moves"))
    next_step_count = F.when(has_next, count).otherwise(0.0)
    keys = [F.col("recipeid").alias("system"), F.col("from_step").alias("unknown")]
    source_terms = transitions.select(
        *keys,
        F.col("from_step").alias("other"),
        count.alias("coefficient"),
        F.array(handovers, next_step_count).alias("constants"),
    )
    target_terms = transitions.filter(has_next).select(
        *keys, "to_step", -count, F.lit([0.0, 0.0])
    )

    probability, expected_steps = (
        F.when(F.col("solution")[i] < NEGLIGIBLE_MAGNITUDE, 0.0).otherwise(
            F.col("solution")[i]
        )
        for i in (0, 1)
    )
    return (
        transitions.groupBy(keys)
        .agg(F.sum("moves").alias("visits"))
        .join(solve(source_terms.union(target_terms)), ["system", "unknown"])
        .select(
            F.col("system").alias("recipeid"),
            F.col("unknown").alias("step"),
            "visits",
            F.least(probability, F.lit(1.0)).alias("handover_probability"),
            expected_steps.alias("expected_steps"),
        )
    )


def cycle_groups(rooms: DataFrame) -> DataFrame:
    """Return each step's distance from the start and its strongly connected component."""
    edges = (
        count_transitions(rooms)
        .filter(F.col("to_step").isNotNull())
        .withColumnsRenamed(
            {"recipeid": "graph", "from_step": "source", "to_step": "target"}
        )
    )
    return describe_nodes(edges).withColumnsRenamed(
        {
            "graph": "recipeid",
            "node": "step",
            "component": "group_id",
            "size": "group_size",
        }
    )


def cluster_journeys(rooms: DataFrame, count: int = 6) -> DataFrame:
    """Cluster each recipe's paths into at most ``count`` journeys by the steps they visit.

    ``typical_path`` is the observed path closest to the cluster mode, the set of steps that
    most of the cluster's chats visit. ``avg_steps_apart`` is the mean number of steps by which
    a chat differs from the mode. Journeys are numbered by descending chat count.
    """
    paths = count_paths(rooms).withColumn("steps", F.array_distinct("steps"))
    total_chats = F.sum("chats")
    closest = F.min(F.struct("distance", -F.col("chats"), "path"))
    summaries = (
        cluster_sets(paths, ["recipeid"], "steps", "chats", count)
        .groupBy("recipeid", "cluster")
        .agg(
            closest["path"].alias("typical_path"),
            row_count().alias("paths"),
            total_chats.alias("chats"),
            (F.sum("agent_chats") / total_chats).alias("agent_share"),
            (F.sum(F.col("distance") * F.col("chats")) / total_chats).alias(
                "avg_steps_apart"
            ),
        )
    )
    window = Window.partitionBy("recipeid")
    return summaries.select(
        "recipeid",
        F.row_number()
        .over(window.orderBy(F.desc("chats"), "typical_path"))
        .alias("journey"),
        "typical_path",
        "paths",
        "chats",
        (F.col("chats") / total_chats.over(window)).alias("share"),
        "agent_share",
        "avg_steps_apart",
    )
