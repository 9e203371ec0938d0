"""Path, step and transition counts.

There are far fewer distinct flows than rooms, so rooms are pre-aggregated by flow and each flow
is parsed into steps only once. Rooms of any status are included if they have a room code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.evaluation import evaluate_once
from roomtally.functions.flows import format_flow_path, flow_steps
from roomtally.functions.measures import count_where, row_count, sum_where, sum_columns
from roomtally.operators.patterns import mine_frequent_subsequences
from roomtally.operators.ranking import top_n_per_group
from roomtally.sources.scratch import materialize


def count_flows(rooms: DataFrame, by: str = "recipeid") -> DataFrame:
    """Count total, bot and agent chats per non-empty flow, and parse each flow into ``steps``.

    Flows that differ only in whitespace or extra arrow separators remain separate rows with
    identical ``steps``.
    """
    return (
        rooms.filter(
            labels.has_roomcode()
            & F.col(by).isNotNull()
            & F.col("recipeflow").isNotNull()
        )
        .groupBy(by, "recipeflow")
        .agg(
            row_count().alias("chats"),
            count_where(labels.closed_by_bot()).alias("bot_chats"),
            count_where(labels.closed_by_human()).alias("agent_chats"),
        )
        .withColumn("steps", evaluate_once(flow_steps(F.col("recipeflow"))))
        .filter(F.size("steps") > 0)
        .drop("recipeflow")
    )


def count_paths(rooms: DataFrame) -> DataFrame:
    """Count ``chats`` and ``agent_chats`` per recipe and ``steps``, adding a formatted ``path``."""
    return (
        count_flows(rooms)
        .groupBy("recipeid", "steps")
        .agg(*sum_columns("chats", "agent_chats"))
        .withColumn("path", format_flow_path(F.col("steps")))
    )


def count_transitions(rooms: DataFrame) -> DataFrame:
    """Count step transitions per recipe as ``moves``; a null step marks a flow's start or end.

    ``agent_moves`` counts the transitions in rooms closed by a human.
    """
    step_pairs = F.arrays_zip(
        F.array_prepend("steps", F.lit(None)).alias("from_step"),
        F.col("steps").alias("to_step"),
    )
    return (
        count_flows(rooms)
        .select("recipeid", "chats", "agent_chats", F.inline(step_pairs))
        .groupBy("recipeid", "from_step", "to_step")
        .agg(F.sum("chats").alias("moves"), F.sum("agent_chats").alias("agent_moves"))
    )


def transitions(rooms: DataFrame) -> DataFrame:
    """Return transition counts per recipe and their share of the source step's outgoing total."""
    outgoing_total = F.sum("moves").over(Window.partitionBy("recipeid", "from_step"))
    return (
        count_transitions(rooms)
        .drop("agent_moves")
        .withColumn("share", F.col("moves") / outgoing_total)
    )


def step_funnel(rooms: DataFrame) -> DataFrame:
    """Count the rooms that reach, repeat and drop off at each step of a recipe."""

    # Sorting the steps makes repeat visits adjacent, so they can be detected in a single pass.
    def has_prior_visits(min_visits: int) -> Column:
        return F.get("sorted", F.col("position") - min_visits).eqNullSafe(F.col("step"))

    is_last_step = ~has_prior_visits(1) & (F.col("step") == F.col("last"))
    step_counts = (
        count_flows(rooms)
        .withColumns(
            {"sorted": F.sort_array("steps"), "last": F.element_at("steps", -1)}
        )
        .select("*", F.posexplode("sorted").alias("position", "step"))
        .groupBy("recipeid", "step")
        .agg(
            sum_where(~has_prior_visits(1), "chats").alias("reached"),
            F.sum("chats").alias("visits"),
            sum_where(has_prior_visits(1) & ~has_prior_visits(2), "chats").alias(
                "looped"
            ),
            sum_where(is_last_step, "bot_chats").alias("dropped"),
            sum_where(is_last_step, "chats").alias("ended"),
        )
    )
    recipe_total = F.sum("ended").over(Window.partitionBy("recipeid"))
    return step_counts.withColumns(
        {
            "reach_share": F.col("reached") / recipe_total,
            "drop_rate": F.col("dropped") / F.col("reached"),
        }
    ).drop("ended")


def top_paths(rooms: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each recipe's most common complete paths, with total and agent-closed chat counts."""
    path_counts = materialize(count_paths(rooms).drop("steps"))
    recipe_totals = path_counts.groupBy("recipeid").agg(F.sum("chats").alias("total"))
    share = F.col("chats") / F.col("total")
    return (
        top_n_per_group(path_counts, ["recipeid"], [F.desc("chats"), "path"], top_n)
        .join(recipe_totals, "recipeid")
        .select(
            "recipeid", "position", "path", "chats", "agent_chats", share.alias("share")
        )
    )


def drop_off_sequences(
    rooms: DataFrame, min_chats: int = 5, min_percent: int = 5, max_steps: int = 4
) -> DataFrame:
    """Mine frequent subsequences of two or more steps from each client's bot-closed rooms.

    A flow matches a subsequence if it contains those steps in order, not necessarily
    consecutively.
    """
    patterns = mine_frequent_subsequences(
        count_flows(rooms.filter(labels.closed_by_bot()), by="clientid"),
        ["clientid"],
        "steps",
        "chats",
        min_count=min_chats,
        min_percent=min_percent,
        max_length=max_steps,
    )
    return patterns.filter(F.size("pattern") > 1).select(
        "clientid",
        format_flow_path(F.col("pattern")).alias("step_sequence"),
        F.size("pattern").alias("step_count"),
        F.col("count").alias("chats"),
        (F.col("count") / F.col("total")).alias("support"),
    )
