"""Per-agent performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.measures import pooled_mean, row_count
from roomtally.operators.linear import solve
from roomtally.operators.ranking import top_n_per_group, with_count_rank
from roomtally.rooms import agent_chats, agent_rooms, rated_rooms
from roomtally.sources.scratch import materialize_lookup, materialize

_AGENT_MONTH_KEYS = ["clientid", "month", "agent"]


def leaderboard(rooms: DataFrame) -> DataFrame:
    """Rank agents by chat volume per client and month, including response times and ratings."""
    agent_metrics = (
        agent_chats(rooms)
        .groupBy(_AGENT_MONTH_KEYS)
        .agg(
            row_count().alias("chats"),
            F.avg("first_response_sec").alias("avg_first_response_sec"),
            F.count(labels.rating()).alias("ratings"),
            F.avg(labels.rating()).alias("avg_score"),
        )
    )
    return with_count_rank(
        materialize(agent_metrics), ["clientid", "month"], "chats", "volume_rank"
    )


def review_sample(rooms: DataFrame, sample_size: int = 5, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct rooms per agent and month.

    Rooms are deduplicated and ordered by a seeded hash, so the sample is deterministic for a
    given input and seed, and duplicate rows do not bias it.
    """
    candidates = agent_chats(rooms).select(*_AGENT_MONTH_KEYS, "roomcode").distinct()
    sample_hash = F.xxhash64(F.lit(seed), *candidates.columns)
    group_sizes = candidates.groupBy(_AGENT_MONTH_KEYS).agg(
        row_count().alias("group_rooms")
    )
    sample = top_n_per_group(
        candidates, _AGENT_MONTH_KEYS, [sample_hash, "roomcode"], sample_size
    )
    return sample.drop("position").join(group_sizes, _AGENT_MONTH_KEYS)


def adjusted_scores(rooms: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute each agent's mean rating, both raw and adjusted for topic difficulty.

    Fits a ridge regression per client: rating = client mean + agent effect + menu entry effect.
    The L2 ``penalty`` shrinks effects with few ratings towards 0. The fit needs only the count
    and sum of ratings per agent and menu entry.

    Each agent effect has a closed form given the entry effects. Substituting it leaves one
    normal equation per menu entry, so the solution is exact for any number of agents.
    """
    agent_keys = ["clientid", "agent"]
    rating_count = F.col("ratings")
    # Give null menu entries a non-null key that does not collide with the empty string's key.
    entry_key = F.concat_ws(":", F.lit("menu"), "main_menu").alias("entry")
    rating_stats = materialize(
        rated_rooms(agent_rooms(rooms))
        .filter(labels.is_valid_score(F.col("csat_score")))
        .groupBy("clientid", F.col("closedby").alias("agent"), entry_key)
        .agg(row_count().alias("ratings"), F.sum("csat_score").alias("points"))
    )
    mean_score = pooled_mean("points", "ratings")
    client_means = materialize_lookup(
        rating_stats.groupBy("clientid").agg(mean_score.alias("client_mean"))
    )
    residual_sum = F.col("points") - rating_count * F.col("client_mean")
    rating_stats = rating_stats.join(client_means, "clientid").withColumn(
        "surplus", residual_sum
    )

    entry_effects = solve(_build_normal_equations(rating_stats, penalty))
    entry_effects = materialize_lookup(
        entry_effects.toDF("clientid", "entry", "effect")
    )
    agent_effect = F.sum(F.col("surplus") - rating_count * F.col("effect")[0]) / (
        F.sum(rating_count) + penalty
    )
    return (
        rating_stats.join(entry_effects, ["clientid", "entry"])
        .groupBy(agent_keys)
        .agg(
            F.sum(rating_count).alias("ratings"),
            mean_score.alias("avg_score"),
            (F.max("client_mean") + agent_effect).alias("adjusted_score"),
        )
    )


def _build_normal_equations(rating_stats: DataFrame, penalty: float) -> DataFrame:
    """Build the normal equations with the agent effects eliminated.

    Each agent contributes a coefficient for every pair of menu entries they have ratings for.
    """
    agent_stats = rating_stats.groupBy("clientid", "agent").agg(
        F.collect_list(F.struct("entry", "ratings", "surplus")).alias("cells"),
        (F.sum("ratings") + penalty).alias("inertia"),
        F.sum("surplus").alias("surplus"),
    )
    entry_pairs = agent_stats.withColumn("one", F.explode("cells")).withColumn(
        "two", F.explode("cells")
    )
    weight = F.col("one.ratings") / F.col("inertia")
    is_diagonal = F.col("one.entry") == F.col("two.entry")
    coefficient = F.when(is_diagonal, F.col("one.ratings")).otherwise(
        0
    ) - weight * F.col("two.ratings")
    constant = F.when(
        is_diagonal, F.col("one.surplus") - weight * F.col("surplus")
    ).otherwise(0.0)
    aliases = {"clientid": "system", "one.entry": "unknown", "two.entry": "other"}
    return entry_pairs.groupBy(
        *(F.col(column).alias(name) for column, name in aliases.items())
    ).agg(
        (F.sum(coefficient) + penalty * F.max(is_diagonal.cast("int"))).alias(
            "coefficient"
        ),
        F.array(F.sum(constant)).alias("constants"),
    )
