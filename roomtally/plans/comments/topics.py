"""Topic extraction from agents' closing comments.

Comments are short and mostly boilerplate, which would dominate a standard topic model. Instead:

1. Drop boilerplate terms, which agents use at a similar rate under every menu entry.
2. Cluster the remaining subject terms by co-occurrence with neighbouring subject terms.
3. Assign each comment the most common topic among its subject terms. If its non-boilerplate terms
   are all too rare to classify, fall back to the main topic of its client's menu entry.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions import text
from roomtally.functions.measures import most_frequent, sum_where
from roomtally.operators.groups import join_totals
from roomtally.operators.kmeans import with_clusters
from roomtally.operators.ranking import top_n_per_group
from roomtally.plans.comments.wording import count_comments
from roomtally.rooms import agent_chats
from roomtally.sources.scratch import materialize_lookup, materialize

# Classify a term only if it appears in this many chats, or this share of any one client's chats.
MIN_TERM_CHATS = 10
MIN_CLIENT_SHARE = 0.1

# Minimum information gain about the menu entry for a subject term, in nats.
MIN_INFORMATION = 0.5

CONTEXT_HASH_BUCKETS = 1024
LABEL_TERMS = 5

_ENTRY_KEYS = ["clientid", "entry"]


def monthly_topics(rooms: DataFrame, count: int = 10) -> DataFrame:
    """Count commented agent chats per client, month and topic, with each topic's top terms.

    Topics are shared across clients and numbered by descending size. Boilerplate-only comments
    are counted under a null topic, so shares sum to 1 for each client and month.
    """
    commented_chats = agent_chats(rooms.filter(F.col("closingcomment").isNotNull()))
    menu_entry = F.coalesce("main_menu", F.lit(""))
    terms = text.terms(F.col("folded"))
    comments = materialize(
        count_comments(commented_chats, ["clientid", "month", "main_menu"]).select(
            "clientid",
            "month",
            menu_entry.alias("entry"),
            terms.alias("terms"),
            "chats",
        )
    )
    term_list_counts = comments.groupBy("terms").agg(F.sum("chats").alias("chats"))
    occurrences = materialize(
        term_list_counts.select(
            _term_list_key(), "chats", F.posexplode("terms").alias("position", "term")
        ).join(_filter_boilerplate_terms(comments), "term")
    )
    term_topics = materialize_lookup(
        _cluster_terms(occurrences.filter(~F.col("rare")), count)
    )
    comment_topics = (
        occurrences.join(term_topics, "term", "left")
        .groupBy("wording")
        .agg(
            F.mode("topic", deterministic=True).alias("topic"),
            F.bool_or("rare").alias("rare"),
        )
    )
    topic_counts = materialize(
        join_totals(
            comments.withColumn("wording", _term_list_key()),
            comment_topics,
            ["wording"],
            "left",
        )
        .groupBy(*_ENTRY_KEYS, "month", "topic", "rare")
        .agg(F.sum("chats").alias("chats"))
    )
    main_topics = (
        topic_counts.groupBy(*_ENTRY_KEYS, "topic")
        .agg(F.sum("chats").alias("chats"))
        .groupBy(_ENTRY_KEYS)
        .agg(most_frequent("topic", "chats").alias("main_topic"))
    )
    month_total = F.sum("chats").over(Window.partitionBy("clientid", "month"))
    return (
        topic_counts.join(main_topics, _ENTRY_KEYS)
        .withColumn(
            "topic", F.coalesce("topic", F.when(F.col("rare"), F.col("main_topic")))
        )
        .groupBy("clientid", "month", "topic")
        .agg(F.sum("chats").alias("chats"))
        .join(term_topics.select("topic", "top_terms").distinct(), "topic", "left")
        .select("clientid", "month", "topic", "top_terms", "chats")
        .withColumn("share", F.col("chats") / month_total)
    )


def _term_list_key() -> Column:
    """Hash the term list into a compact key to avoid repeating the list on every exploded row."""
    return F.md5(F.array_join("terms", " ")).alias("wording")


def _filter_boilerplate_terms(comments: DataFrame) -> DataFrame:
    """Drop boilerplate terms, returning subject terms and those too ``rare`` to classify.

    A subject term's distribution over the clients' menu entries diverges from the overall chat
    distribution. Clients with a single entry provide no such signal, so terms used mostly by
    those clients are also treated as subject terms.
    """
    total_chats = comments.agg(F.sum("chats")).first()[0] or 0
    client_window = Window.partitionBy("clientid")
    uses = F.col("uses")
    total_uses = F.sum("uses")
    entry_counts = (
        comments.groupBy(_ENTRY_KEYS)
        .agg(F.sum("chats").alias("entry_chats"))
        .withColumns(
            {
                "client_chats": F.sum("entry_chats").over(client_window),
                "sole": F.count("*").over(client_window) == 1,
            }
        )
    )
    client_term_stats = (
        comments.select(*_ENTRY_KEYS, "chats", F.explode("terms").alias("term"))
        .groupBy("term", *_ENTRY_KEYS)
        .agg(F.sum("chats").alias("uses"))
        .join(materialize_lookup(entry_counts), _ENTRY_KEYS)
        .groupBy("term", "clientid", "client_chats", "sole")
        .agg(
            total_uses.alias("uses"),
            # Correct for small-sample bias, which adds about one nat per entry the term appears in.
            F.sum(uses * F.ln(uses / F.col("entry_chats") * total_chats) - 1).alias(
                "surprise"
            ),
        )
    )
    is_informative = (
        F.sum("surprise") / total_uses - F.ln(total_uses) >= MIN_INFORMATION
    )
    is_mostly_single_entry = 2 * sum_where(F.col("sole"), uses) > total_uses
    is_rare = (total_uses < MIN_TERM_CHATS) & (
        F.max(uses / F.col("client_chats")) < MIN_CLIENT_SHARE
    )
    terms = client_term_stats.groupBy("term").agg(
        (is_informative | is_mostly_single_entry).alias("subject"),
        is_rare.alias("rare"),
    )
    return materialize_lookup(terms.filter("subject OR rare").drop("subject"))


def _cluster_terms(occurrences: DataFrame, count: int) -> DataFrame:
    """Cluster subject terms, returning each ``term`` with its ``topic`` and ``top_terms`` label."""
    clustered_terms = materialize(
        with_clusters(_build_context_vectors(occurrences), count).drop("features")
    )
    top_terms = top_n_per_group(
        clustered_terms, ["cluster"], [F.desc("weight"), "term"], LABEL_TERMS
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "term")))["term"], ", "
    )
    clusters_by_size = F.sort_array(
        F.collect_list(F.struct("size", "top_terms", "cluster")), False
    )
    ranked_topics = (
        top_terms.groupBy("cluster")
        .agg(label.alias("top_terms"), F.sum("weight").alias("size"))
        .select(F.posexplode(clusters_by_size))
        .select((F.col("pos") + 1).alias("topic"), "col.top_terms", "col.cluster")
    )
    return clustered_terms.join(ranked_topics, "cluster").select(
        "term", "topic", "top_terms"
    )


def _build_context_vectors(occurrences: DataFrame) -> DataFrame:
    """Build a unit vector per term by feature hashing the term and its neighbours.

    Components are square roots of relative frequencies, so no single neighbour dominates.
    """
    comment_window = Window.partitionBy("wording").orderBy("position")
    context_terms = F.array(
        F.lag("term").over(comment_window), "term", F.lead("term").over(comment_window)
    )
    vector = F.transform(
        F.sequence(F.lit(0), F.lit(CONTEXT_HASH_BUCKETS - 1)),
        lambda bucket: F.sqrt(F.zeroifnull(F.col("counts")[bucket]) / F.col("weight")),
    )
    return (
        occurrences.select("term", "chats", context_terms.alias("nearby"))
        .withColumn("neighbour", F.explode(F.array_compact("nearby")))
        .groupBy(
            "term",
            F.pmod(F.hash("neighbour"), F.lit(CONTEXT_HASH_BUCKETS)).alias("slot"),
        )
        .agg(F.sum("chats").alias("chats"))
        .groupBy("term")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "chats"))).alias(
                "counts"
            ),
            F.sum("chats").alias("weight"),
        )
        .select("term", "weight", vector.alias("features"))
    )
