"""Recommend titles based on other patrons' requests.

Label propagation groups titles requested by the same patrons into communities (the ``circle``
column): each patron takes the top-voted community among their titles, and each title the top-voted
community among its patrons. Each pass is a single join over the requests, so every request is used
without generating title pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import add_row_numbers
from shelfwait.distributed.skew import (
    add_group_aggregates,
    expanding_join,
    find_hot_keys,
    find_hot_keys_of,
    is_hot_key,
    salted_join,
    estimate_task_count,
)
from shelfwait.functions.numbers import floor_div
from shelfwait.operators.demand import get_title_requests
from shelfwait.session import run_steps_concurrently
from shelfwait.sources.catalog import Source, open_catalog
from shelfwait.storage.scratch import materialize

PATRON = "patron_record_id"
TITLE = "bib_record_id"

# A patron's latest request is held out if they have at least this many requests.
MIN_REQUESTS_TO_HOLD_OUT = 3

# Stop early, or label propagation would collapse all titles into one community.
PROPAGATION_STEPS = 2
# Added to a title's patron count and a community's request count to down-weight small samples.
TITLE_SHRINKAGE = 10
COMMUNITY_SHRINKAGE = 50
# Votes are fixed-point integers at this scale, so their sums do not depend on row order.
VOTE_SCALE = 1_000_000
# Weight of global popularity relative to a patron's own communities.
POPULARITY_WEIGHT = 0.5

# Number of titles per page of a community's ranked list.
PAGE_SIZE = 64


def title_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    places: int = 10,
    hold_out_latest: bool = True,
) -> DataFrame:
    """Recommend to each patron with requests the top ``places`` titles they have not requested.

    A title's score is its share of its community's requests, multiplied by the patron's request
    count in that community. A lower-weighted global community of all titles backfills short lists.
    With ``hold_out_latest``, the latest request of each patron with three or more is excluded from
    training, so the model can be evaluated by its hit rate on those requests.
    """
    requests = materialize(get_title_requests(open_catalog(spark, source)), "requests")
    if hold_out_latest:
        requests = materialize(_drop_latest_requests(requests), "training")
    graph = RequestGraph(requests.select(PATRON, TITLE))

    # Wrap the join key in a struct so the global list, whose community is null, still matches.
    list_keys = F.array(
        F.struct("circle"), F.struct(F.lit(None).cast("long").alias("circle"))
    )
    list_entries = graph.circles().select(
        TITLE, "patrons", F.explode(list_keys).alias("list")
    )
    pages, patron_pages = run_steps_concurrently(
        spark,
        lambda: _paginate_lists(list_entries),
        lambda: _get_patron_pages(graph.join(list_entries, TITLE), places),
    )
    (num_candidates,) = patron_pages.agg(F.zeroifnull(F.sum("wanted"))).first()
    num_tasks = estimate_task_count(spark, num_candidates)
    already_requested = graph.requests.select(
        PATRON, F.array(TITLE).alias("titles")
    ).withColumns({"patrons": F.array().cast("array<bigint>"), "own": F.lit(True)})
    candidates = _generate_candidates(patron_pages, pages, num_tasks).unionByName(
        already_requested, allowMissingColumns=True
    )

    # Repartition by patron while candidates are still in arrays to avoid shuffling exploded rows.
    # Hot-key patrons are shuffled after exploding instead, as they would overload a single task.
    is_hot_patron = is_hot_key(PATRON, graph.hot[PATRON])
    top_titles = _select_top_candidates(
        candidates.filter(~is_hot_patron).repartition(num_tasks, PATRON), places
    )
    return (
        top_titles.union(
            _select_top_candidates(candidates.filter(is_hot_patron), places)
        )
        if graph.hot[PATRON]
        else top_titles
    )


class RequestGraph:
    """Bipartite graph of materialized patron-title pairs, with the hot keys of each side."""

    def __init__(self, requests: DataFrame) -> None:
        self.requests = requests
        self.hot = find_hot_keys_of(requests, PATRON, TITLE)
        self._tasks = estimate_task_count(requests.sparkSession, requests.count())

    def join(self, attributes: DataFrame, node_col: str) -> DataFrame:
        """Join the requests to patron or title ``attributes`` on ``node_col``."""
        neighbor_col = TITLE if node_col == PATRON else PATRON
        return salted_join(
            self.requests,
            attributes,
            node_col,
            spread_by=neighbor_col,
            hot=self.hot[node_col],
        )

    def ballots(self, neighbor_labels: DataFrame, node_col: str) -> DataFrame:
        """Return each node's neighbor votes, partitioned by ``node_col`` unless it has hot keys.

        The partitioning lets the votes be aggregated with a single shuffle.
        """
        votes = self.join(neighbor_labels, TITLE if node_col == PATRON else PATRON)
        return votes if self.hot[node_col] else votes.repartition(self._tasks, node_col)

    def circles(self) -> DataFrame:
        """Return each title's community (``circle``) and patron count (``patrons``)."""
        patron_count = F.col("patrons")
        # The initial vote weight is highest for titles that are neither rare nor very popular.
        title_labels = (
            self.requests.groupBy(TITLE)
            .agg(F.count("*").alias("patrons"))
            .withColumn("circle", F.col(TITLE))
            .withColumn("say", patron_count / (patron_count + TITLE_SHRINKAGE) ** 1.5)
        )
        for _ in range(PROPAGATION_STEPS):
            patron_labels = _assign_communities_by_vote(
                self.ballots(title_labels, PATRON), PATRON
            ).withColumn("say", F.lit(1))
            title_labels = _assign_communities_by_vote(
                self.ballots(patron_labels, TITLE), TITLE
            )
        return materialize(
            title_labels.withColumnRenamed("voters", "patrons"), "circles"
        )


def _assign_communities_by_vote(votes: DataFrame, node_col: str) -> DataFrame:
    """Assign each node the community with the highest total vote weight (``say``).

    A stronger consensus gives the node more weight in the next iteration.
    """
    vote_total = F.sum(F.ceil(F.col("say") * VOTE_SCALE)).alias("votes")
    winner = F.max(F.struct("votes", F.xxhash64("circle").alias("draw"), "circle"))
    return (
        votes.groupBy(node_col, "circle")
        .agg(vote_total, F.count("*").alias("voters"))
        .groupBy(node_col)
        .agg(winner.alias("winner"), F.sum("voters").alias("voters"))
        .withColumn("say", F.col("winner.votes") / VOTE_SCALE / (F.col("voters") + 1))
        .select(node_col, "winner.circle", "say", "voters")
    )


def _drop_latest_requests(requests: DataFrame) -> DataFrame:
    with_patron_stats = add_group_aggregates(
        requests,
        PATRON,
        F.count("*").alias("requests"),
        F.max("latest_hold_id").alias("last_of_all"),
        spread_by=TITLE,
    )
    is_latest = F.col("latest_hold_id") == F.col("last_of_all")
    training = with_patron_stats.filter(
        ~is_latest | (F.col("requests") < MIN_REQUESTS_TO_HOLD_OUT)
    )
    return training.select(PATRON, TITLE)


def _paginate_lists(list_entries: DataFrame) -> DataFrame:
    """Paginate each list's titles, most requested first, with patron counts and the list total."""
    with_totals = add_group_aggregates(
        list_entries, "list", F.sum("patrons").alias("total"), spread_by=TITLE
    )
    page = floor_div(F.col("position") - 1, F.lit(PAGE_SIZE)).alias("page")
    return (
        add_row_numbers(with_totals, ["list"], [-F.col("patrons"), TITLE])
        .groupBy("list", page, "total")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", TITLE, "patrons"))).alias(
                "entries"
            )
        )
        .withColumn("titles", F.col("entries")[TITLE])
        .select("list", "page", "total", "titles", "entries.patrons")
    )


def _get_patron_pages(requests: DataFrame, places: int) -> DataFrame:
    """Return the pages each patron needs from every list that contains a title they requested.

    If a patron requested n titles on a list, its first n + ``places`` entries always include the
    top ``places`` unrequested titles. Truncating there is lossless and keeps the row count linear
    in the number of requests. ``wanted`` is the number of titles to read from the page.
    """
    last_page = floor_div(F.col("depth") - 1, F.lit(PAGE_SIZE))
    page_limit = F.least(
        F.col("depth") - F.col("page") * PAGE_SIZE, F.lit(PAGE_SIZE)
    ).cast("int")
    return materialize(
        requests.groupBy(PATRON, "list")
        .agg(F.count("*").alias("own_titles"))
        .withColumn("depth", F.col("own_titles") + places)
        .withColumn("page", F.explode(F.sequence(F.lit(0), last_page)))
        .select(PATRON, "list", "own_titles", "page", page_limit.alias("wanted")),
        "readers",
    )


def _generate_candidates(
    patron_pages: DataFrame, pages: DataFrame, num_tasks: int
) -> DataFrame:
    """Return each patron's candidate titles per page, with the list's ``weight`` for that patron."""
    join_keys = ["list", "page"]
    hot_keys = find_hot_keys(patron_pages, *join_keys)
    weight = F.when(F.isnull("list.circle"), POPULARITY_WEIGHT).otherwise(1.0)
    return expanding_join(
        patron_pages, pages, join_keys, spread_by=PATRON, hot=hot_keys, tasks=num_tasks
    ).select(
        PATRON,
        (weight * F.col("own_titles")).alias("weight"),
        "total",
        *[
            F.slice(column, 1, F.col("wanted")).alias(column)
            for column in ("titles", "patrons")
        ],
    )


def _select_top_candidates(candidates: DataFrame, places: int) -> DataFrame:
    """Return each patron's top ``places`` candidates, excluding titles they already requested."""
    entries = F.inline(F.arrays_zip("titles", "patrons")).alias(TITLE, "patrons")
    share = F.col("patrons") / (F.col("total") + COMMUNITY_SHRINKAGE)
    rank_window = Window.partitionBy(PATRON).orderBy(F.desc("score"), TITLE)
    return (
        candidates.select(PATRON, "weight", "total", "own", entries)
        .groupBy(PATRON, TITLE)
        .agg(F.max(F.col("weight") * share).alias("score"), F.count("own").alias("own"))
        .filter("own = 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(PATRON, "place", TITLE)
    )
