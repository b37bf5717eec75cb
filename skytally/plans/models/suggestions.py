"""Airport recommendations for each carrier, based on carriers with similar route networks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import Pinned, checkpoint_with_metrics
from skytally.operators.ranking import top_n_per_group, with_running_totals
from skytally.operators.similarity import find_most_similar_sets
from skytally.plans.competition.services import filter_operated_services
from skytally.plans.layers.staging import read_flights
from skytally.plans.models.fitted import ModelResult
from skytally.plans.scope import undirected_airport_pair
from skytally.schema import CARRIER, YEAR

CUTOFF_YEAR = 2014
NUM_PEERS = 20
LARGE_PEER_AIRPORT_THRESHOLD = 200
_CARRIER_AIRPORT_KEYS = [CARRIER, "airport"]


def _select_popular_airports(
    known_airports: DataFrame, active_carriers: DataFrame, limit: int
) -> DataFrame:
    """Return the most popular airports for each active carrier, with their rank as `place`.

    A carrier's top `limit` unserved airports rank no lower than `limit` plus the number of airports
    it already serves, so only those ranks are joined.
    """
    airports = checkpoint_with_metrics(
        aggregate_by(known_airports, ["airport"], visitors=F.count("*"))
    )
    ranking = with_running_totals(
        airports, [], [F.desc("visitors"), "airport"], place=F.lit(1)
    )
    candidate_ranks = active_carriers.selectExpr(
        CARRIER, f"explode(sequence(1L, airports + {limit})) as place"
    )
    return candidate_ranks.join(ranking.for_join(), "place").select(
        *_CARRIER_AIRPORT_KEYS, "place"
    )


def _find_similar_carriers(
    networks: DataFrame, carriers: Pinned, num_peers: int, size_threshold: int
) -> Pinned:
    """Return each active carrier's peers as `rival`, with a `vote` weighted by network overlap."""
    peers = find_most_similar_sets(
        networks.withColumnRenamed(CARRIER, "owner"), [], num_peers
    )
    active_carriers = carriers.for_join().filter("flies")
    size_flags = carriers.for_join().selectExpr(
        f"{CARRIER} as rival", f"airports > {size_threshold} is_big"
    )
    peers = peers.withColumnRenamed("owner", CARRIER).join(
        active_carriers, CARRIER, "left_semi"
    )
    # Scale votes to integer millionths so that scores do not depend on summation order.
    vote_expr = "ceil(overlap * 1e6) as vote"
    return checkpoint_with_metrics(
        peers.join(size_flags, "rival").selectExpr(
            CARRIER, "rival", "is_big", vote_expr
        )
    )


def _score_candidate_airports(
    peers: Pinned, popular: DataFrame, visits: Pinned, limit: int
) -> DataFrame:
    """Compute a `score` for every unserved airport that could rank in a carrier's top `limit`.

    Large carriers are peers of many others, so joining all their airports would cause high fan-out.
    Instead, their votes are looked up for a shortlist built from small peers and popularity. Any
    other airport's score is bounded by the sum of the large peers' votes, so it is fetched only for
    carriers where that bound could reach the top `limit`.
    """
    peer_airports = (
        visits.for_join()
        .filter("is_known")
        .selectExpr(f"{CARRIER} as rival", "airport")
    )

    def aggregate_scores(*candidate_dfs: DataFrame) -> DataFrame:
        candidates = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), candidate_dfs
        )
        return (
            aggregate_by(
                candidates,
                _CARRIER_AIRPORT_KEYS,
                vote=total("vote"),
                place=F.min("place"),
            )
            .join(visits.for_join(), _CARRIER_AIRPORT_KEYS, "left")
            .filter("is_known is not true")
            .selectExpr("*", "(vote + coalesce(1 / (place + 1), 0)) / 1e6 as score")
        )

    large_peers = peers.frame.filter("is_big")
    shortlist = checkpoint_with_metrics(
        aggregate_scores(
            peers.frame.filter("not is_big").join(peer_airports, "rival"), popular
        )
    ).frame
    lookups = shortlist.select(*_CARRIER_AIRPORT_KEYS).join(large_peers, CARRIER)
    shortlist = checkpoint_with_metrics(
        aggregate_scores(
            shortlist, lookups.join(peer_airports, ["rival", "airport"], "left_semi")
        )
    ).frame

    upper_bounds = aggregate_by(large_peers, [CARRIER], most=F.sum("vote") / 1e6)
    counts_above_bound = (
        shortlist.join(upper_bounds, CARRIER)
        .filter("score > most")
        .groupBy(CARRIER)
        .count()
    )
    peers_to_expand = large_peers.join(
        counts_above_bound.filter(F.col("count") >= limit), CARRIER, "left_anti"
    )
    return aggregate_scores(
        shortlist,
        peers_to_expand.join(peer_airports, "rival").join(
            shortlist, _CARRIER_AIRPORT_KEYS, "left_anti"
        ),
    )


def carrier_airport_suggestions(
    flights: DataFrame,
    cutoff_year: int = CUTOFF_YEAR,
    limit: int = 10,
    peers: int = NUM_PEERS,
    big_peer_airports: int = LARGE_PEER_AIRPORT_THRESHOLD,
) -> ModelResult:
    """Suggest airports to the carriers active in `cutoff_year`, using history through that year.

    This is a nearest-neighbour model: each carrier's `peers` most similar carriers vote for their
    airports. Popularity breaks ties and is the fallback for carriers with few peers. Candidates from
    peers with more than `big_peer_airports` airports are pruned, which does not change the result.
    The report counts the suggestions that the carrier later served, for both this model and a
    popularity baseline.
    """
    year = F.col(YEAR)
    period_flags = {
        "is_known": year <= cutoff_year,
        "is_current": year == cutoff_year,
        "is_later": year > cutoff_year,
    }
    networks = aggregate_by(
        filter_operated_services(flights),
        [CARRIER, undirected_airport_pair().alias("item")],
        **{name: F.max(condition) for name, condition in period_flags.items()},
    )
    networks = checkpoint_with_metrics(networks).frame
    endpoints = networks.selectExpr(
        "*", "explode(array(item.src, item.dst)) as airport"
    )
    visits = checkpoint_with_metrics(
        aggregate_by(
            endpoints,
            _CARRIER_AIRPORT_KEYS,
            **{name: F.max(name) for name in period_flags},
        )
    )
    known_airports = visits.frame.filter("is_known")
    carriers = checkpoint_with_metrics(
        aggregate_by(
            known_airports, [CARRIER], airports=F.count("*"), flies=F.max("is_current")
        )
    )
    similar_carriers = _find_similar_carriers(
        networks.filter("is_known"), carriers, peers, big_peer_airports
    )
    popular = _select_popular_airports(
        known_airports, carriers.frame.filter("flies"), limit
    )
    candidates = checkpoint_with_metrics(
        _score_candidate_airports(similar_carriers, popular, visits, limit)
    ).frame

    def select_top_candidates(*order_by) -> DataFrame:
        return top_n_per_group(
            candidates, [CARRIER], [*order_by, "airport"], limit, "suggestion_rank"
        )

    suggestions = select_top_candidates(F.desc("score"))
    suggestions_by_method = suggestions.withColumn(
        "method", F.lit("similar_carriers")
    ).union(
        select_top_candidates(F.asc_nulls_last("place")).withColumn(
            "method", F.lit("most_visited")
        )
    )
    report = aggregate_by(
        suggestions_by_method,
        ["method"],
        suggestions=F.count("*"),
        hits=F.count_if("is_later"),
    )
    return ModelResult(
        suggestions.select(CARRIER, "suggestion_rank", "airport", "score"), report
    )


def run_carrier_airport_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten new airports for each carrier, backtested against the airports it later served."""
    model = carrier_airport_suggestions(read_flights(spark, data_dir))
    return model.reported("airport_suggestion_hits")
