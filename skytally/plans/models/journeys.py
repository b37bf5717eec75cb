"""Estimate true origin-destination (O&D) journeys from leg-level passenger totals.

The source data counts a connecting passenger once per leg and does not identify who connected.
The estimate makes three assumptions, with default parameters based on a traveller survey:

* A share of each leg's passengers may connect, mostly at the larger of its two airports.
* Arriving passengers are distributed over outbound legs in proportion to their connecting capacity.
* A connection is less likely the longer its detour.

Detours are computed between zones, which bucket airports by bearing and distance from a hub. A hub
has at most a few hundred zones, so each leg's connecting passengers are derived from zone totals
without joining legs pairwise. Leg pairs are generated only for itemised itineraries, and each
leg's remaining connecting passengers are reported as a single residual.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.geo import bearing, great_circle_km
from skytally.functions.measures import total
from skytally.functions.rows import explode_rows
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.joins import join_role_playing_dimension
from skytally.operators.pinning import Pinned, checkpoint_with_metrics
from skytally.plans.layers.coordinates import filter_valid_coordinates, read_coordinates
from skytally.plans.layers.staging import read_flights
from skytally.plans.models.fitted import ModelResult
from skytally.plans.network.structure import to_edges
from skytally.schema import DESTINATION, ORIGIN, PAID_PASSENGERS, YEAR
from skytally.session import estimate_task_count

_LEG_KEYS = [YEAR, "src", "dst"]
_HUB_KEYS = [YEAR, "hub"]
_NUM_SECTORS = 16
_PAIRS_PER_SALT = 100_000
_BYTES_PER_PAIR = 64
# A residual below this is floating-point error on a leg whose itineraries are all itemised.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ConnectionAssumptions:
    """Model parameters for passenger connection behaviour."""

    # Maximum share of a leg's passengers that connect, across both endpoints.
    connecting_share: float = 0.5
    # A connection's weight is (direct distance / distance flown) raised to this positive exponent.
    detour_aversion: float = 1.0


def _compute_directness_weight(
    zone: Column, other_zone: Column, detour_aversion: float
) -> Column:
    """Weight a connection from 1 (hub on the direct path between the zones) to 0 (full backtrack)."""
    first_km, second_km = (
        F.pow(F.lit(2.0), endpoint["band"]) for endpoint in (zone, other_zone)
    )
    angle = (zone["sector"] - other_zone["sector"]) * (2 * math.pi / _NUM_SECTORS)
    direct_km = F.hypot(first_km - second_km * F.cos(angle), second_km * F.sin(angle))
    return F.pow(direct_km / (first_km + second_km), detour_aversion)


def _build_spokes(
    legs: DataFrame, coordinates: DataFrame, connecting_share: float
) -> Pinned:
    """Build one row per leg and endpoint (`hub`), with the potential inbound (`feed`) or outbound
    (`onward`) connecting passengers and the `zone` of the opposite endpoint (`far`).

    Detours cannot be computed without coordinates, so legs lacking them are treated as all nonstop.
    """
    inbound = {"hub": "dst", "far": "src", "arrives": "true"}
    outbound = {"hub": "src", "far": "dst", "arrives": "false"}
    endpoints = checkpoint_with_metrics(
        legs.select(YEAR, "paid", explode_rows(inbound, outbound))
    )
    endpoints = with_group_totals(endpoints, _HUB_KEYS, hub_size=F.sum("paid"))
    endpoints = with_group_totals(endpoints, [YEAR, "far"], far_size=F.sum("paid"))
    roles = {
        endpoint: [f"{endpoint}_lat", f"{endpoint}_lon"] for endpoint in ("hub", "far")
    }
    geocoded_endpoints = join_role_playing_dimension(
        endpoints.frame,
        checkpoint_with_metrics(filter_valid_coordinates(coordinates)).for_join(),
        roles,
        "inner",
    )

    distance_km, heading = (
        geo_func(*roles["hub"], *roles["far"])
        for geo_func in (great_circle_km, bearing)
    )
    sector = F.pmod(
        F.rint(heading * _NUM_SECTORS / (2 * math.pi)).cast("int"), F.lit(_NUM_SECTORS)
    )
    zone = F.struct(
        sector.alias("sector"),
        F.rint(F.log2(distance_km + 1)).cast("int").alias("band"),
    )
    potential_sql = (
        f"{connecting_share}d * paid * hub_size / (double(hub_size) + far_size)"
    )
    feed_sql = f"if(arrives, {potential_sql}, 0) as feed"
    onward_sql = f"if(arrives, 0, {potential_sql}) as onward"
    spokes = geocoded_endpoints.filter(distance_km > 0).withColumn("zone", zone)
    return checkpoint_with_metrics(
        spokes.selectExpr(*_HUB_KEYS, "far", "zone", feed_sql, onward_sql)
    )


def _with_connection_rate(spokes: Pinned, detour_aversion: float) -> Pinned:
    """Add `pool`, the larger of the hub's `feed` and `onward` totals, and `uptake`, the share of a
    spoke's `feed` or `onward` that connects.

    The flow between two spokes is feed * onward / pool, times the directness weight of their zones.
    """
    aggregates = {"feed": F.sum("feed"), "onward": F.sum("onward")}
    hubs = aggregate_by(
        aggregate_by(spokes.frame, [*_HUB_KEYS, "zone"], **aggregates),
        _HUB_KEYS,
        zones=F.sort_array(F.collect_list(F.struct("zone", *aggregates))),
        pool=F.greatest(*aggregates.values()),
    )

    def compute_weighted_share(direction: str) -> Column:
        def add_weighted_flow(acc: Column, zone_totals: Column) -> Column:
            return acc + zone_totals[direction] * _compute_directness_weight(
                F.col("zone"), zone_totals["zone"], detour_aversion
            )

        return F.try_divide(
            F.aggregate("zones", F.lit(0.0), add_weighted_flow), "pool"
        ).alias(f"{direction}_reach")

    zones = hubs.withColumn("zone", F.explode("zones.zone"))
    zones = checkpoint_with_metrics(
        zones.select(
            *_HUB_KEYS, "zone", "pool", *map(compute_weighted_share, aggregates)
        )
    )
    joined_df = spokes.frame.join(zones.for_join(), [*_HUB_KEYS, "zone"])
    connection_rate_sql = "if(feed > 0, onward_reach, feed_reach) as uptake"
    return checkpoint_with_metrics(
        joined_df.selectExpr(*spokes.frame.columns, "pool", connection_rate_sql).filter(
            "uptake > 0"
        )
    )


def _build_itineraries(
    spokes: Pinned, detour_aversion: float, listed_from: float
) -> DataFrame:
    """Estimate `journeys` from `src` via `hub` to `dst`, where feed * onward / pool is at least
    `listed_from`. These terms sum to at most `pool`, so passenger volume bounds the pair count.

    Outbound legs are bucketed by log2 of their volume, and each inbound leg joins only the buckets
    that can meet the threshold. This avoids a full cross join at each hub.
    """
    max_pairs = F.expr(
        f"least(count_if(feed > 0) * count_if(onward > 0), max(pool) / {listed_from}d)"
    )
    num_salts = F.ceil(max_pairs / _PAIRS_PER_SALT)
    hubs = aggregate_by(
        spokes.frame,
        _HUB_KEYS,
        widest=F.max("onward"),
        pairs=max_pairs,
        salts=num_salts,
    )
    hubs = checkpoint_with_metrics(hubs.filter("salts > 0"), pairs=total("pairs"))
    spokes_with_hub_stats = spokes.frame.join(hubs.for_join(), _HUB_KEYS)
    min_onward_sql = f"{listed_from}d * try_divide(pool, feed)"
    inbound_legs = spokes_with_hub_stats.filter(
        f"{min_onward_sql} <= widest"
    ).selectExpr(
        *(*_HUB_KEYS, "far as src", "zone", "feed", "pool"),
        f"explode(sequence(floor(log2({min_onward_sql})), floor(log2(widest)))) as class",
        "pmod(xxhash64(far), salts) as salt",
    )
    outbound_legs = spokes_with_hub_stats.filter("onward > 0").selectExpr(
        *(*_HUB_KEYS, "far as dst", "zone as next_zone", "onward"),
        "floor(log2(onward)) as class",
        "explode(sequence(0, salts - 1)) as salt",
    )
    # Set the partition count explicitly: AQE sees only the join's input, not its far larger output.
    num_partitions = estimate_task_count(
        spokes.frame.sparkSession, hubs.metrics["pairs"] * _BYTES_PER_PAIR
    )
    join_keys = [*_HUB_KEYS, "class", "salt"]
    leg_pairs = inbound_legs.repartition(num_partitions, *join_keys).join(
        outbound_legs.hint("merge"), join_keys
    )
    max_journeys = F.expr("try_divide(feed * onward, pool)")
    journeys = max_journeys * _compute_directness_weight(
        F.col("zone"), F.col("next_zone"), detour_aversion
    )
    itineraries = leg_pairs.filter((max_journeys >= listed_from) & (journeys > 0))
    return itineraries.select(*_LEG_KEYS, "hub", journeys.alias("journeys"))


def _build_market_entry(src: str, dst: str, **overrides: str) -> dict[str, str]:
    defaults = {
        "connecting": "0d",
        "transferring": "0d",
        "via": "null",
        "beyond": "null",
    }
    return {"src": src, "dst": dst} | defaults | overrides


def _aggregate_market_demand(
    legs: DataFrame, spokes: DataFrame, itineraries: DataFrame
) -> DataFrame:
    """Aggregate nonstop and connecting journeys by year and O&D market.

    Each leg's residual is its connecting passengers minus those on itemised itineraries.
    """
    spoke_entries = explode_rows(
        _build_market_entry("far", "hub", transferring="feed * uptake"),
        _build_market_entry("hub", "far", transferring="onward * uptake"),
        _build_market_entry("far", "null", connecting="feed * uptake", beyond="hub"),
    )
    itinerary_entries = explode_rows(
        _build_market_entry("src", "dst", connecting="journeys", via="hub"),
        _build_market_entry("src", "null", connecting="-journeys", beyond="hub"),
    )
    entries = (
        spokes.select(YEAR, spoke_entries)
        .filter("connecting + transferring > 0")
        .union(itineraries.select(YEAR, itinerary_entries))
        .unionByName(legs, allowMissingColumns=True)
    )
    nonstop = total("paid") - total("transferring")
    busiest_hub = F.min_by(
        "via", F.when(F.isnotnull("via"), F.struct(-F.col("connecting"), "via"))
    )
    markets = aggregate_by(
        entries,
        [YEAR, F.col("src").alias(ORIGIN), F.col("dst").alias(DESTINATION), "beyond"],
        journeys=nonstop + total("connecting"),
        nonstop_journeys=nonstop,
        connecting_journeys=total("connecting"),
        main_hub=F.coalesce("beyond", busiest_hub),
        leg_passengers=total("paid"),
        transfer_passengers=total("transferring"),
    )
    return markets.filter(
        F.isnull("beyond") | (F.col("journeys") > _ROUNDING_TOLERANCE)
    ).drop("beyond")


def connecting_demand_estimate(
    flights: DataFrame,
    coordinates: DataFrame,
    assumptions: ConnectionAssumptions = ConnectionAssumptions(),
    listed_from: float = 1.0,
) -> ModelResult:
    """Estimate yearly nonstop and one-stop journeys between each pair of airports.

    `leg_passengers` is the reported traffic between the pair, of which `transfer_passengers` are
    estimated to be on a longer journey. `main_hub` is the market's busiest connecting airport.
    Itineraries with fewer than `listed_from` potential journeys are grouped into one row per origin
    and hub, with a null destination. The threshold affects only what is itemised, not the totals.
    """
    legs = checkpoint_with_metrics(
        aggregate_by(to_edges(flights), _LEG_KEYS, paid=F.sum(PAID_PASSENGERS)).filter(
            "paid > 0"
        )
    ).frame
    spokes = _build_spokes(legs, coordinates, assumptions.connecting_share)
    spokes = _with_connection_rate(spokes, assumptions.detour_aversion)
    itineraries = _build_itineraries(spokes, assumptions.detour_aversion, listed_from)
    markets = checkpoint_with_metrics(
        _aggregate_market_demand(legs, spokes.frame, itineraries)
    ).frame
    report = aggregate_by(
        markets,
        [YEAR],
        leg_passengers=F.sum("leg_passengers"),
        journeys=F.sum("journeys"),
        connecting_share=F.sum("connecting_journeys") / F.sum("journeys"),
        unitemised_journeys=total("journeys", F.isnull(DESTINATION)),
        markets_without_nonstop=F.count(
            F.when(F.col("leg_passengers") == 0, F.col(DESTINATION))
        ),
    )
    return ModelResult(markets, report)


def run_connecting_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly journeys between true origins and final destinations."""
    flights = read_flights(spark, data_dir)
    coordinates = read_coordinates(spark, data_dir)
    return connecting_demand_estimate(flights, coordinates).reported(
        "connecting_demand_totals"
    )
