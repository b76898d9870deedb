"""Stateful streaming job that decides each market's instance placement as hourly offers arrive.

State per market is bounded: its `Placement` and the buffered offers for one pending hour. That hour is finalized when
a later one arrives. If a market goes idle, other markets advance the watermark and an event-time timeout triggers the
decision.
"""

import datetime as dt
from collections.abc import Iterator
from dataclasses import astuple
from itertools import chain, groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spotgauge.functions.clock import add_hours
from spotgauge.keys import MARKET, MARKET_SCHEMA
from spotgauge.operators import switching
from spotgauge.operators.switching import SWITCHING_RULES, Move, Offer, Placement
from spotgauge.shipping import ship_package
from spotgauge.sources.store import Store, Table
from spotgauge.streaming.feed import FeedJob

_PRICE_SCHEMA = "az string, spot_price double, ondemand_price double, in_event boolean"
_STATE_SCHEMA = (
    "zone string, last_zone string, price double, stay_until long, switch_hours array<long>, moves_made int, "
    f"decided_hour long, undecided array<struct<hour long, {_PRICE_SCHEMA}>>"
)

# Event time is scaled to one second per hour, with its origin before year 1, so any date fits the range supported by
# watermarks and pandas.
_FIRST_HOUR = -24 * dt.date(1970, 1, 1).toordinal()
_MILLIS_PER_HOUR = 1000


def append_end_marker(offers: DataFrame) -> DataFrame:
    """Append an end-of-input marker: a row with a null market, one hour after the last offer."""
    end_marker = offers.agg(add_hours(F.max("decision_ts"), 1).alias("decision_ts"))
    return offers.unionByName(end_marker, allowMissingColumns=True)


def _decide_moves(
    market: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    *placement_fields, decided_hour, pending = (
        state.get if state.exists else (*astuple(Placement()), _FIRST_HOUR, [])
    )
    incoming = [
        zip(*(batch[name].tolist() for name in Offer._fields)) for batch in batches
    ]
    if None in market:
        return
    offers = {
        (offer.hour, offer.az): offer
        for offer in map(Offer._make, chain(pending, *incoming))
    }
    sorted_offers = sorted(
        offer for offer in offers.values() if offer.hour > decided_hour
    )
    global_max_hour = (
        _FIRST_HOUR + (state.getCurrentWatermarkMs() + 1) // _MILLIS_PER_HOUR
    )
    open_hour = max([global_max_hour, *(offer.hour for offer in sorted_offers[-1:])])

    placement = Placement(*placement_fields)
    moves = []
    for decided_hour, hour_offers in groupby(
        (offer for offer in sorted_offers if offer.hour < open_hour), attrgetter("hour")
    ):
        if move := placement.reconsider(
            decided_hour, list(hour_offers), SWITCHING_RULES
        ):
            moves.append((*market, *move))
    pending = [tuple(offer) for offer in sorted_offers if offer.hour == open_hour]
    state.update((*astuple(placement), decided_hour, pending))
    if pending:
        state.setTimeoutTimestamp((open_hour - _FIRST_HOUR) * _MILLIS_PER_HOUR)
    if moves:
        yield pd.DataFrame(moves, columns=[*MARKET, *Move._fields])


class SwitchingMoves(FeedJob):
    """Streams hourly offers from a directory and logs each market's moves between zones and on-demand.

    The moves match `switching_plan`. Files must arrive in `decision_ts` order, but offers for one timestamp may span
    batches or be redelivered. A row with a null market only advances the watermark; see `append_end_marker`.
    """

    source_schema = f"{MARKET_SCHEMA}, decision_ts timestamp_ntz, {_PRICE_SCHEMA}"
    MOVES = Table(
        "moves",
        f"{MARKET_SCHEMA}, decision_ts timestamp_ntz, reason string, from_az string, to_az string, is_switch boolean, "
        "savings_pct double",
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        ship_package(self.spark)
        timeout = GroupStateTimeout.EventTimeTimeout
        return (
            messages.where(col("decision_ts").isNotNull())
            .withColumn("hour", switching.hour_until("decision_ts"))
            .select(
                *MARKET,
                *Offer._fields,
                timestamp_seconds(col("hour") - _FIRST_HOUR).alias("event_time"),
            )
            # Keep the latest hour just ahead of the watermark, because more offers may still arrive for it.
            .withWatermark("event_time", "1 millisecond")
            .groupBy(*MARKET)
            .applyInPandasWithState(
                _decide_moves,
                switching.MOVE_SCHEMA,
                _STATE_SCHEMA,
                self.output_mode,
                timeout,
            )
        )

    def save(self, batch: DataFrame, store: Store) -> None:
        store.append(
            self.MOVES,
            switching.with_time_and_savings(batch).withColumnRenamed(
                "ts", "decision_ts"
            ),
        )

    def result(self) -> DataFrame:
        return self.store().read(self.MOVES)
