"""Lasting changes in the daily demand of zones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.schema import PICKUP, PU_ID


def cheapest_division(demand: np.ndarray, shortest: int, penalty_share: float) -> list[int]:
    """Where to begin new stretches so that demand stays close to each stretch's mean: the places, from 0 on.

    The cost is the sum of squared differences from the means, plus a penalty
    for each stretch after the first: ``penalty_share`` of the undivided cost.
    Equal costs go to fewer stretches, then to earlier places.
    """
    n = len(demand)
    shortest = min(shortest, n)
    centered = demand - demand.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centered, centered**2))
    spread = lambda start, ends: squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
    whole = squares[n]
    # From the end backwards: the cheapest division of what begins at each place.
    cost, stretches, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = -penalty_share * whole
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        costs = cost[ends] + penalty_share * whole + spread(start, ends)
        cheapest = ends[costs <= costs.min() + 1e-10 * whole]
        end = cheapest[np.argmin(stretches[cheapest])]
        cost[start], stretches[start], following[start] = costs[end - ends[0]], stretches[end] + 1, end
    places = [0]
    while following[places[-1]] < n:
        places.append(int(following[places[-1]]))
    return places


def demand_stretches(trips: DataFrame, first: dt.date, last: dt.date, shortest_days: int = 28, penalty_share: float = 0.1) -> DataFrame:
    """Per pickup zone, the stretches of dates between ``first`` and ``last`` with a level of demand of their own.

    Trips are counted per zone and date by Spark; a task then divides one
    zone's dates, of which there are as many as the study has.
    """
    date = F.to_date(PICKUP)
    counted = trips.where(date.between(F.lit(first), F.lit(last))).groupBy(
        F.col(PU_ID).cast("long").alias("location_id"), F.datediff(date, F.lit(first)).alias("day")
    ).agg(F.count(F.lit(1)).alias("trips"))
    days = (last - first).days + 1

    def divide(zone: pd.DataFrame) -> pd.DataFrame:
        demand = np.zeros(days, np.int64)
        demand[zone["day"]] = zone["trips"]
        starts = cheapest_division(demand, shortest_days, penalty_share)
        ends = [*starts[1:], days]
        totals = np.add.reduceat(demand, starts)
        return pd.DataFrame({
            "location_id": zone["location_id"].iloc[0],
            "first_date": [first + dt.timedelta(days=s) for s in starts],
            "last_date": [first + dt.timedelta(days=e - 1) for e in ends],
            "trips": totals,
            "trips_per_day": totals / (np.array(ends) - starts),
        })

    return counted.groupBy("location_id").applyInPandas(divide, "location_id long, first_date date, last_date date, trips long, trips_per_day double")
