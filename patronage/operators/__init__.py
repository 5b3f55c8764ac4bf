"""Reusable DataFrame operators behind the analyses."""

from patronage.operators.funnels import funnel
from patronage.operators.history import distinct_events, followed_by, snapshot_as_of, with_next
from patronage.operators.intervals import in_force_at_month_ends, month_end_of_index, month_index
from patronage.operators.lags import mean_pair_lag, pair_lag_bands, pair_lag_totals
from patronage.operators.ranking import first_per_key, nth_per_key, top_k
from patronage.operators.relative import events_relative_to
from patronage.operators.running import running_total
from patronage.operators.shares import distinct_count, with_share
from patronage.operators.sketches import approx_distinct
from patronage.operators.standing import counts_below

__all__ = [
    "approx_distinct",
    "counts_below",
    "distinct_count",
    "distinct_events",
    "events_relative_to",
    "first_per_key",
    "followed_by",
    "funnel",
    "in_force_at_month_ends",
    "mean_pair_lag",
    "month_end_of_index",
    "month_index",
    "nth_per_key",
    "pair_lag_bands",
    "pair_lag_totals",
    "running_total",
    "snapshot_as_of",
    "top_k",
    "with_next",
    "with_share",
]
