"""Events placed before or after a per-entity anchor date (an as-of filter)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def events_relative_to(
    events: DataFrame,
    anchors: DataFrame | None,
    key: str,
    time: str,
    anchor_time: str,
    direction: str,
    inclusive: bool = True,
) -> DataFrame:
    """Events of anchored entities on the chosen side of the entity's anchor.

    ``direction`` is ``'after'`` (time >= anchor, or > when not inclusive) or
    ``'before'`` (time <= anchor, or <).  Null times drop out.  The join keeps
    the equality on ``key`` so it stays a hash or sort-merge join; the
    inequality is a residual condition.  Without ``anchors``, the events carry
    ``anchor_time`` themselves (null: not anchored) and nothing is joined.
    """
    t, a = F.col(time), F.col(anchor_time)
    if direction == "after":
        cond = t >= a if inclusive else t > a
    elif direction == "before":
        cond = t <= a if inclusive else t < a
    else:
        raise ValueError(f"direction must be 'after' or 'before', not {direction!r}")
    if anchors is not None:
        events = events.join(anchors.select(key, anchor_time), key)
    return events.where(cond)
