"""Constants and column expressions for decoding AIS position reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    cos,
    lit,
    nullif,
    radians,
    signum,
    sin,
    sqrt,
    when,
)

from wakeline.functions.numeric import ColumnOrName, as_column
from wakeline.functions.temporal import SECONDS_PER_DAY

MEASUREMENTS = ("cog", "sog", "rot", "heading", "latitude", "longitude")

# Codes defined by the AIS standard. Speeds are transmitted in tenths of a knot.
UNKNOWN_SPEED = 1023
UNKNOWN_HEADING = 511
UNKNOWN_TURN_RATE = 128
FAST_TURN = 127
TURN_FACTOR = 4.733
TOP_SPEED_KNOTS = 102.2
MOORED = 5
NAVIGATION_STATUSES = range(16)

TURN_CATEGORIES = (
    "no_info",
    "right_more_than_5_deg_per_30s",
    "left_more_than_5_deg_per_30s",
    "turning_right",
    "turning_left",
    "no_turn",
)

# Beyond this gap, a report is too stale to predict the vessel's next position.
MAX_REPORT_GAP_DAYS = 20
MAX_REPORT_GAP_SECONDS = MAX_REPORT_GAP_DAYS * SECONDS_PER_DAY


def nullify_unknown_speed(sog: ColumnOrName = "sog") -> Column:
    return nullif(as_column(sog), lit(UNKNOWN_SPEED))


def nullify_unknown_heading(heading: ColumnOrName = "heading") -> Column:
    return nullif(as_column(heading), lit(UNKNOWN_HEADING))


def nullify_unknown_turn_rate(rot: ColumnOrName = "rot") -> Column:
    return when(F.abs(rot) != UNKNOWN_TURN_RATE, as_column(rot))


def sog_to_knots(sog: ColumnOrName = "sog") -> Column:
    return nullify_unknown_speed(sog) / 10


def is_moored(navstat: ColumnOrName = "navstat") -> Column:
    """Return whether the vessel is moored. Null-safe: a missing status yields false."""
    return as_column(navstat).eqNullSafe(MOORED)


def heading_components(heading: ColumnOrName = "heading") -> dict[str, Column]:
    """Return the heading as a unit vector, or the zero vector if it is unknown."""
    angle = radians(nullify_unknown_heading(heading))
    return {
        "heading_cos": coalesce(cos(angle), lit(0.0)),
        "heading_sin": coalesce(sin(angle), lit(0.0)),
    }


def turn_rate(rot: ColumnOrName = "rot") -> Column:
    """Convert the rate-of-turn code to a signed square-root scale to dampen extreme values."""
    return signum(rot) * TURN_FACTOR * sqrt(F.abs(rot))


def turn_category(rot: ColumnOrName = "rot") -> Column:
    """Map the rate-of-turn code to one of `TURN_CATEGORIES`, treating null as no turn."""
    rot = as_column(rot)
    no_info, fast_right, fast_left, right, left, no_turn = TURN_CATEGORIES
    return (
        when(F.abs(rot) == UNKNOWN_TURN_RATE, no_info)
        .when(rot > 0, when(rot == FAST_TURN, fast_right).otherwise(right))
        .when(rot < 0, when(rot == -FAST_TURN, fast_left).otherwise(left))
        .otherwise(no_turn)
    )
