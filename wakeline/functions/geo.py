"""Column expressions for spherical positions and distances. All angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from wakeline.functions.numeric import ColumnOrName, as_column, wrap

EARTH_RADIUS_KM = 6371.0088
KM_PER_NAUTICAL_MILE = 1.852
COORDINATES = ("latitude", "longitude")


def is_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return whether both coordinates are in range, or null if one is null and the other is not out of range."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def wrap_latitude(latitude: ColumnOrName) -> Column:
    return wrap(latitude, 90.0)


def wrap_longitude(longitude: ColumnOrName) -> Column:
    return wrap(longitude, 180.0)


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance in km using the Earth's mean radius.

    The haversines of the arc and of its supplement are each a sum of non-negative terms, so their
    ratio is numerically stable for both nearby and antipodal points.
    """
    phi1, phi2 = radians(lat1), radians(lat2)
    half_delta_lon = radians(as_column(lon2) - as_column(lon1)) / 2
    cos_product = cos(phi1) * cos(phi2)
    hav_arc = sin((phi2 - phi1) / 2) ** 2 + cos_product * sin(half_delta_lon) ** 2
    hav_supplement = (
        sin((phi2 + phi1) / 2) ** 2 + cos_product * cos(half_delta_lon) ** 2
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(hav_arc), sqrt(hav_supplement))
