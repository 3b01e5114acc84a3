"""Great-circle distance between trip centroids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth's diameter in miles used by the distance formula (twice a 3959-mile radius).
EARTH_DIAMETER_MILES = 7918.0


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in miles; 0 when any coordinate is missing.

    ``7918 * asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)))``
    with angles converted to radians.
    """
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    d = F.lit(EARTH_DIAMETER_MILES) * F.asin(F.sqrt(a))
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def trip_distance_miles() -> Column:
    """Distance between the pickup and dropoff centroids of a trip row."""
    return haversine_miles(
        "pickup_centroid_latitude",
        "pickup_centroid_longitude",
        "dropoff_centroid_latitude",
        "dropoff_centroid_longitude",
    )
