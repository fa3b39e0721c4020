"""DuckDB SQL equivalents of the `geo` expressions, used in the jobs' reference SQL."""


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    phi1 = f"radians({lat1})"
    phi2 = f"radians({lat2})"
    delta_lon = f"radians({lon2} - {lon1})"
    east = f"cos({phi2}) * sin({delta_lon})"
    north = f"cos({phi1}) * sin({phi2}) - sin({phi1}) * cos({phi2}) * cos({delta_lon})"
    up = f"sin({phi1}) * sin({phi2}) + cos({phi1}) * cos({phi2}) * cos({delta_lon})"
    return f"(6371.0088 * atan2(sqrt(pow({east}, 2) + pow({north}, 2)), {up}))"


def wrap(value: str, limit: int) -> str:
    return f"({value} - {2 * limit} * floor(({value} + {limit}) / {2 * limit}))"
