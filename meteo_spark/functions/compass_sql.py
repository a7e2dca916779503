"""Compass point expressions in DuckDB SQL."""

from meteo_spark.functions.compass import COMPASS_POINTS


def cardinal(degrees: str) -> str:
    """Build a SQL expression that maps integer degrees to the nearest compass point, or ``Unknown``."""
    nearest_point = (
        f"{[*COMPASS_POINTS, COMPASS_POINTS[0]]}[round({degrees} / 45)::INT + 1]"
    )
    return (
        f"CASE WHEN {degrees} BETWEEN 0 AND 360 THEN {nearest_point} ELSE 'Unknown' END"
    )
