"""Hourly means in DuckDB SQL."""


def hourly_means_cte(measure: str) -> str:
    """Build the ``hours`` CTE, with columns ``city``, ``hour_start`` and the measure's mean ``value``."""
    return f"""
hours AS (
    SELECT city, date_trunc('hour', time) AS hour_start, avg({measure}) AS value
    FROM observations WHERE time IS NOT NULL AND {measure} IS NOT NULL GROUP BY ALL
)"""
