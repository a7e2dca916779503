"""Distances and neighbours in DuckDB SQL."""


def distance_km(a: str, b: str) -> str:
    """Build a SQL expression for the great-circle distance between the ``lat`` and ``lon`` of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({b}.lat - {a}.lat) / 2) ^ 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({b}.lon - {a}.lon) / 2) ^ 2)))"""


NEIGHBOURS = f"""
placed AS (FROM cities WHERE lat IS NOT NULL AND lon IS NOT NULL),
neighbours AS (
    SELECT a.city, b.city AS neighbour
    FROM placed a JOIN placed b ON a.city <> b.city AND {distance_km("a", "b")} <= 100
)"""
