"""DuckDB equivalents of the :mod:`flatworth.plans.training` jobs that can be expressed in SQL."""

from flatworth.plans.inputs_sql import RECENT


def _scaled_covariance(a: str, b: str) -> str:
    return f"count(*) * sum(CAST({a} AS HUGEINT) * {b}) - sum({a}) * sum({b})"


PER_CITY_MODELS = f"""
    WITH sums AS (
        SELECT city, avg(floor) AS mean_floor, avg(rooms) AS mean_rooms, avg(price) AS mean_price,
            {_scaled_covariance("floor", "floor")} AS ff, {_scaled_covariance("floor", "rooms")} AS fr, {_scaled_covariance("rooms", "rooms")} AS rr,
            CAST({_scaled_covariance("floor", "price")} AS DOUBLE) AS fp, CAST({_scaled_covariance("rooms", "price")} AS DOUBLE) AS rp
        FROM {RECENT} GROUP BY city HAVING count(*) >= 30),
    fits AS (
        SELECT city, (rr * fp - fr * rp) / nullif(ff * rr - fr * fr, 0) AS coef_floor,
            (ff * rp - fr * fp) / nullif(ff * rr - fr * fr, 0) AS coef_rooms,
            mean_price - coef_floor * mean_floor - coef_rooms * mean_rooms AS intercept
        FROM sums)
    SELECT city, count(*) AS n_rows, intercept, coef_floor, coef_rooms,
        sqrt(avg((price - intercept - coef_floor * floor - coef_rooms * rooms) ^ 2)) AS rmse
    FROM {RECENT} JOIN fits USING (city)
    GROUP BY ALL"""
