"""Forecasts of orders per category and units per product.

Both multiply a recent sales level by a day-of-week factor and a seasonal index. The index compares sales on the
same date in prior years with the corresponding level in those years, which captures growth, seasonality and
recurring promotions. Only orders dated before the forecast start date are read.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_units
from tillroll.operators.keys import filter_not_null, distinct_orders
from tillroll.operators.trends import daily_demand
from tillroll.workspace import checkpointed, stored

_LEVEL_DAYS = 182
_HALF_LIFE_DAYS = 180
# A spike above this factor is too large for a promotion and indicates a bulk load or a default date.
_OUTLIER_FACTOR = 8
# Prior strengths, in sales: the volume needed to move an estimate halfway from a flat pattern to the shop's,
# from shop-wide to category seasonality, and from the shop-wide to the product's mean order size.
_SHOP_PRIOR = 10
_CATEGORY_PRIOR = 500
_ORDER_SIZE_PRIOR = 50


@dataclass(frozen=True)
class ShopForecast:
    """Shop-wide forecast and its seasonal components.

    ``weekdays`` starts on Monday; ``season`` and the daily forecast ``days`` start on the forecast start date.
    ``freak_days`` maps each outlier day, in days before the start date, to the factor that scales it down to the
    rolling median.
    """

    freak_days: dict[int, float]
    level_days: int
    years_back: list[int]
    weekdays: list[float]
    season: list[float]
    days: list[float]


def fit_shop_forecast(
    daily: DataFrame, measure: str, start_date: date, horizon: int
) -> ShopForecast:
    """Fit the shop-wide forecast from daily totals, which are safe to collect at any scale (one row per date).

    Days are indexed by their offset from ``start_date``. Gaps of over half a year are treated as inactive periods
    and excluded rather than zero-filled. The date preceding such a gap is also excluded, as it may be spurious.
    """
    totals = dict(
        daily.groupBy(F.datediff("order_date", F.lit(start_date)))
        .sum(measure)
        .collect()
    )
    intervals = [
        range(sale_day, next_sale_day)
        for sale_day, next_sale_day in pairwise([*sorted(totals), 0])
    ]
    history_days = pd.Index(
        [
            day
            for interval in intervals
            if len(interval) <= _LEVEL_DAYS
            for day in interval
        ]
        or [-1]
    )
    sales = pd.Series(
        [totals.get(day, 0) for day in history_days], history_days, dtype=float
    )

    rolling_median = sales.rolling(29, center=True, min_periods=1).median()
    is_outlier = sales > _OUTLIER_FACTOR * (rolling_median + _SHOP_PRIOR)
    outlier_factors = {
        -day: factor for day, factor in (rolling_median / sales)[is_outlier].items()
    }
    sales = sales.mask(is_outlier, rolling_median)

    by_weekday = sales.groupby((history_days + start_date.weekday()) % 7)
    weekday_factors = (by_weekday.sum() + _SHOP_PRIOR) / (
        by_weekday.size() * sales.mean() + _SHOP_PRIOR
    )
    weekday_factors = weekday_factors.reindex(range(7), fill_value=1.0).to_numpy()
    aligned_weekday_factors = np.roll(weekday_factors, -start_date.weekday())

    recent_sales = sales[history_days >= -_LEVEL_DAYS]
    level_days = max(1, len(recent_sales))
    years_back = []
    prior_year_sales = np.zeros(horizon)
    prior_year_levels = 0.0
    for years in range(1, min(start_date.year, 1 - history_days[0] // 365)):
        offsets = _prior_year_offsets(start_date, horizon, years)
        level_sales = sales.reindex(range(offsets[0] - level_days, offsets[0]))
        horizon_sales = sales.reindex(offsets)
        if not (level_sales.hasnans or horizon_sales.hasnans):
            years_back.append(years)
            prior_year_sales += (
                horizon_sales.to_numpy() / aligned_weekday_factors[offsets % 7]
            )
            prior_year_levels += level_sales.mean()
    seasonality = (prior_year_sales + _SHOP_PRIOR) / (prior_year_levels + _SHOP_PRIOR)
    forecast = (
        recent_sales.sum()
        / level_days
        * seasonality
        * aligned_weekday_factors[np.arange(horizon) % 7]
    )
    return ShopForecast(
        outlier_factors,
        level_days,
        years_back,
        weekday_factors.tolist(),
        seasonality.tolist(),
        forecast.tolist(),
    )


def _prior_year_offsets(start_date: date, horizon: int, years: int) -> np.ndarray:
    """Return the forecast dates shifted back by ``years``, as day offsets from ``start_date``.

    February 29 maps to February 28.
    """
    forecast_dates = (start_date + timedelta(offset) for offset in range(horizon))
    prior_dates = (
        date(day.year - years, day.month, min(day.day, 28 if day.month == 2 else 31))
        for day in forecast_dates
    )
    return np.array([(day - start_date).days for day in prior_dates])


def forecast_category_orders(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forecast daily orders per category from ``start_date`` through ``end_date``.

    Category seasonality is shrunk towards shop-wide seasonality, most strongly for low-volume categories.
    """
    horizon = (end_date - start_date).days + 1
    history = filter_not_null(orders, "category").where(
        F.col("order_date") < start_date
    )
    daily = distinct_orders(history, "category", "order_date").groupBy(
        "category", "order_date"
    )
    daily = checkpointed(daily.agg(F.count("*").alias("orders")))
    shop = fit_shop_forecast(daily, "orders", start_date, horizon)
    weekday_factors = F.lit(shop.weekdays)
    if shop.freak_days:
        outlier_factors = F.map_from_arrays(
            F.lit(list(shop.freak_days)), F.lit(list(shop.freak_days.values()))
        )
        factor = F.coalesce(
            outlier_factors[F.datediff(F.lit(start_date), "order_date")], F.lit(1.0)
        )
        daily = daily.withColumn("orders", F.col("orders") * factor)

    # `ahead` is an order date's offset in days from the start date, after shifting it forward by whole years.
    day_offset, years = F.col("ahead"), F.col("years")
    shifted = daily.withColumn(
        "years", F.explode(F.lit([0, *shop.years_back]))
    ).withColumn(
        "ahead", F.datediff(F.add_months("order_date", years * 12), F.lit(start_date))
    )
    level_contribution = F.when(
        day_offset.between(-shop.level_days, -1), F.col("orders") / shop.level_days
    )
    levels = shifted.groupBy("category").agg(
        sum_units(F.when(years == 0, level_contribution)).alias("level"),
        sum_units(F.when(years > 0, level_contribution)).alias("old_levels"),
    )
    prior_year_orders = (
        shifted.where(day_offset.between(0, horizon - 1))
        .groupBy("category", "ahead")
        .agg(
            F.sum(F.col("orders") / weekday_factors[F.weekday("order_date")]).alias(
                "same_dates"
            )
        )
    )

    forecast_date = F.date_add(F.lit(start_date), day_offset)
    seasonality = (
        F.coalesce("same_dates", F.lit(0)) + F.col("shop_season") * _CATEGORY_PRIOR
    ) / (F.col("old_levels") + _CATEGORY_PRIOR)
    return (
        levels.select(
            "*", F.posexplode(F.lit(shop.season)).alias("ahead", "shop_season")
        )
        .join(prior_year_orders, ["category", "ahead"], "left")
        .select(
            "category",
            forecast_date.alias("forecast_date"),
            (
                F.col("level") * seasonality * weekday_factors[F.weekday(forecast_date)]
            ).alias("forecast_orders"),
        )
    )


def forecast_product_demand(
    orders: DataFrame, start_date: date, horizon: int = 28
) -> DataFrame:
    """Return each product's units sold in the ``horizon`` days before ``start_date`` and its forecast for the next.

    Most products sell too rarely to model individually, so the forecast is top-down: the shop-wide total is
    allocated by each product's recency-weighted share of orders.
    """
    daily = stored(
        daily_demand(orders.where(F.col("order_date") < start_date)), "daily-demand"
    )
    shop_units = sum(fit_shop_forecast(daily, "units", start_date, horizon).days)

    age_days = F.datediff(F.lit(start_date), "order_date")
    # The floor keeps the weight of very old orders above zero.
    weight = F.greatest(F.pow(F.lit(0.5), age_days / _HALF_LIFE_DAYS), F.lit(1e-9))
    total_weighted_orders, shop_order_size = daily.agg(
        F.sum(F.col("order_count") * weight),
        F.try_divide(F.sum("units"), F.sum("order_count")),
    ).first()
    order_size = (F.sum("units") + F.lit(shop_order_size) * _ORDER_SIZE_PRIOR) / (
        F.sum("order_count") + _ORDER_SIZE_PRIOR
    )
    order_share = F.sum(F.col("order_count") * weight) / total_weighted_orders
    return daily.groupBy("product_id").agg(
        sum_units(F.when(age_days <= horizon, F.col("units"))).alias("recent_units"),
        (order_share * shop_units * order_size / shop_order_size).alias(
            "forecast_units"
        ),
    )
