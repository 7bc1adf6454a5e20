"""Seed catalogs: payment methods, markets, plans and local prices as literal rows.

These are the starting dimension rows of a new deployment (a live
deployment keeps its own catalog tables).  They are tiny, fixed relations
and are broadcast wherever they are joined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from encore.sources.tables import SCHEMAS

# Payment methods 1-5, all enabled.
PAYMENT_METHODS = [(1, "Card", True), (2, "PayPal", True), (3, "Yape", True), (4, "Plin", True),
                   (5, "Transfer", True)]

# Markets: id, country, ISO country code, ISO currency code.
MARKETS = [(1, "United States", "US", "USD"), (2, "Spain", "ES", "EUR"), (3, "Mexico", "MX", "MXN"),
           (4, "Peru", "PE", "PEN"), (5, "Colombia", "CO", "COP"), (6, "Argentina", "AR", "ARS")]

# Plans: id, name, trial days, concurrent sessions.
PLANS = [(1, "Premium Student", 0, 1), (2, "Premium Individual", 0, 1), (3, "Premium Duo", 0, 2),
         (4, "Premium Family", 0, 4), (5, "Premium Annual", 0, 1)]

# Local list prices per plan, in market order 1-6 (USD, EUR, MXN, PEN, COP, ARS).
PRICES = {
    1: ["5.99", "4.99", "59.00", "8.90", "6400.00", "799.00"],
    2: ["10.99", "9.99", "119.00", "16.90", "12900.00", "1800.00"],
    3: ["14.99", "12.99", "159.00", "24.90", "17900.00", "2500.00"],
    4: ["16.99", "14.99", "189.00", "29.90", "21900.00", "3200.00"],
    5: ["99.99", "89.99", "999.00", "149.00", "99900.00", "14900.00"],
}


def catalogs(spark: SparkSession) -> dict[str, DataFrame]:
    """The four seed catalogs as DataFrames with the model's schemas."""
    prices = [(plan, market, Decimal(p)) for plan, row in PRICES.items() for market, p in enumerate(row, start=1)]
    rows = {"payment_methods": PAYMENT_METHODS, "markets": MARKETS, "plans": PLANS, "plan_prices": prices}
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
