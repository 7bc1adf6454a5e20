"""Typed access to the model's tables.

Every table is read with a declared schema, never an inferred one, so a job
fails fast when an export changes shape and Parquet can prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_S, _L, _D = T.ShortType(), T.LongType(), T.DateType()
_STR, _B, _TS = T.StringType(), T.BooleanType(), T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "payment_methods": _schema(("method_id", _S), ("method_name", _STR), ("is_enabled", _B)),
    "markets": _schema(("market_id", _S), ("country", _STR), ("country_code", _STR), ("currency", _STR)),
    "plans": _schema(("plan_id", _S), ("plan_name", _STR), ("trial_days", _S), ("max_sessions", _S)),
    "plan_prices": _schema(("plan_id", _S), ("market_id", _S), ("price", MONEY)),
    "customers": _schema(("customer_id", _L), ("email", _STR), ("signup_date", _D),
                         ("market_id", _S), ("age", _S)),
    "subscriptions": _schema(("subscription_id", _L), ("customer_id", _L), ("plan_id", _S),
                             ("start_date", _D), ("end_date", _D), ("status", _STR)),
    "payments": _schema(("payment_id", _L), ("subscription_id", _L), ("method_id", _S),
                        ("currency", _STR), ("amount", MONEY), ("payment_date", _D), ("status", _STR)),
    "sessions": _schema(("session_id", _L), ("customer_id", _L), ("subscription_id", _L),
                        ("started_at", _TS), ("ended_at", _TS), ("ip_address", _STR),
                        ("device", _STR), ("is_active", _B)),
    "activity": _schema(("activity_id", _L), ("customer_id", _L), ("activity_date", _D),
                        ("minutes", _S), ("tracks", _S)),
    "activity_feed": _schema(("customer_id", _L), ("activity_date", _D), ("minutes", _S),
                             ("tracks", _S), ("received_at", _TS)),
    "risk_history": _schema(("report_id", _L), ("run_at", _TS), ("as_of", _D), ("customer_id", _L),
                            ("email", _STR), ("country", _STR), ("age", _S), ("plan_name", _STR),
                            ("start_date", _D), ("end_date", _D), ("days_active", T.IntegerType()),
                            ("avg_minutes", MONEY), ("failed_payments", _L),
                            ("risk_score", T.IntegerType()), ("risk_tier", _STR), ("reasons", _STR)),
}

# The nine base tables of the model, in the order reports list them.
BASE_TABLES = ["payment_methods", "markets", "plans", "plan_prices", "customers",
               "subscriptions", "payments", "sessions", "activity"]

# The four fixed-size dimension tables.  They hold a handful of rows each, so
# joins against them are broadcast once their size has been checked.
CATALOGS = ("payment_methods", "markets", "plans", "plan_prices")
CATALOG_BROADCAST_MAX_ROWS = 100_000

# Column defaults applied by ``conform`` when a delivery omits a column.
DEFAULTS: dict[str, dict[str, object]] = {
    "payment_methods": {"is_enabled": True},
    "plans": {"trial_days": 0, "max_sessions": 1},
    "subscriptions": {"status": "active"},
    "payments": {"status": "succeeded"},
    "sessions": {"is_active": True},
    "activity": {"minutes": 0, "tracks": 0},
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of the model with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Read a table that a job keeps for itself; before its first write it is empty."""
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a delivery to the table's types and add omitted columns.

    A column missing from the delivery takes the table's default (or NULL when
    it has none); a NULL present in the delivery stays NULL.  Extra columns are
    dropped, and the result has the table's column order.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in SCHEMAS[name].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = DEFAULTS.get(name, {}).get(field.name)
            cols.append(F.lit(default).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Dataset:
    """The tables of one deployment, loaded lazily by name.

    ``Dataset(spark, root)`` reads ``<root>/<table>.parquet``;
    ``Dataset.of(spark, customers=df, ...)`` wraps frames already in hand.
    Catalog tables come back with a broadcast hint once their row count has
    been checked against ``CATALOG_BROADCAST_MAX_ROWS``; beyond that they join
    by shuffle like any other table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._small: dict[str, bool] = {}

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Dataset":
        return cls(spark, None, {k: conform(v, k) for k, v in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                self._frames[name] = load_table(self.spark, self.root, name)
        return self._frames[name]

    def is_small(self, name: str) -> bool:
        """Whether catalog ``name`` holds at most ``CATALOG_BROADCAST_MAX_ROWS`` rows (checked once)."""
        if name not in self._small:
            df = self.table(name)
            self._small[name] = df.limit(CATALOG_BROADCAST_MAX_ROWS + 1).count() <= CATALOG_BROADCAST_MAX_ROWS
        return self._small[name]

    def catalog(self, name: str) -> DataFrame:
        """A catalog table, broadcast when its checked size allows it."""
        return self.small_side(name, self.table(name))

    def small_side(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, derived from catalog ``name`` and no larger, broadcast when the catalog is small."""
        return F.broadcast(df) if self.is_small(name) else df

    def with_table(self, name: str, df: DataFrame) -> "Dataset":
        frames = dict(self._frames)
        frames[name] = df
        return Dataset(self.spark, self.root, frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
