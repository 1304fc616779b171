"""Daily jobs that fully rebuild or incrementally refresh the star schema.

Every stage overwrites its output, so an interrupted job is safe to rerun. A stage that exhausts
its retries fails the job, and its downstream stages do not run.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.models import (
    DIMENSION_CHAINS,
    FACTS,
    STAR_TABLES,
    GeneratedStar,
    NaturalStar,
)
from starmart.models.calendar import DATE_RANGE_COLUMNS
from starmart.operators import union_all
from starmart.parallel import parallel_map
from starmart.plans.incremental import (
    LOOKBACK_DAYS,
    refresh_sales_fact,
    store_sales_fact,
)
from starmart.plans.landing import land_tables, land_tables_in_bulk
from starmart.plans.stages import RETRY_ONCE, RETRY_TWICE, Retry
from starmart.scratch import releasing_pins
from starmart.sources import Schema, Store, Tables, Warehouse

_AMOUNT_COLUMNS = {"fact_sales": "total_line_amount", "fact_payments": "amount"}
_DATE_KEYS = {
    "dim_date": "date_key",
    "fact_sales": "order_date_key",
    "fact_payments": "payment_date_key",
}


def build_star_elt(
    source: Tables,
    target: Warehouse,
    retry: Retry = RETRY_ONCE,
    daily_partitions: bool = False,
) -> None:
    """Land the source tables unchanged, then rebuild the natural-key star schema from them."""
    land_tables(source, target.landing, retry=retry)
    publish_natural_star(
        target.landing, target.star, STAR_TABLES, retry, daily_partitions
    )


def build_star_bulk(
    source: Tables,
    staging_folder: str,
    target: Warehouse,
    retry: Retry = RETRY_ONCE,
    daily_partitions: bool = False,
) -> None:
    """Bulk load the source tables via delimited files, then rebuild the natural-key star schema."""
    land_tables_in_bulk(source, staging_folder, target.landing, retry=retry)
    publish_natural_star(
        target.landing, target.star, STAR_TABLES, retry, daily_partitions
    )


def refresh_star(
    source: Tables,
    target: Warehouse,
    retry: Retry = RETRY_ONCE,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Land the source tables and rebuild the star schema, refreshing sales incrementally."""
    landing, star = target.landing, target.star
    land_tables(source, landing, retry=retry)
    payments_version = star.version("fact_payments")
    tables_to_rebuild = [table for table in STAR_TABLES if table != "fact_sales"]
    publish_natural_star(
        landing,
        star,
        tables_to_rebuild,
        retry,
        bool(payments_version and payments_version.partition_by),
    )
    refresh = partial(
        refresh_sales_fact, landing, star, "fact_sales", lookback_days, star
    )
    retry.run("Refreshing fact_sales", refresh)


def publish_natural_star(
    landing: Schema,
    target: Schema,
    tables: Collection[str] = STAR_TABLES,
    retry: Retry = RETRY_ONCE,
    daily_partitions: bool = False,
) -> None:
    """Publish the date range view and rebuild ``tables`` from the landing tables.

    By default, sales are partitioned by ``order_month``. With ``daily_partitions``, sales are
    partitioned by ``order_day`` and payments by their date key. Use this when daily volume is high
    enough to produce large files.
    """
    star = NaturalStar(landing, stored=target)
    date_range_sql = (
        f"SELECT {', '.join(DATE_RANGE_COLUMNS)} FROM {landing.qualified('raw_orders')}"
    )

    def rebuild_table(table: str) -> None:
        if table == "fact_sales":
            period = "order_day" if daily_partitions else "order_month"
            store_sales_fact(star, target, table, period)
        else:
            partition_by = (
                _DATE_KEYS[table] if daily_partitions and table in FACTS else None
            )
            target.materialize_table(table, star.compute(table), partition_by)

    retry.run(
        "The date range",
        lambda: target.materialize_view("stg_date_range", date_range_sql),
    )
    _load_dimensions_then_facts(target.spark, rebuild_table, tables, retry)


def build_star_etl(
    source: Tables,
    target: Store,
    tables: Collection[str] = STAR_TABLES,
    retry: Retry = RETRY_TWICE,
) -> None:
    """Build the surrogate-key star schema directly from the source, in a schema or a database.

    Each table is truncated and reloaded, preserving its definition. Foreign keys are looked up in
    the stored dimensions.
    """
    star = GeneratedStar(source, stored=target)

    def truncate_and_load(table: str) -> None:
        with releasing_pins():
            df = star.compute(table)
            target.create_table(table, df.schema.toNullable().toDDL())
            target.truncate_load(table, df)

    _load_dimensions_then_facts(target.spark, truncate_and_load, tables, retry)


def star_summary(star: Tables) -> DataFrame:
    """Return ``row_count`` per table, with ``distinct_keys`` for dimensions and totals for facts."""
    return union_all([_summarize_table(table, star[table]) for table in STAR_TABLES])


def daily_summary(star: Tables) -> DataFrame:
    """Return ``row_count`` and ``amount_total`` per date key for ``dim_date`` and both facts."""
    table_dfs = [
        star[table].select(
            F.lit(table).alias("table_name"),
            F.col(date_key).alias("date_key"),
            F.expr(_AMOUNT_COLUMNS.get(table, "double(NULL)")).alias("amount"),
        )
        for table, date_key in _DATE_KEYS.items()
    ]
    aggregations = F.count("*").alias("row_count"), F.sum("amount").alias(
        "amount_total"
    )
    return union_all(table_dfs).groupBy("table_name", "date_key").agg(*aggregations)


def _load_dimensions_then_facts(
    spark: SparkSession,
    load_table: Callable[[str], None],
    tables: Collection[str],
    retry: Retry,
) -> None:
    if unknown_tables := set(tables) - set(STAR_TABLES):
        raise ValueError(f"The star has no tables {', '.join(sorted(unknown_tables))}.")

    def load_sequentially(chain: Collection[str]) -> None:
        for table in chain:
            if table in tables:
                retry.run(f"Loading {table}", partial(load_table, table))

    parallel_map(spark, load_sequentially, DIMENSION_CHAINS)
    parallel_map(spark, load_sequentially, [[fact] for fact in FACTS])


def _summarize_table(table: str, df: DataFrame) -> DataFrame:
    is_fact = table in FACTS
    dimension_key = f"{table.removeprefix('dim_')}_key"
    distinct_keys = F.lit(None) if is_fact else F.count_distinct(dimension_key)
    amount_total = F.sum(_AMOUNT_COLUMNS[table]) if is_fact else F.lit(None)
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        distinct_keys.cast("bigint").alias("distinct_keys"),
        amount_total.cast("double").alias("amount_total"),
    )
