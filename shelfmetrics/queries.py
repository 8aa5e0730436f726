"""Named queries over a table-set folder.

Each function takes a session and the folder holding the retail tables
(``sales_txn``, ``inventory_snap``, ``stores``, ``products``,
``calendar_days``, ``landing_files`` as Parquet) and returns a DataFrame.
Jobs that publish files write below a fresh folder of the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they read back.
Default parameters (dates, country, thresholds) are module constants.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.operators import approx, baskets, calendar as CAL, daily, dimensions as D, history, quality, reports
from shelfmetrics.operators import models, reconciliation, snapshots, stock_planning, transfers, weekly
from shelfmetrics.plans import arrival_check, catalog, change_feed, export, load, merge, reconcile, versions, weekly_job
from shelfmetrics.schemas import INVENTORY, PRODUCT, STORE
from shelfmetrics.session import materialize, work_dir
from shelfmetrics.sources import tables as T
from shelfmetrics.sources.csv import read_csv, write_csv
from shelfmetrics.sources.parquet import read_partitioned, write_partitioned
from shelfmetrics.streaming import daily_store_sales, stockout_alerts

# Default parameters of the parameterised queries.
AS_OF = "2023-06-30"
ARRIVAL_CHECK_DATE = "2023-03-15"
SLICE_FROM, SLICE_TO, SLICE_COUNTRY = "2022-03-01", "2022-08-31", "CA"
MERGE_T0, MERGE_T1 = "2023-06-14", "2023-06-28"
MIN_PAIR_COUNT = 20
SAMPLE_FRACTION, SAMPLE_SEED = 0.01, 42
EXPORT_TZ = "America/Edmonton"
MAX_EXPORT_BYTES = 107_772_160
RUN_PARTITIONS = {"weekly_fact": "yr_wk_num", "store_dim": "market_key", "product_dim": "category_key", "calendar_dim": "year_num"}


def _daily(spark: SparkSession, sf_dir: str):
    ds = daily.daily_sales(T.sales(spark, sf_dir))
    di = daily.daily_inventory(T.inventory(spark, sf_dir))
    return ds, di, daily.daily_fact(ds, di)


def _weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weekly.weekly_fact(T.sales(spark, sf_dir), T.inventory(spark, sf_dir), T.calendar(spark, sf_dir))


def _calendar_end(spark: SparkSession, sf_dir: str):
    return T.calendar(spark, sf_dir).agg(F.max("cal_dt")).first()[0]


def publish_batch(spark: SparkSession, sf_dir: str, name: str) -> weekly_job.Published:
    """Export one snapshot of the whole tables and run the weekly job on it."""
    root = work_dir(spark, name)
    as_of = _calendar_end(spark, sf_dir)
    export.export_snapshot(spark, T.source_tables(spark, sf_dir), f"{root}/landing", as_of, whole=True)
    manifest = export.snapshot_manifest(f"{root}/landing", as_of)
    return weekly_job.run_batch(spark, manifest, f"{root}/published")


# The weekly job and its staging tables.

def weekly_inventory_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    return publish_batch(spark, sf_dir, "weekly_inventory_fact").read(spark, "weekly_fact")


def run_request(spark: SparkSession, sf_dir: str, root: str) -> weekly_job.RunRequest:
    """Export the tables below ``root`` and ask for outputs there, partitioned by numbers of weeks, markets, categories and years."""
    as_of = _calendar_end(spark, sf_dir)
    export.export_snapshot(spark, T.source_tables(spark, sf_dir), f"{root}/landing", as_of, whole=True)
    folders = {name: f"{root}/{name}" for name in weekly_job.OUTPUTS}
    return weekly_job.RunRequest(export.snapshot_manifest(f"{root}/landing", as_of), folders, RUN_PARTITIONS, f"{root}/{weekly_job.REPORT_FOLDER}")


def configured_weekly_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The weekly job run from one request; returns what each output's folder holds."""
    request = run_request(spark, sf_dir, work_dir(spark, "configured_run"))
    return weekly_job.partition_report(spark, weekly_job.run_request(spark, request))


def weekly_fact_computed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The weekly fact computed straight from the Parquet tables, without publishing."""
    return _weekly(spark, sf_dir)


def daily_sales_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily.daily_sales(T.sales(spark, sf_dir))


def daily_inventory_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily.daily_inventory(T.inventory(spark, sf_dir))


def daily_fact_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _daily(spark, sf_dir)[2]


def low_stock_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily.low_stock_days(_daily(spark, sf_dir)[2])


def stock_on_hand_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily.stock_on_hand_value(_daily(spark, sf_dir)[2])


def week_end_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CAL.week_end_dates(T.calendar(spark, sf_dir))


def days_with_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CAL.days_with_week(_daily(spark, sf_dir)[2], T.calendar(spark, sf_dir)).select(
        "cal_dt", "store_key", "prod_key", "yr_wk_num", "week_end_dt"
    )


def sales_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return snapshots.sales_as_of(T.sales(spark, sf_dir), AS_OF)


def inventory_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return snapshots.inventory_as_of(T.inventory(spark, sf_dir), AS_OF)


def weekly_fact_with_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.with_dimensions(_weekly(spark, sf_dir), T.stores(spark, sf_dir), T.products(spark, sf_dir), T.calendar(spark, sf_dir))


# Published dimensions, sinks and sources.

def _publish_and_read(spark: SparkSession, df: DataFrame, name: str, by: str, small_folders: bool = False) -> DataFrame:
    path = work_dir(spark, name)
    schema = df.schema
    write_partitioned(df, path, by, small_folders)
    return read_partitioned(spark, path, schema, by)


def store_dimension_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _publish_and_read(spark, D.store_dim(T.stores(spark, sf_dir)), "store_dim", "cntry_cd")


def product_dimension_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _publish_and_read(spark, D.product_dim(T.products(spark, sf_dir)), "product_dim", "prod_name", small_folders=True)


def calendar_dimension_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _publish_and_read(spark, D.calendar_dim(T.calendar(spark, sf_dir)), "calendar_dim", "week_num")


def partitioned_parquet_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    inv = T.inventory(spark, sf_dir).select(*[F.col(f.name).cast(f.dataType) for f in INVENTORY.fields])
    return _publish_and_read(spark, inv, "inventory_by_day", "cal_dt")


def csv_snapshot_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = work_dir(spark, "products_csv")
    write_csv(T.products(spark, sf_dir), path)
    return read_csv(spark, path, PRODUCT)


def typed_csv_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_dir(spark, "store_snapshot")
    as_of = _calendar_end(spark, sf_dir)
    file_name = f"store_{as_of.isoformat()}.csv"
    export.publish_file(spark, export.snapshot_rows(T.source_tables(spark, sf_dir), as_of)["store"], root, file_name)
    return read_csv(spark, f"{root}/{file_name}", STORE)


def snapshot_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    return export.export_snapshot(spark, T.source_tables(spark, sf_dir), work_dir(spark, "landing"), AS_OF)


def size_capped_snapshot_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All rows up to the calendar's end as CSV files that a receiver with a size limit takes."""
    return export.export_size_capped(spark, T.source_tables(spark, sf_dir), work_dir(spark, "capped_landing"), _calendar_end(spark, sf_dir), MAX_EXPORT_BYTES)


def raw_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_dir(spark, "raw_load")
    as_of = _calendar_end(spark, sf_dir)
    export.export_snapshot(spark, T.source_tables(spark, sf_dir), f"{root}/landing", as_of)
    return load.raw_table_load(spark, export.snapshot_manifest(f"{root}/landing", as_of), f"{root}/tables")


def session_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    views = catalog.register_session_views(spark, T.source_tables(spark, sf_dir))
    return catalog.view_row_counts(spark, list(views))


def published_output_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    published = publish_batch(spark, sf_dir, "published_output_catalog")
    names = catalog.catalog_outputs(spark, published, prefix="published_")
    return catalog.output_catalog_report(spark, published, names)


ANALYST_SQL = """
SELECT f.cal_dt, s.cntry_cd, p.category_name,
       SUM(f.total_sales_amt) AS revenue,
       SUM(f.total_sales_qty) AS units,
       SUM(f.no_stock_impact) AS revenue_on_out_of_stock_days
FROM published_weekly_fact f
LEFT JOIN (SELECT DISTINCT store_key, cntry_cd FROM published_store_dim) s ON f.store_key = s.store_key
LEFT JOIN (SELECT DISTINCT prod_key, category_name FROM published_product_dim) p ON f.prod_key = p.prod_key
WHERE f.cal_dt BETWEEN :from_dt AND :to_dt
GROUP BY f.cal_dt, s.cntry_cd, p.category_name
"""


def analyst_sql_on_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    published = publish_batch(spark, sf_dir, "analyst_sql")
    catalog.catalog_outputs(spark, published, prefix="published_")
    return catalog.query_outputs(
        spark, ANALYST_SQL, {"from_dt": dt.date.fromisoformat(SLICE_FROM), "to_dt": dt.date.fromisoformat(SLICE_TO)}
    )


def published_fact_date_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    published = publish_batch(spark, sf_dir, "fact_date_slice")
    return catalog.fact_date_slice(
        published.read(spark, "weekly_fact"), published.read(spark, "store_dim"), SLICE_FROM, SLICE_TO, SLICE_COUNTRY
    )


def weekly_fact_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_dir(spark, "incremental_merge")
    base = T.source_tables(spark, sf_dir)

    def cut_off(day: str) -> dict[str, DataFrame]:
        return {
            **base,
            "sales": snapshots.sales_as_of(base["sales"], day),
            "inventory": snapshots.inventory_as_of(base["inventory"], day),
        }

    before = cut_off(MERGE_T0)
    first = weekly.weekly_fact(before["sales"], before["inventory"], base["calendar"])
    published = versions.commit(spark, root, MERGE_T0, {"weekly_fact": versions.write_output(root, "weekly_fact", first, "cal_dt")})
    versions.switch(spark, root, published.number)
    merged = merge.merge_weekly_fact(spark, cut_off(MERGE_T1), root, MERGE_T0, MERGE_T1)
    return versions.read(spark, root, merged, "weekly_fact").select(
        "yr_wk_num", "cal_dt", "store_key", "prod_key", "total_sales_qty", "total_sales_amt",
        "eow_stock_on_hand_qty", "no_stock_instances", "weeks_of_supply",
    )


def published_version_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every dated export as one version, withdraw the newest, and report what all versions hold."""
    root = work_dir(spark, "versions")
    for day in T.export_dates(spark, sf_dir):
        try:
            versions.publish_batch(spark, root, day.isoformat(), T.dated_tables(spark, sf_dir, day))
        except weekly_job.UnfitSnapshot as refusal:
            logging.getLogger(__name__).warning("the export of %s makes no version: %s", day, refusal)
    seen = versions.roll_back(spark, root)
    counts = [
        versions.read(spark, root, v, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(v.label).cast("date").alias("batch_dt"), F.lit(name).alias("table_name"), "row_count", F.lit(v == seen).alias("current")
        )
        for v in versions.versions(spark, root) for name in weekly_job.OUTPUTS
    ]
    return reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame([], "batch_dt date, table_name string, row_count bigint, current boolean")


def weekly_fact_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the weekly fact up to date export by export, and return the rows that each one changed."""
    root = work_dir(spark, "change_feed")
    for day in T.export_dates(spark, sf_dir, T.DATED[:2]):
        dated = T.dated_tables(spark, sf_dir, day)
        try:
            change_feed.take_export(spark, root, day.isoformat(), dated["sales"], dated["inventory"], dated["calendar"])
        except weekly_job.UnfitSnapshot as refusal:
            logging.getLogger(__name__).warning("the export of %s is skipped: %s", day, refusal)
    return change_feed.measures_changed(spark, root)


def published_output_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns of all tables below a folder of published outputs, found and registered from its path alone."""
    root = work_dir(spark, "discovery")
    weekly_job.run_weekly_job(spark, T.source_tables(spark, sf_dir), root)
    found = catalog.discover_outputs(spark, root)
    return catalog.column_report(spark, found, catalog.catalog_outputs(spark, found, prefix="discovered_"))


# Arrivals in the landing area.


# Data quality.

def duplicate_sales_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.duplicate_sales_lines(T.sales(spark, sf_dir))


def orphan_sales_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.orphan_sales_keys(T.sales(spark, sf_dir), T.stores(spark, sf_dir), T.products(spark, sf_dir))


def out_of_calendar_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.out_of_calendar_sales(T.sales(spark, sf_dir), T.calendar(spark, sf_dir))


def inventory_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.inventory_key_conflicts(T.inventory(spark, sf_dir))


def calendar_integrity_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CAL.calendar_integrity(T.calendar(spark, sf_dir))


def sales_amount_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.sales_amount_consistency(T.sales(spark, sf_dir))


def late_sales_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines posted after their week was published; the lines themselves are written as a table first."""
    late = reconciliation.late_sales_lines(T.sales(spark, sf_dir), T.postings(spark, sf_dir), T.calendar(spark, sf_dir))
    return reconciliation.late_sales_by_week(materialize(late, "late_sales_lines"))


def source_to_fact_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every source row's outcome, checked against the published weekly fact where the job can run."""
    outcomes = reconciliation.source_outcomes(T.sales(spark, sf_dir), T.inventory(spark, sf_dir), T.calendar(spark, sf_dir))
    outcomes = materialize(outcomes, "source_outcomes")
    try:
        published = publish_batch(spark, sf_dir, "reconciliation")
    except weekly_job.UnfitSnapshot as refusal:
        logging.getLogger(__name__).warning("nothing is published to compare with: %s", refusal)
    else:
        reconcile.check_published(outcomes, published.read(spark, "weekly_fact"))
    return outcomes


# Stock planning.

def replenishment_order_proposal(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stock_planning.order_proposal(T.inventory(spark, sf_dir), T.sales(spark, sf_dir), T.products(spark, sf_dir))


def stock_transfer_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return transfers.transfer_sources(T.inventory(spark, sf_dir), T.stores(spark, sf_dir))


def weekly_stock_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stock_planning.weekly_stock_ledger(T.inventory(spark, sf_dir), T.sales(spark, sf_dir), T.calendar(spark, sf_dir))


# Item histories.

def inventory_snapshot_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.inventory_snapshot_gaps(T.inventory(spark, sf_dir), T.calendar(spark, sf_dir))


def stockout_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.stockout_streaks(daily_inventory_stage(spark, sf_dir))


def dead_stock_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    ds, di, _ = _daily(spark, sf_dir)
    return history.dead_stock_pairs(ds, di, T.calendar(spark, sf_dir))


def sales_without_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    ds, di, _ = _daily(spark, sf_dir)
    return history.sales_without_snapshot(ds, di)


def stock_carry_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    ds, di, _ = _daily(spark, sf_dir)
    return history.stock_carry_forward(ds, di, T.sales(spark, sf_dir).count() + T.inventory(spark, sf_dir).count())


def daily_sales_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.daily_sales_anomalies(T.sales(spark, sf_dir))


# Reports.

def waste_by_category_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.waste_by_category_month(T.inventory(spark, sf_dir), T.products(spark, sf_dir), T.calendar(spark, sf_dir))


def margin_by_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.margin_by_brand(T.sales(spark, sf_dir), T.products(spark, sf_dir), T.calendar(spark, sf_dir))


def discount_depth_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.discount_depth_by_category(T.sales(spark, sf_dir), T.products(spark, sf_dir), T.calendar(spark, sf_dir))


def return_rate_by_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.return_rate_by_store(T.sales(spark, sf_dir), T.calendar(spark, sf_dir))


def basket_size_by_store_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.basket_size_by_store_day(T.sales(spark, sf_dir))


def hourly_sales_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.hourly_sales_profile(T.sales(spark, sf_dir), T.calendar(spark, sf_dir))


def monthly_store_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.monthly_store_sales(T.sales(spark, sf_dir), T.calendar(spark, sf_dir))


def quarterly_country_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.quarterly_country_sales_rollup(T.sales(spark, sf_dir), T.calendar(spark, sf_dir), T.stores(spark, sf_dir))


def daily_store_stock_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.daily_store_stock_position(daily_inventory_stage(spark, sf_dir))


def promotion_uplift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.promotion_uplift(_daily(spark, sf_dir)[2], T.inventory(spark, sf_dir))


def inventory_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.inventory_turnover(_daily(spark, sf_dir)[2], T.calendar(spark, sf_dir))


def abc_product_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.abc_product_classification(T.sales(spark, sf_dir), T.calendar(spark, sf_dir))


def sell_through_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.sell_through_rate(_weekly(spark, sf_dir))


def weekly_sales_by_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.weekly_sales_by_market(_weekly(spark, sf_dir), T.stores(spark, sf_dir))


def weekly_category_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.weekly_category_sales(_weekly(spark, sf_dir), T.products(spark, sf_dir))


def top_products_per_store_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.top_products_per_store_week(_weekly(spark, sf_dir))


def store_week_over_week_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.store_week_over_week_growth(_weekly(spark, sf_dir), T.calendar(spark, sf_dir))


def product_moving_average_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.product_moving_average_units(_weekly(spark, sf_dir), T.calendar(spark, sf_dir))


def year_to_date_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.year_to_date_sales(_weekly(spark, sf_dir))


def stockout_lost_sales_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.stockout_lost_sales_ranking(_weekly(spark, sf_dir))


def store_rank_within_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.store_rank_within_market(_weekly(spark, sf_dir), T.stores(spark, sf_dir))


# Sketches and samples.

def approx_distinct_products_per_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_distinct_products_per_store(T.sales(spark, sf_dir), T.calendar(spark, sf_dir))


def approx_basket_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_basket_value_quantiles(T.sales(spark, sf_dir))


def approx_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_top_products(T.sales(spark, sf_dir))


def stratified_sales_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.stratified_sales_sample(T.sales(spark, sf_dir), SAMPLE_FRACTION, SAMPLE_SEED)


# Market baskets.

def frequent_product_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return baskets.frequent_product_pairs(T.sales(spark, sf_dir), MIN_PAIR_COUNT)


def product_affinity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return baskets.product_affinity_groups(frequent_product_pairs(spark, sf_dir))


# Streams.

def streaming_daily_store_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_dir(spark, "daily_store_sales")
    daily_store_sales.run(spark, T.stream_source(spark, sf_dir, T.SALES), f"{root}/totals", f"{root}/checkpoint")
    return daily_store_sales.current_totals(spark, f"{root}/totals")


def streaming_stockout_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_dir(spark, "stockout_alerts")
    stockout_alerts.run(spark, T.stream_source(spark, sf_dir, T.INVENTORY), f"{root}/alerts", f"{root}/checkpoint")
    return stockout_alerts.current_alerts(spark, f"{root}/alerts")


# Models.

def demand_forecast_next_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.demand_forecast(_weekly(spark, sf_dir), T.calendar(spark, sf_dir))


def stockout_risk_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    ds, di, _ = _daily(spark, sf_dir)
    return models.stockout_risk(di, ds, T.inventory(spark, sf_dir), T.calendar(spark, sf_dir))


def price_elasticity_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.price_elasticity(T.sales(spark, sf_dir))


def product_clusters_by_sales_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.product_clusters(T.sales(spark, sf_dir), T.calendar(spark, sf_dir))


def stock_cover_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.stock_cover_days(_daily(spark, sf_dir)[2])


def weekly_region_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.weekly_region_rollup(_weekly(spark, sf_dir), T.stores(spark, sf_dir))


def category_share_of_store_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.category_share_of_store_week(_weekly(spark, sf_dir), T.products(spark, sf_dir))


def replenishment_lead_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.replenishment_lead_time(daily_inventory_stage(spark, sf_dir))


def promotion_stockout_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.promotion_stockout_risk(T.inventory(spark, sf_dir), T.products(spark, sf_dir), T.calendar(spark, sf_dir))
