"""Jobs that write tables: planning run, master-data refresh, buy list, ingest.

Each job takes a session, the folder holding the raw tables and an output
folder (a fresh folder below the shared checkpoint root when omitted), writes
its tables there and returns a DataFrame read back from what it wrote, so the
result always reflects the stored tables.  Table writes replace the old table
unless the job is an append or a keyed merge.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.parsing import is_csv_file
from shelfcast.operators import backtest as BT
from shelfcast.operators import demand as D
from shelfcast.operators import demand_models as DM
from shelfcast.operators import features as FE
from shelfcast.operators import forecast as FC
from shelfcast.operators import master_data as M
from shelfcast.operators import orders as O
from shelfcast.operators import pages as PG
from shelfcast.operators import planning as PL
from shelfcast.plans import forecasting, planning
from shelfcast.plans.features import _candidates, backtest_rows
from shelfcast.plans.planning import offers_table, stock_table, summary_table, trend_table
from shelfcast.session import checkpoint_root, fresh_folder
from shelfcast.sources import csv_folders, jdbc_tables, order_history, sinks, snapshots, tables

log = logging.getLogger(__name__)

APPENDED_LINES = "appended_lines"


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return (out_dir or fresh_folder(spark, purpose)).rstrip("/")


def _report(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def _replaced(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and read it back."""
    sinks.replace_table(df, path)
    return df.sparkSession.read.parquet(path)


def _ranked(sourcing: DataFrame) -> DataFrame:
    return sourcing.orderBy("rank_no", "sku", "supplier_name", "trend_source")


def _write_plan(spark: SparkSession, stock: DataFrame, summary: DataFrame, offers: DataFrame, trends: DataFrame,
                out: str) -> list[tuple[str, int]]:
    """Replace the restock, sourcing and action tables; rows written per table.

    The action list is built from the two tables just written, so it matches
    them exactly and the restock and sourcing plans run once.
    """
    restock = PL.restock_report(PL.stock_coverage(stock, summary), offers)
    rows = [("restock_recommendations", sinks.replace_table(restock, f"{out}/restock_recommendations")),
            ("sourcing_recommendations", sinks.replace_table(_ranked(PL.sourcing_report(trends, offers)),
                                                             f"{out}/sourcing_recommendations"))]
    actions = PL.inventory_actions(*[spark.read.parquet(f"{out}/{name}") for name, _ in rows])
    return [*rows, ("final_inventory_actions", sinks.replace_table(actions, f"{out}/final_inventory_actions"))]


def daily_planning_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the restock, sourcing and action tables; report rows written per table."""
    out = _out(spark, out_dir, "daily-planning")
    return _report(spark, _write_plan(spark, stock_table(spark, data_dir), summary_table(spark, data_dir),
                                      offers_table(spark, data_dir), trend_table(spark, data_dir), out),
                   "table_name string, rows_written bigint")


def restock_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the table of restock recommendations and return it."""
    return _replaced(planning.restock_report(spark, data_dir), f"{_out(spark, out_dir, 'restock')}/restock_recommendations")


def sourcing_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the table of sourcing recommendations, stored by rank, and return it."""
    return _replaced(_ranked(planning.sourcing_report(spark, data_dir)),
                     f"{_out(spark, out_dir, 'sourcing')}/sourcing_recommendations")


def action_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the combined action table and return it."""
    return _replaced(planning.inventory_actions(spark, data_dir), f"{_out(spark, out_dir, 'actions')}/final_inventory_actions")


def supplier_master(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the typed supplier offer table and return it."""
    return _replaced(offers_table(spark, data_dir), f"{_out(spark, out_dir, 'master-data')}/supplier_master")


def stock_master(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the typed stock table and return it."""
    return _replaced(stock_table(spark, data_dir), f"{_out(spark, out_dir, 'master-data')}/my_stock")


def trend_master(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the typed trend table and return it."""
    return _replaced(trend_table(spark, data_dir), f"{_out(spark, out_dir, 'master-data')}/trend_data")


def supplier_purchase_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn low stock into orders to suppliers, the cheapest first; returns the stored orders.

    SKUs under 15 days of cover are brought to 30.  A second table, ``unmet_needs``,
    lists the SKUs whose suppliers cannot ship all that is needed.
    """
    out = _out(spark, out_dir, "purchase-orders")
    needs = _replaced(PL.restock_needs(stock_table(spark, data_dir), summary_table(spark, data_dir)), f"{out}/restock_needs")
    orders = _replaced(PL.purchase_orders(needs, offers_table(spark, data_dir)), f"{out}/purchase_orders")
    unmet = sinks.replace_table(PL.unmet_needs(needs, orders), f"{out}/unmet_needs")
    log.info("%d SKUs need more than their suppliers can ship", unmet)
    return orders


def stockout_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Project each SKU's stock over its 30-day forecast and name the day it runs out.

    Fails when no SKU has three selling days.
    """
    forecast = forecasting.sku_demand_forecast(spark, data_dir)
    return _replaced(PL.stockout_forecast(forecast, stock_table(spark, data_dir)),
                     f"{_out(spark, out_dir, 'stockout')}/stockout_forecast")


def _merged_events(spark: SparkSession, data_dir: str, history_dir: str) -> DataFrame:
    """Sales of the stored lines and of the extracted orders, which replace all stored lines with their ids."""
    order_history.merge_pages(spark, tables.order_pages(spark, data_dir), history_dir)
    extracted = order_history.newest_orders(spark, history_dir).select(F.col("o.id").alias("order_id"))
    kept = tables.order_lines(spark, data_dir).join(extracted, "order_id", "left_anti")
    return O.sales_events(kept).unionByName(O.sales_events(order_history.history_lines(spark, history_dir)))


def extract_to_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole planning run: merge extracted orders, load the CSV folders, rebuild the action list.

    Extracted orders go to the keyed history in ``out_dir`` and take the place of all
    stored lines with their ids, even where an order has lost its lines since.  Every
    table is replaced and runs are merged by key, so a second run changes nothing.
    """
    out = _out(spark, out_dir, "extract-to-actions")
    events = _merged_events(spark, data_dir, f"{out}/order_history")
    csv_folder_load(spark, data_dir, f"{out}/feeds")
    feeds = {folder: spark.read.parquet(f"{out}/feeds/{folder}") for folder in csv_folders.FOLDER_COLUMNS}
    offers = _replaced(M.supplier_offers(feeds["supplier_lists"]), f"{out}/supplier_master")
    stock = _replaced(M.stock_rows(feeds["my_stock"]), f"{out}/my_stock")
    trends = _replaced(M.trend_rows(feeds["trend_data"]), f"{out}/trend_data")
    _write_plan(spark, stock, D.sales_summary(D.daily_sales(events)), offers, trends, out)
    return spark.read.parquet(f"{out}/final_inventory_actions")


def plan_change_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the action list of a whole planning run and say how it differs from the one before.

    The lists are versions of one table: readers see the old or the new one whole, and older
    ones stay readable.  The first call in ``out_dir`` starts from the list of the stored tables.
    """
    out = _out(spark, out_dir, "plan-changes")
    lists = f"{out}/action_lists"
    if not snapshots.versions(spark, lists):
        snapshots.publish(spark, lists, {"actions": planning.inventory_actions(spark, data_dir)})
    snapshots.publish(spark, lists, {"actions": extract_to_actions(spark, data_dir, f"{out}/run")})
    old, new = [spark.read.parquet(f"{version}/actions") for version in snapshots.versions(spark, lists)[-2:]]
    return PL.plan_changes(old, new)


def overstock_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the table of SKUs with more stock than the buying rule asks for and return it."""
    return _replaced(planning.overstock_report(spark, data_dir), f"{_out(spark, out_dir, 'overstock')}/overstock")


def _refresh_master_tables(spark: SparkSession, supplier: DataFrame, stock: DataFrame,
                           trend: DataFrame, out: str) -> DataFrame:
    rows = []
    for table_name, feed, load in (("supplier_master", supplier, M.supplier_offers),
                                   ("my_stock", stock, M.stock_rows),
                                   ("trend_data", trend, M.trend_rows)):
        written = sinks.replace_table(load(feed), f"{out}/{table_name}")
        files = feed.where(is_csv_file("file_name")).select("file_name").distinct().count()
        rows.append((table_name, written, files))
    return _report(spark, rows, "table_name string, rows_written bigint, files bigint")


def master_data_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload supplier, stock and trend files into their tables; report rows and files."""
    return _refresh_master_tables(spark, tables.supplier_feed(spark, data_dir),
                                  tables.stock_counts(spark, data_dir),
                                  tables.trend_feed(spark, data_dir),
                                  _out(spark, out_dir, "master-data"))


def master_data_refresh_from_folders(spark: SparkSession, supplier_dir: str, stock_dir: str,
                                     trend_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same refresh, reading the three folders of CSV exports directly.

    Each folder's ``.csv`` files are bound by header name (see
    ``sources.csv_folders``); the tables written and the report are those of
    ``master_data_refresh``.
    """
    return _refresh_master_tables(spark, csv_folders.read_feed_folder(spark, supplier_dir, "supplier"),
                                  csv_folders.read_feed_folder(spark, stock_dir, "stock"),
                                  csv_folders.read_feed_folder(spark, trend_dir, "trend"),
                                  _out(spark, out_dir, "master-data"))


def csv_folder_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the stored feed files and replace the raw feed table of each folder."""
    out = _out(spark, out_dir, "feed-tables")
    files = tables.read_table(spark, data_dir, "feed_files")
    written = []
    for folder, columns in csv_folders.FOLDER_COLUMNS.items():
        rows = csv_folders.parse_feed_files(files.where(F.col("folder") == folder))
        written.append(_replaced(rows.select("folder", "file_name", *columns), f"{out}/{folder}"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), written).select(
        "folder", "file_name", *csv_folders.FEED_COLUMNS)


def forecast_buy_list(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      run_time: dt.datetime | None = None) -> DataFrame:
    """Per-SKU forecasts turned into a tagged buy list, saved as a table and as CSV.

    Fails when no SKU has three selling days.  All rows share one UTC run time.
    """
    out = _out(spark, out_dir, "buy-list")
    stamp = run_time or dt.datetime.now(dt.timezone.utc)
    cands, _ = _candidates(spark, data_dir)
    _, scored = forecasting.per_sku_scores(spark, data_dir)
    totals = FC.forecast_totals(FC.daily_forecast(scored))
    buy = (PL.buy_list(cands, totals)
           .withColumn("created_at", F.lit(stamp).cast("timestamp")))
    saved = sinks.replace_table(buy, f"{out}/smart_forecast_xgb")
    stored = spark.read.parquet(f"{out}/smart_forecast_xgb")
    sinks.replace_csv(stored, f"{out}/smart_forecast_xgb_csv")
    log.info("%d SKUs saved to the buy list", saved)
    return stored


def refresh_forecasts(spark: SparkSession, events: DataFrame, store_dir: str) -> DataFrame:
    """Bring the forecasts in ``store_dir`` up to date with ``events``; returns each SKU's state and total.

    Only SKUs that are new or whose training days changed are fitted.  SKUs with later sales
    alone are predicted anew with their stored model, and all others keep their forecast.  Each
    run stores the models that it fitted, once, below ``models``; a version names the run that
    fitted each SKU's model.  SKUs that may no longer be forecast are left out of it.  Fails when
    no SKU has three selling days.
    """
    checkpoint_root(spark)
    rows = _replaced(FE.daily_training_rows(D.daily_sales(events)), f"{store_dir}/training_rows")
    if rows.isEmpty():
        raise forecasting.NoForecastableSku("no SKU has 3 selling days")
    stored = snapshots.versions(spark, store_dir)
    before = {name: spark.read.parquet(f"{stored[-1]}/{name}") for name in ("skus", "daily_forecast")} if stored else {}
    refresh = f"refresh-{uuid.uuid4().hex[:12]}"
    skus = _replaced(DM.with_states(DM.training_prints(rows), before.get("skus"), refresh), f"{store_dir}/sku_states")

    calendar = FE.forecast_calendar(FE.forecast_seeds(rows))
    changed = skus.where("state IN ('new', 'refit')")
    fit_rows = rows.join(changed, "sku", "left_semi")
    models = _replaced(DM.fit_models(fit_rows, calendar.join(changed, "sku", "left_semi"), FC.fit_partitions(spark, fit_rows.count())),
                       f"{store_dir}/models/fitted_in={refresh}")
    daily = DM.fitted_forecasts(models)
    if before:
        shifted = skus.where("state = 'shifted'")
        earlier = spark.read.parquet(f"{store_dir}/models").join(shifted, ["sku", "fitted_in"], "left_semi")
        daily = (daily.unionByName(DM.predict(earlier, calendar.join(shifted, "sku", "left_semi")))
                 .unionByName(before["daily_forecast"].join(skus.where("state = 'kept'"), "sku", "left_semi")))
    version = snapshots.publish(spark, store_dir, {"skus": skus, "daily_forecast": daily})
    return (spark.read.parquet(f"{version}/skus")
            .join(FC.forecast_totals(spark.read.parquet(f"{version}/daily_forecast")), "sku")
            .select("sku", "state", F.date_add("last_date", 1).alias("first_date"), "forecast_30d"))


def forecast_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge extracted orders into the history and refresh the stored forecasts from it.

    The first call in ``out_dir`` begins with the forecasts of the stored order lines alone.
    """
    out = _out(spark, out_dir, "forecast-refresh")
    if not snapshots.versions(spark, f"{out}/forecasts"):
        try:
            refresh_forecasts(spark, O.sales_events(tables.order_lines(spark, data_dir)), f"{out}/forecasts")
        except forecasting.NoForecastableSku:
            log.info("the stored order lines allow no forecast yet")
    return refresh_forecasts(spark, _merged_events(spark, data_dir, f"{out}/order_history"), f"{out}/forecasts")


def forecast_horizon_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              ages: tuple[int, ...] = (29, 59, 89)) -> DataFrame:
    """Forecast 30 days from past dates, ``ages`` days before the latest order, and compare with what sold.

    Each cutoff sees only earlier sales.  A second table, ``horizon_errors``, holds the mean
    absolute error per cutoff.
    """
    out = _out(spark, out_dir, "horizon-backtest")
    lines = tables.order_lines(spark, data_dir)
    daily = _replaced(D.daily_sales(O.sales_events(lines)), f"{out}/daily_sales")
    rows = _replaced(FE.daily_training_rows(FC.sales_before_cutoffs(daily, O.valid_order_times(lines), list(ages))),
                     f"{out}/training_rows")
    seeds = FE.forecast_seeds(rows)
    scored = FC.score_per_sku(rows, FE.forecast_calendar(seeds), FC.fit_partitions(spark, rows.count()))
    compared = _replaced(FC.compare_horizons(FC.forecast_totals(FC.daily_forecast(scored)), seeds, daily),
                         f"{out}/horizon_backtest")
    for row in _replaced(FC.horizon_errors(compared), f"{out}/horizon_errors").orderBy("cutoff").collect():
        log.info("from %s: mean error %.2f over %d SKUs (days before repeated: %.2f)",
                 row["cutoff"], row["mae"], row["skus"], row["naive_mae"])
    return compared


def order_page_ingest(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Append the lines of every successful run to the order table in ``history_dir``.

    Runs with a non-200 page are skipped and logged with their status.  Returns
    the lines this call appended; ``appended_lines`` reads those of all calls.
    """
    out = _out(spark, history_dir, "order-history")
    pages = tables.order_pages(spark, data_dir)
    runs = PG.run_outcomes(pages)
    for bad in runs.where("failed").select("run_id", "error_status").collect():
        log.warning("extract run %s failed with status %s; its pages are skipped",
                    bad["run_id"], bad["error_status"])
    good = PG.successful_pages(pages)
    orders_fetched = good.select(F.coalesce(F.sum(F.size("orders")), F.lit(0))).first()[0]
    ingest_id = uuid.uuid4().hex
    lines = PG.order_lines_from_orders(PG.page_orders(good)).withColumn("ingest_id", F.lit(ingest_id))
    lines_saved = sinks.append_table(lines, f"{out}/{APPENDED_LINES}", ["ingest_id"])
    log.info("%d orders fetched, %d lines saved", orders_fetched, lines_saved)
    return appended_lines(spark, out).where(F.col("ingest_id") == ingest_id).drop("ingest_id")


def appended_lines(spark: SparkSession, history_dir: str) -> DataFrame:
    """The order table that ``order_page_ingest`` appends to, with the ``ingest_id`` of each call."""
    return (spark.read.schema(f"{order_history.LINES_DDL}, ingest_id string")
            .parquet(f"{history_dir.rstrip('/')}/{APPENDED_LINES}"))


def order_page_ingest_to_database(spark: SparkSession, data_dir: str, url: str, table: str,
                                  properties: dict[str, str] | None = None,
                                  skip_stored_orders: bool = True) -> DataFrame:
    """Append the lines of every successful run to an order table in a database.

    With ``skip_stored_orders`` (the default) orders whose id the table already
    holds are left out, so running the same extract again stores nothing twice;
    without it every line read is appended, as a plain append does.  The stored
    ids are read by parallel range queries on ``order_id``.  Reports the lines
    written.
    """
    good = PG.successful_pages(tables.order_pages(spark, data_dir))
    lines = PG.order_lines_from_orders(PG.page_orders(good))
    if skip_stored_orders and jdbc_tables.table_exists(spark, url, table, properties):
        stored = jdbc_tables.read_jdbc_table(spark, url, table, properties,
                                             partition_column="order_id")
        lines = jdbc_tables.without_keys(lines, stored, ["order_id"])
    written = jdbc_tables.append_jdbc_table(lines, url, table, properties)
    log.info("%d lines saved to %s", written, table)
    return _report(spark, [(table, written)], "table_name string, rows_written bigint")


def order_lines_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the stored order history; write clean rows and quarantined rows apart."""
    out = _out(spark, out_dir, "typed-orders")
    typed = O.typed_order_lines(tables.order_lines(spark, data_dir))
    sinks.replace_table(typed, f"{out}/order_lines_checked")
    checked = spark.read.parquet(f"{out}/order_lines_checked")
    sinks.replace_table(checked.where(F.col("issue").isNull()), f"{out}/order_lines_clean")
    sinks.replace_table(checked.where(F.col("issue").isNotNull()), f"{out}/order_lines_quarantine")
    return (spark.read.parquet(f"{out}/order_lines_clean")
            .unionByName(spark.read.parquet(f"{out}/order_lines_quarantine")))


def order_page_line_issues(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantined line items of successful runs to a side table."""
    out = _out(spark, out_dir, "line-issues")
    sinks.replace_table(PG.line_issues(tables.order_pages(spark, data_dir)),
                        f"{out}/order_line_quarantine")
    return spark.read.parquet(f"{out}/order_line_quarantine")


def sales_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the global model, write its holdout predictions and log the holdout MAE."""
    out = _out(spark, out_dir, "backtest")
    scored, rows = BT.fit_and_score(FE.backtest_split(backtest_rows(spark, data_dir)))
    sinks.replace_table(scored, f"{out}/lgbm_forecast_output")
    stored = spark.read.parquet(f"{out}/lgbm_forecast_output")
    mae = BT.holdout_mae(stored, rows).first()
    log.info("holdout MAE %.4f (mean baseline %.4f) over %d rows", mae["mae"] or 0.0,
             mae["baseline_mae"] or 0.0, mae["holdout_rows"])
    return stored


def order_page_upsert(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Merge the pages into the keyed order history; merging again changes nothing."""
    out = _out(spark, history_dir, "order-history")
    order_history.merge_pages(spark, tables.order_pages(spark, data_dir), out)
    return order_history.history_lines(spark, out)


def order_history_compaction(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Merge the runs of many short slices, fold them into one snapshot and read the history from it.

    The versions that this call wrote and folded are removed again: no reader can have
    begun between the two.
    """
    out = _out(spark, history_dir, "order-history")
    merged = order_history.merge_pages(spark, tables.read_table(spark, data_dir, "slice_pages"), out)
    order_history.compact(spark, out)
    order_history.remove_folded(spark, out, merged)
    return order_history.history_lines(spark, out)


def order_extract_restart(spark: SparkSession, data_dir: str, history_dir: str | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """Apply runs one by one in order of first fetch, recording each as committed.

    A restart skips committed runs and resumes with the first uncommitted one;
    a run interrupted mid-write is rewritten whole, so none is applied twice or
    partly.  ``stop_after`` ends the call after that many newly applied runs.
    Without ``history_dir`` the call demonstrates a stop after the first run
    followed by a restart in a fresh folder.
    """
    if history_dir is None:
        history_dir = _out(spark, None, "order-restart")
        order_extract_restart(spark, data_dir, history_dir, stop_after=1)
    pages = tables.order_pages(spark, data_dir)
    runs = (pages.groupBy("run_id")
            .agg(F.min("fetched_at").alias("first_fetched_at"),
                 F.min(F.col("status") == 200).alias("ok"))
            .orderBy("first_fetched_at", "run_id").collect())
    done = order_history.committed_runs(spark, history_dir)
    orders = PG.page_orders(pages)
    applied = 0
    for run in runs:
        if run["run_id"] in done or not run["ok"]:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        order_history.write_runs(spark, orders, [run["run_id"]], history_dir)
        applied += 1
    return order_history.history_lines(spark, history_dir)

