"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

import inspect
import json
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyworks.catalog import QUERIES
from tallyworks.errors import TallyworksError
from tallyworks.plans.claims import jobs as claims
from tallyworks.plans.claims.cleaning import ClaimRules
from tallyworks.plans.models import definitions
from tallyworks.plans.models import jobs as models
from tallyworks.plans.profit import jobs as profit
from tallyworks.plans.profit.revisions import apply_revisions
from tallyworks.plans.profit.sheets import scan_profit_workbooks
from tallyworks.plans.sales.totals import DatabaseSales, Sales
from tallyworks.plans.snapshots.jobs import SnapshotLog, poll_folders
from tallyworks.plans.snapshots.polling import PollWindow
from tallyworks.plans.snapshots.rankings import scan_ranking_sheets
from tallyworks.plans.snapshots.reports import audit_folders
from tallyworks.plans.snapshots.versions import get_latest_reports, list_reports
from tallyworks.sinks.database_table import DatabaseTable
from tallyworks.sinks.keyed_table import KeyedTable, UpsertTarget, read_keyed_table
from tallyworks.sinks.model_store import load_model, save_model
from tallyworks.sinks.rejects import write_reject_reports
from tallyworks.sources.database import Database
from tallyworks.sources.files import list_folder
from tallyworks.sources.sheet_export import scan_sheet_export
from tallyworks.sources.tables import SCHEMAS, EMPLOYEE_TABLES, read_table, read_tables
from tallyworks.streaming.claims import ClaimOrderMatchStream, ClaimStream
from tallyworks.streaming.folders import FolderWatcher
from tallyworks.streaming.runner import read_table_stream
from tallyworks.streaming.sales import DailyProfitStream, DailySalesStream
from tallyworks.streaming.scoring import ChurnScoreStream
from tallyworks.streaming.sheets import DuplicateKeyStream
from tallyworks.streaming.snapshots import CurrentRankingStream, ingest_folders

# Partition column used to parallelize the JDBC read of each input table.
SPLIT_COLUMNS = {
    "stored_unit_profit": "product_id",
    "profit_sheet": "row_no",
    "products": "id",
    "market_orders": "order_id",
}

MODELS = ("price", "churn", "attrition")

SCANS = ("reports", "latest", "audit", "rankings", "profit")

STREAMS = (
    "daily-sales",
    "daily-profit",
    "duplicate-keys",
    "claims",
    "claim-matches",
    "churn-scores",
    "current-ranking",
)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild daily profit from the profit sheets and raw sales."""
    if args.workbooks:
        job = profit.backfill_from_workbooks
        sheets = args.workbooks
    else:
        job = profit.backfill
        sheets = _read_input_table(spark, args, "profit_sheet")
    target = _get_upsert_target(spark, args, profit.daily_profit_table)
    _run_job(
        job,
        args,
        sheets,
        _read_product_catalog(spark, args),
        _load_sales(spark, args),
        target,
    )


def revise(spark: SparkSession, args: Namespace) -> None:
    """Apply revisions from uploaded workbooks to the profit sheets and restate daily profit."""
    sheets = (_read_input_table(spark, args, "profit_sheet"), args.workbooks)
    target = _get_upsert_target(spark, args, profit.daily_profit_table)
    _run_job(
        apply_revisions,
        args,
        *sheets,
        _read_product_catalog(spark, args),
        _load_sales(spark, args),
        target,
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute this month's daily profit from the stored rates."""
    if args.database and not args.rates:
        table_names = ("stored_unit_profit", "sales_dashboard", args.target)
        _run_job(
            profit.refresh_in_database, args, _build_database(spark, args), *table_names
        )
        return
    if args.rates:
        rates = profit.rate_table(spark, args.rates).read()
    else:
        rates = _read_input_table(spark, args, "stored_unit_profit")
    sales = _load_sales(spark, args)
    _run_job(
        profit.refresh,
        args,
        rates,
        sales,
        _get_upsert_target(spark, args, profit.daily_profit_table),
    )


def store_rates(spark: SparkSession, args: Namespace) -> None:
    """Build monthly rates from the profit sheets and upsert them into the rate table."""
    sheet = _read_input_table(spark, args, "profit_sheet")
    products = _read_product_catalog(spark, args)
    _run_job(
        profit.store_rates,
        args,
        sheet,
        products,
        _get_upsert_target(spark, args, profit.rate_table),
    )


def load_claims(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV export of the claim sheet into the claims table."""
    orders = _read_input_table(spark, args, "market_orders")
    target = _get_upsert_target(spark, args, claims.claims_table)
    claims.load_claims(args.export, orders, target, _build_claim_rules(spark, args))


def reclassify_claims(spark: SparkSession, args: Namespace) -> None:
    """Migrate the claims table to new subtypes and date formats, deleting stale ids."""
    orders = read_table(spark, args.tables, "market_orders", verify=True)
    target = claims.claims_table(spark, args.target)
    changes = claims.reclassify_claims(
        args.export, orders, target, _build_claim_rules(spark, args)
    )
    print(json.dumps(dict(changes.groupBy("action").count().collect())))


def ingest_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Watch download folders and append each latest report's ranking to the snapshot log."""
    ingest_folders(
        spark,
        args.root,
        args.log,
        args.folder,
        args.start,
        args.end,
        args.every,
        args.batch_files,
    )


def poll_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Poll download folders on a daily schedule and log the ranking found by each poll."""
    window = PollWindow(args.start, args.end, args.period, args.wait)
    poll_folders(args.root, SnapshotLog(spark, args.log), window, args.day)


def scan(spark: SparkSession, args: Namespace) -> None:
    """List or read the xlsx files in a directory tree and report rejected files."""
    files = list_folder(spark, args.root)
    match args.what:
        case "reports":
            df = list_reports(files)
        case "latest":
            df = get_latest_reports(list_reports(files))
        case "audit":
            df = audit_folders(files)
        case _:
            reader = (
                scan_ranking_sheets
                if args.what == "rankings"
                else scan_profit_workbooks
            )
            scan_result = reader(files)
            write_reject_reports({"workbooks": scan_result.refused}, args.rejects)
            df = scan_result.rows
    _write_or_show(df, args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from files arriving in <landing>/<input table>."""

    def read_stream(name: str) -> DataFrame:
        return read_table_stream(
            spark, f"{args.landing}/{name}", name, args.batch_files
        )

    def read_static(name: str) -> DataFrame:
        return read_table(
            spark, _get_required_option(args, "tables"), name, verify=True
        )

    match args.job:
        case "daily-sales":
            job = DailySalesStream(spark, args.folder)
            inputs = [read_stream("sales_dashboard")]
        case "daily-profit":
            job = DailyProfitStream(
                spark, args.folder, read_static("stored_unit_profit")
            )
            inputs = [read_stream("sales_dashboard")]
        case "duplicate-keys":
            job = DuplicateKeyStream(spark, args.folder)
            inputs = [read_stream("profit_sheet")]
        case "claims":
            rules = _build_claim_rules(spark, args)
            job = ClaimStream(spark, args.folder, read_static("market_orders"), rules)
            inputs = [read_stream("claim_sheet")]
        case "claim-matches":
            job = ClaimOrderMatchStream(spark, args.folder)
            inputs = [read_stream("claim_sheet"), read_stream("market_orders")]
        case "churn-scores":
            job = ChurnScoreStream(
                spark, args.folder, _get_required_option(args, "model")
            )
            inputs = [read_stream("subscribers")]
        case _:
            job = CurrentRankingStream(spark, args.folder)
            FolderWatcher(job, args.landing, files_per_batch=args.batch_files).run(
                every=args.every
            )
            return
    job.start(*inputs, every=args.every).awaitTermination()


def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a built-in model on all complete rows and save it."""
    match args.kind:
        case "price":
            model = definitions.fit_house_price_model(
                read_table(spark, args.tables, "houses")
            )
        case "churn":
            model = definitions.fit_churn_model(
                read_table(spark, args.tables, "subscribers")
            )
        case _:
            employee_dfs = read_tables(spark, args.tables, *EMPLOYEE_TABLES)
            model = definitions.fit_attrition_model(
                definitions.build_attrition_features(*employee_dfs)
            )
    if model.intercept is None:
        raise TallyworksError(
            f"The rows determine no {args.kind} model, so none was stored"
        )
    save_model(spark, model, args.model)
    print(json.dumps(model.parameters()))


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table with a saved model and write the rows with their predictions."""
    df = spark.read.parquet(args.input)
    model = load_model(spark, args.model)
    model.score(df).write.parquet(args.output)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Fit and evaluate a model on a train/test split of a Parquet table."""
    df = spark.read.parquet(args.input)
    split_options = {"test_share": args.test_share, "seed": args.seed}
    if args.rule:
        label_condition = expr(args.rule)
        result = models.evaluate_classifier(
            df, args.key, args.features, label_condition, **split_options
        )
    else:
        result = models.evaluate_regression(
            df, args.key, args.features, args.predict, **split_options
        )
    print(json.dumps(result.summary()))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and preview the result or write it in full."""
    query_fn = QUERIES[args.name]
    if args.as_of and "as_of" not in inspect.signature(query_fn).parameters:
        raise TallyworksError(f"{args.name} takes no as-of date")
    options = {"as_of": args.as_of} if args.as_of else {}
    _write_or_show(query_fn(spark, args.tables, **options), args)


def read(spark: SparkSession, args: Namespace) -> None:
    """Preview a job's target table or export it in full."""
    _write_or_show(read_keyed_table(spark, args.table), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _run_job(job: Callable[..., profit.JobResult], args: Namespace, *inputs) -> None:
    result = job(*inputs, args.as_of, strict=args.strict, rejects_folder=args.rejects)
    print(json.dumps({kind: vars(report) for kind, report in result.rejects.items()}))


def _read_input_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    if args.database:
        return _build_database(spark, args).scan(
            name, SCHEMAS[name], SPLIT_COLUMNS[name]
        )
    return read_table(spark, args.tables, name, verify=True)


def _load_sales(spark: SparkSession, args: Namespace) -> Sales:
    if args.database:
        return DatabaseSales(_build_database(spark, args), "sales_dashboard")
    return _read_input_table(spark, args, "sales_dashboard")


def _read_product_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the products table, using the separate catalog source if one is configured."""
    if args.catalogue_tables or args.catalogue_database:
        args = Namespace(
            tables=args.catalogue_tables,
            database=args.catalogue_database,
            database_options=args.catalogue_options,
            connections=args.connections,
        )
    return _read_input_table(spark, args, "products")


def _build_claim_rules(spark: SparkSession, args: Namespace) -> ClaimRules:
    sub_types = args.sub_types and scan_sheet_export(
        spark, args.sub_types, ["name", "id"]
    )
    return ClaimRules(sub_types, args.date_form)


def _get_upsert_target(
    spark: SparkSession,
    args: Namespace,
    table_factory: Callable[[SparkSession, str], KeyedTable],
) -> UpsertTarget:
    keyed_table = table_factory(spark, args.target)
    if args.database:
        return DatabaseTable(
            _build_database(spark, args),
            args.target,
            keyed_table.schema,
            keyed_table.keys,
        )
    return keyed_table


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    options = (
        json.loads(args.database_options.read_text()) if args.database_options else {}
    )
    return Database(spark, args.database, options, args.connections)


def _get_required_option(args: Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise TallyworksError(f"The {args.job} stream needs --{option}")
    return getattr(args, option)
