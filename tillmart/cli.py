"""The command line: every job can run alone, on a laptop or under spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.analytics import (
    baskets,
    campaigns,
    estimates,
    growth,
    households,
    products,
    revenue,
    slicers,
)
from tillmart.functions.dates import today
from tillmart.model.cleaning import clean
from tillmart.model.star import StarModel
from tillmart.plans import daily_revenue, deliveries, exports, product_updates
from tillmart.plans.bronze import EmptyExportError, load_bronze
from tillmart.plans.comparison import compare_models
from tillmart.plans.gold import build_gold
from tillmart.plans.layers import (
    BRONZE,
    GOLD,
    SILVER,
    DayOneConflictError,
    describe_layer_columns,
    read_published_model,
    read_layer,
    register_views,
    resolve_warehouse_day_one,
)
from tillmart.plans.maintenance import compact, merge_small_files
from tillmart.plans.refresh import refresh
from tillmart.plans.silver import UnreadableRowsError, build_silver
from tillmart.prediction import (
    forecast,
    holdout,
    income,
    lapse,
    propensity,
    recommendations,
    segments,
    uplift,
)
from tillmart.quality import audits, profiling
from tillmart.quality.constraints import ConstraintError
from tillmart.schemas import PRODUCTS, REDEMPTIONS, SOURCE_TABLES, TRANSACTIONS
from tillmart.session import build_session
from tillmart.sources.csv_exports import (
    MalformedCsvError,
    MissingExportsError,
    read_exports,
)
from tillmart.sources.database import (
    URL_VARIABLE,
    Database,
    describe_export,
    export_model,
)
from tillmart.sources.releases import (
    ConcurrentPublishError,
    UnpublishedTableError,
    read_current_release,
    read_release_by_number,
)
from tillmart.streaming import redemptions, sales
from tillmart.streaming.batches import read_inbox

Results = dict[str, DataFrame]

# What a job raises when its input is at fault. These are reported without a traceback.
_EXPECTED_ERRORS = (
    ConcurrentPublishError,
    ConstraintError,
    DayOneConflictError,
    EmptyExportError,
    MalformedCsvError,
    MissingExportsError,
    UnpublishedTableError,
    UnreadableRowsError,
)

REPORTS = {
    report.__name__: report
    for report in (
        revenue.sales_kpis,
        revenue.revenue_trend,
        revenue.month_over_month,
        revenue.revenue_by_department,
        revenue.revenue_by_department_month,
        revenue.top_commodities,
        revenue.top_stores,
        revenue.store_rolling_revenue,
        revenue.revenue_by_segment,
        revenue.largest_sale_lines,
        growth.like_for_like_revenue,
        growth.price_volume_effects,
        campaigns.campaign_type_effectiveness,
        campaigns.response_by_segment,
        campaigns.coupon_discount_share,
        campaigns.earliest_redemptions,
        campaigns.campaign_scorecard,
        campaigns.campaign_spend_lift,
        campaigns.campaign_promoted_sales,
        campaigns.coupon_target_list,
        slicers.headline_measures,
        slicers.revenue_slicer_cube,
        households.household_rfm,
        households.cohort_retention,
        products.product_abc_classes,
        products.repurchase_intervals,
        products.commodity_price_elasticity,
        products.coupon_families,
        baskets.basket_summary,
        baskets.product_pair_affinity,
        baskets.product_copurchase_rank,
        baskets.frequent_commodity_sets,
        estimates.basket_value_quantiles,
        estimates.frequent_products,
        segments.household_segments,
        income.impute_income_bands,
        uplift.campaign_uplift,
        holdout.holdout_sample,
    )
}
DATED_REPORTS = {
    report.__name__: report
    for report in (
        revenue.revenue_on,
        lapse.lapse_risk,
        recommendations.recommend_products,
        forecast.forecast_department_revenue,
    )
}
STREAMS = (
    "silver-lines",
    "distinct-lines",
    "household-state",
    "department-revenue",
    "campaign-response",
    "redemption-matching",
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, then show its results or write them under ``--output``."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmart").setLevel(logging.INFO)
    try:
        results = options.run(spark or build_session(options.master), options)
    except _EXPECTED_ERRORS as refusal:
        raise SystemExit(f"tillmart: {refusal.args[0]}") from refusal
    for name, rows in results.items():
        if options.output:
            rows.write.parquet(f"{options.output}/{name}")
        else:
            print(name)
            rows.show(options.show, truncate=60)


def _bronze(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Load a folder of CSV exports into the bronze layer."""
    settings = {"covers_deliveries_until": options.covers_deliveries_until}
    return {
        "bronze": load_bronze(
            spark, options.exports, options.root, options.run_date, **settings
        )
    }


def _silver(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Clean the bronze tables into the silver layer."""
    report = build_silver(
        spark,
        options.root,
        options.run_date,
        strict=options.strict,
        day_one=options.day_one,
    )
    return {"silver": report}


def _gold(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Build, check and publish the star model from the silver tables."""
    return {"gold": build_gold(spark, options.root, strict=options.strict)}


def _refresh(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run bronze, silver and gold in turn; run it again to restart."""
    settings = {
        name: getattr(options, name)
        for name in ("strict", "day_one", "covers_deliveries_until")
    }
    return {
        "refresh": refresh(
            spark, options.exports, options.root, options.run_date, **settings
        )
    }


def _profile(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Profile a folder of CSV exports before loading it."""
    tables = read_exports(spark, options.exports)
    keys = {name: table.key for name, table in SOURCE_TABLES.items()}
    return {
        "columns": profiling.profile_columns(tables),
        "numbers": profiling.summarise_numbers(tables).filter("value_count > 0"),
        "duplicates": profiling.profile_duplicates(tables, keys),
        "text_values": profiling.profile_text_values(tables).orderBy(
            "table_name", "column_name", "position"
        ),
    }


def _audit(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Audit the quality of all three published layers."""
    bronze, silver = (
        read_layer(spark, options.root, layer) for layer in (BRONZE, SILVER)
    )
    return {
        "columns": describe_layer_columns(spark, options.root),
        "bronze_defects": audits.bronze_audit(bronze),
        "unreadable_values": audits.unreadable_values(bronze),
        "silver_repairs": audits.silver_audit(silver),
        "uncatalogued_products": audits.uncatalogued_products(silver),
        "redemption_validity": audits.redemption_validity(silver),
        "gold_checks": audits.gold_report(read_published_model(spark, options.root)),
    }


def _report(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run a report or model on the published gold layer."""
    model = _load_sliced_model(spark, options)
    if options.name in REPORTS:
        return {options.name: REPORTS[options.name](model)}
    if options.date is None:
        raise SystemExit(f"{options.name} needs --date")
    return {options.name: DATED_REPORTS[options.name](model, options.date)}


def _sql(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run Spark SQL on the published tables, named like gold_fact_sales."""
    register_views(spark, options.root)
    return {"result": spark.sql(options.statement)}


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Publish the figures of both dashboard pages."""
    return {
        "dashboard": exports.publish_dashboard(
            _load_sliced_model(spark, options), options.target
        )
    }


def _propensity(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Score the enrolments of coming campaigns with a saved model, or train and save one first."""
    examples = propensity.build_enrolment_examples(
        read_published_model(spark, options.root), options.cutoff
    )
    if options.train:
        propensity.train_propensity(examples, options.cutoff, options.model)
    return {
        "propensity": propensity.score_enrolments(
            examples, options.cutoff, options.model
        )
    }


def _export_database(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Copy the published gold layer to the database that the environment names."""
    database = Database.from_environment()
    if database is None:
        raise SystemExit(f"set {URL_VARIABLE} to the JDBC URL of the database")
    export_model(read_published_model(spark, options.root).tables, database)
    return {"export": describe_export(spark, database)}


def _append_files(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Add newly delivered till and redemption files to all three layers, each file once."""
    report = deliveries.add_landing_folder(
        spark, options.landing, options.root, options.run_date, options.day_one
    )
    return {"gold": report}


def _merge_revenue(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Merge a Parquet delivery of raw till rows into daily store revenue; the same path is merged only once."""
    rows = spark.read.schema(TRANSACTIONS.parquet_schema).parquet(options.delivery)
    daily_revenue.merge_delivery(
        rows, options.target, options.delivery, options.day_one
    )
    return {"daily_revenue": daily_revenue.read_daily_revenue(spark, options.target)}


def _merge_products(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Merge a Parquet delivery of catalogue updates into a product dimension that starts as gold's."""
    published = _initialise_product_dimension(spark, options)
    product_updates.merge_updates(
        clean(spark.read.parquet(options.delivery), PRODUCTS), options.target
    )
    return {"products": product_updates.changes_since(spark, options.target, published)}


def _merge_product_files(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Merge newly delivered product files into a product dimension that starts as gold's."""
    published = _initialise_product_dimension(spark, options)
    release = product_updates.merge_landing_folder(
        spark, options.landing, options.target
    )
    return {
        "products": product_updates.changes_since(spark, options.target, published),
        "refused_files": product_updates.refused_files(release),
    }


def _diff(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Publish the rows that gold gained, lost and changed since an earlier release, by default the one before."""
    new = read_layer(spark, options.root, GOLD)
    old = read_release_by_number(
        spark, new.folder, new.number - 1 if options.since is None else options.since
    )
    return {"diff": compare_models(old, new, options.target)}


def _stream(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Keep a table current from the Parquet files that arrive in <inbox>/<raw table>/."""

    def inbox(table):
        return read_inbox(spark, table, f"{options.inbox}/{table.name}")

    model = read_published_model(spark, options.root)
    match options.name:
        case "silver-lines":
            start = sales.start_silver_lines
            inputs = [inbox(TRANSACTIONS)]
        case "distinct-lines":
            start = sales.start_distinct_lines
            inputs = [inbox(TRANSACTIONS)]
        case "household-state":
            start = sales.start_household_state
            inputs = [inbox(TRANSACTIONS)]
        case "department-revenue":
            start = sales.start_department_revenue
            inputs = [inbox(TRANSACTIONS), model.products]
        case "campaign-response":
            start = redemptions.start_campaign_response
            inputs = [inbox(REDEMPTIONS), model.enrolments, model.campaigns]
        case _:
            links = read_layer(spark, options.root, SILVER)["coupon"]
            start = redemptions.start_redemption_matching
            inputs = [inbox(REDEMPTIONS), inbox(TRANSACTIONS), links]
    has_warehouse = TRANSACTIONS.silver_name in read_layer(spark, options.root, SILVER)
    day_one = (
        resolve_warehouse_day_one(spark, options.root, options.day_one)
        if has_warehouse
        else options.day_one
    )
    start(*inputs, options.target, options.every, day_one).awaitTermination()
    return {}


def _compact(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Merge the many small pieces that streams and incremental loads leave in a folder."""
    if options.file_mb is not None:
        merge_small_files(spark, options.target, options.file_mb << 20)
    compact(spark, options.target)
    return {}


def _unused(spark: SparkSession, options: argparse.Namespace) -> Results:
    """List the folders of older versions and stopped jobs, for a retention policy to expire."""
    for folder in read_current_release(spark, options.target).unused_folders():
        print(folder)
    return {}


def _initialise_product_dimension(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Gold's products, which the target's dimension starts from unless it exists."""
    published = read_published_model(spark, options.root).products
    if product_updates.DIMENSION not in read_current_release(spark, options.target):
        product_updates.start_dimension(published, options.target)
    return published


def _load_sliced_model(spark: SparkSession, options: argparse.Namespace) -> StarModel:
    chosen: dict[str, list[str]] = {}
    for attribute, value in options.slice:
        chosen.setdefault(attribute, []).append(value)
    return slicers.slice_model(read_published_model(spark, options.root), chosen)


def _slicer(text: str) -> tuple[str, str]:
    attribute, equals, value = text.partition("=")
    if not equals or attribute not in slicers.SLICER_DIMENSIONS:
        raise argparse.ArgumentTypeError(
            f"expected ATTRIBUTE=VALUE with one of {', '.join(slicers.SLICER_DIMENSIONS)}"
        )
    return attribute, value


def _build_parser() -> argparse.ArgumentParser:
    shared = {
        "--exports": {"required": True, "help": "the folder of CSV exports"},
        "--root": {
            "required": True,
            "help": "the warehouse: the folder that holds the layers",
        },
        "--target": {"required": True, "help": "the folder that the job publishes in"},
        "--landing": {
            "required": True,
            "help": "the folder in which the files are delivered",
        },
        "--run-date": {
            "type": date.fromisoformat,
            "default": today(),
            "help": "the date stamped on the rows",
        },
        "--day-one": {
            "type": date.fromisoformat,
            "help": "the date of day number 1, unless it is stored already",
        },
        "--covers-deliveries-until": {
            "type": date.fromisoformat,
            "help": "the exports hold the rows of all files delivered up to this day, however they spell them",
        },
        "--slice": {
            "type": _slicer,
            "action": "append",
            "default": [],
            "help": "ATTRIBUTE=VALUE; repeatable",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on a bad row instead of setting it aside",
        },
        "--master": {"help": "the Spark master, unless spark-submit sets it"},
        "--output": {
            "help": "write the whole results as Parquet under this folder instead of showing them"
        },
        "--show": {
            "type": int,
            "default": 50,
            "help": "the number of rows shown of each result",
        },
    }
    parser = argparse.ArgumentParser(
        prog="tillmart", description="Grocery sales and coupon analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *flags: str) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for flag in (*flags, "--master", "--output", "--show"):
            subparser.add_argument(flag, **shared[flag])
        return subparser

    command(_profile, "--exports")
    command(_bronze, "--exports", "--root", "--run-date", "--covers-deliveries-until")
    command(_silver, "--root", "--run-date", "--day-one", "--strict")
    command(_gold, "--root", "--strict")
    command(
        _refresh,
        "--exports",
        "--root",
        "--run-date",
        "--day-one",
        "--strict",
        "--covers-deliveries-until",
    )
    command(_audit, "--root")

    report = command(_report, "--root", "--slice")
    report.add_argument(
        "name",
        choices=[*REPORTS, *DATED_REPORTS],
        metavar="name",
        help="one of %(choices)s",
    )
    report.add_argument(
        "--date",
        type=date.fromisoformat,
        help=f"the day or cutoff of {', '.join(DATED_REPORTS)}",
    )

    command(_sql, "--root").add_argument("statement")
    command(_dashboard, "--root", "--target", "--slice")
    command(_export_database, "--root")

    scoring = command(_propensity, "--root")
    scoring.add_argument("--model", required=True, help="where the model is saved")
    scoring.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=today(),
        help="the first day of the future",
    )
    scoring.add_argument(
        "--train",
        action="store_true",
        help="train the model on the finished campaigns first",
    )

    command(_diff, "--root", "--target").add_argument(
        "--since", type=int, help="the number of a release of gold"
    )
    command(_append_files, "--root", "--landing", "--run-date", "--day-one")
    command(_merge_product_files, "--root", "--landing", "--target")

    for merging in (_merge_revenue, "--target", "--day-one"), (
        _merge_products,
        "--root",
        "--target",
    ):
        command(*merging).add_argument("delivery", help="a Parquet file or folder")

    stream = command(_stream, "--root", "--target", "--day-one")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which raw files arrive"
    )
    stream.add_argument(
        "--every", help="keep running with a batch this often, such as '5 minutes'"
    )

    compacting = command(_compact, "--target")
    compacting.add_argument(
        "--file-mb",
        type=int,
        help="also merge small files of dated tables up to this size",
    )
    command(_unused, "--target")
    return parser
