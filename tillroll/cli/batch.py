"""CLI commands for the batch layer."""

from argparse import Namespace
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.cli.common import (
    add_command,
    add_output_argument,
    show_or_write,
    show_or_write_all,
)
from tillroll.jobs import publishing
from tillroll.jobs.file_totals import aggregate_files
from tillroll.jobs.handover import LayeredOrderStore
from tillroll.jobs.history import OrderHistory
from tillroll.jobs.order_load import load_orders
from tillroll.jobs.sql_report import build_sql_report
from tillroll.operators import totals
from tillroll.operators.lines import (
    CATEGORY_REVENUE,
    PRODUCT_QUANTITY,
    product_quantities,
)
from tillroll.operators.summaries import REPORT_SECTIONS, trend_report
from tillroll.plans.catalogue import QUERIES
from tillroll.schema import FEED_LINES, ORDER_REVISIONS, ORDERS
from tillroll.sources import files, synthetic
from tillroll.workspace import stored

_SALES_FILES_HELP = "a sales file, a folder of them or a glob"
_NEW_FOLDER_HELP = "a folder that doesn't exist yet"
_ORDERS_HELP = "a Parquet table of orders"


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""
    add_command(
        subparsers,
        "product-quantity",
        _product_quantity,
        input=_SALES_FILES_HELP,
        output=_NEW_FOLDER_HELP,
    )
    add_command(
        subparsers,
        "category-revenue",
        _category_revenue,
        input=_SALES_FILES_HELP,
        output=_NEW_FOLDER_HELP,
    )
    report_handlers = {
        "best-sellers": _best_sellers,
        "trend-report": _trend_report,
        "overview": _overview,
    }
    for name, handler in (report_handlers | {"sql-report": _sql_report}).items():
        add_output_argument(
            add_command(subparsers, name, handler, input=_SALES_FILES_HELP)
        )
    sql = add_command(
        subparsers, "sql", _sql, input=_SALES_FILES_HELP, statement="a Spark SQL query"
    )
    sql.add_argument(
        "--infer", action="store_true", help="infer the column types from the values"
    )
    sql.add_argument(
        "--by-name",
        action="store_true",
        help="take each file's columns by its header, not by position",
    )
    add_output_argument(sql)

    generate = add_command(subparsers, "generate", _generate, output=_NEW_FOLDER_HELP)
    generate.add_argument(
        "--rows", type=int, default=synthetic.DEFAULT_ROWS, help="default: %(default)s"
    )
    generate.add_argument(
        "--seed", type=int, default=synthetic.DEFAULT_SEED, help="default: %(default)s"
    )

    add_command(
        subparsers,
        "load",
        _load,
        input=_SALES_FILES_HELP,
        folder="where the two tables are kept",
    )
    add_command(
        subparsers,
        "publish-views",
        _publish_views,
        orders=_ORDERS_HELP,
        views="where the views are kept",
    )
    add_command(
        subparsers,
        "publish-cube",
        _publish_cube,
        orders=_ORDERS_HELP,
        cube="where the cube is kept",
    )
    add_command(
        subparsers,
        "create-history",
        _create_history,
        orders=_ORDERS_HELP,
        history=_NEW_FOLDER_HELP,
    )
    merge = add_command(
        subparsers,
        "merge",
        _merge,
        revisions="a Parquet table of revisions",
        history="a stored history",
    )
    add_output_argument(merge)
    close = add_command(
        subparsers,
        "close-day",
        _close_day,
        feed="a Parquet table of messages",
        folder="the two layers",
    )
    close.add_argument(
        "time",
        type=datetime.fromisoformat,
        help="the closing time; in UTC unless it names a zone",
    )
    close.add_argument(
        "--orders",
        help="a Parquet table of orders to begin the history with, at the first close",
    )

    query = add_command(subparsers, "query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "tables", help="the directory that holds the shop's Parquet tables"
    )
    add_output_argument(query)


def _product_quantity(spark: SparkSession, arguments: Namespace) -> None:
    """Write the units sold per product as product_id<TAB>total_quantity lines."""
    _print_counts(
        aggregate_files(spark, PRODUCT_QUANTITY, arguments.input, arguments.output)
    )


def _category_revenue(spark: SparkSession, arguments: Namespace) -> None:
    """Write the revenue per category as category<TAB>revenue lines."""
    _print_counts(
        aggregate_files(spark, CATEGORY_REVENUE, arguments.input, arguments.output)
    )


def _best_sellers(spark: SparkSession, arguments: Namespace) -> None:
    """Show the ten best-selling products and the number of distinct products."""
    sales_df = product_quantities(files.read_sales_lines(spark, arguments.input))
    show_or_write("Best sellers", totals.best_sellers(sales_df), arguments.output)


def _trend_report(spark: SparkSession, arguments: Namespace) -> None:
    """Show the schema, the transaction count, top products, revenue per category and busiest months."""
    sales_df = files.register_sales(files.read_sales_csv(spark, arguments.input))
    sales_df.printSchema()
    report_df = trend_report(sales_df)
    sections = {
        section: report_df.filter(F.col("section") == section)
        .orderBy("position")
        .select(*columns)
        for section, columns in REPORT_SECTIONS.items()
    }
    show_or_write_all(sections, arguments.output)


def _sql_report(spark: SparkSession, arguments: Namespace) -> None:
    """Show the inferred schema, top products and revenue per category of files with their columns in any order."""
    report_df = build_sql_report(spark, arguments.input)
    sales_df = spark.table(files.SALES_VIEW)
    sales_df.printSchema()
    print(f"transactions: {sales_df.count()}")
    show_or_write(
        "Report", report_df.orderBy(F.desc("section"), "position"), arguments.output
    )


def _overview(spark: SparkSession, arguments: Namespace) -> None:
    """Show a data set's size, top products, category shares, busiest months and return rates."""
    required_columns = (
        "product_id",
        "category",
        "quantity",
        "order_date",
        "returned",
        "total_amount",
    )
    sales_df = stored(
        files.read_sales_csv(spark, arguments.input).select(*required_columns),
        "overview",
    )
    reports = {
        "data_set": totals.dataset_summary(sales_df),
        "top_products": totals.top_products(sales_df, n=15),
        "category_revenue": totals.category_share(sales_df).orderBy("position"),
        "busiest_months": totals.busiest_months(sales_df).orderBy("position"),
        "return_rates": totals.categories_by_return_rate(sales_df).orderBy("position"),
    }
    show_or_write_all(reports, arguments.output)


def _sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a SQL query on sales files, exposed as the `sales` view."""
    read_sales = (
        files.read_sales_by_header if arguments.by_name else files.read_sales_csv
    )
    files.register_sales(read_sales(spark, arguments.input, arguments.infer))
    show_or_write(arguments.statement, spark.sql(arguments.statement), arguments.output)


def _generate(spark: SparkSession, arguments: Namespace) -> None:
    """Write a reproducible synthetic sales dataset as CSV."""
    files.write_sales_csv(
        synthetic.generate_sales(spark, arguments.rows, arguments.seed),
        arguments.output,
    )


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Load sales files into a typed order table partitioned by month, and quarantine invalid lines."""
    _print_counts(
        asdict(
            load_orders(
                files.read_numbered_lines(spark, arguments.input), arguments.folder
            )
        )
    )


def _publish_views(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the product, category, month and overall views and publish them together."""
    publishing.publish_views(
        spark.read.schema(ORDERS).parquet(arguments.orders), arguments.views
    )


def _publish_cube(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild and publish the dashboard's cube."""
    publishing.publish_cube(
        spark.read.schema(ORDERS).parquet(arguments.orders), arguments.cube
    )


def _create_history(spark: SparkSession, arguments: Namespace) -> None:
    """Store orders as a history that revisions can be merged into."""
    OrderHistory(spark, arguments.history).create(
        spark.read.schema(ORDERS).parquet(arguments.orders)
    )


def _merge(spark: SparkSession, arguments: Namespace) -> None:
    """Merge a batch of revisions into a stored history and show the restated months."""
    revisions_df = spark.read.schema(ORDER_REVISIONS).parquet(arguments.revisions)
    restated_df = OrderHistory(spark, arguments.history).merge(revisions_df)
    show_or_write("Restated months", restated_df.orderBy("month"), arguments.output)


def _close_day(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest recorded messages and move live orders from before the closing time into the history."""
    order_store = LayeredOrderStore(spark, arguments.folder)
    if arguments.orders and not order_store.history.version().number:
        order_store.create(spark.read.schema(ORDERS).parquet(arguments.orders))
    order_store.receive(spark.read.schema(FEED_LINES).parquet(arguments.feed))
    order_store.close(arguments.time.replace(tzinfo=arguments.time.tzinfo or UTC))


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run one of the built-in queries."""
    show_or_write(
        arguments.name,
        QUERIES[arguments.name](spark, arguments.tables),
        arguments.output,
    )


def _print_counts(counts: dict[str, int]) -> None:
    for outcome, line_count in counts.items():
        print(f"{outcome} lines: {line_count}")
