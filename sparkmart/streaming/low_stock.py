"""Join the sales and inventory streams to flag sales made at low or no stock.

Either side of the join can arrive arbitrarily late, so a stream-stream join would retain both streams in full in
the state store and process a hot key in a single task. Instead, both are stored in a table partitioned by day. Each
batch scans only the partitions for its dates, filtered to its own stores and products.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.plans.metrics.pairs import SALE_DAY_KEY, align_date_column
from sparkmart.schemas import AMOUNT, BIGINT, DATE, INT, TEXT, build_schema, extend
from sparkmart.sinks.incremental import AppendTable
from sparkmart.sources.tables import stream_table
from sparkmart.streaming.runner import Run
from sparkmart.workspace import materialize, scratch_folder

_DAY_KEY_TYPES = {"store_key": BIGINT, "prod_key": BIGINT, "trans_dt": DATE}
SALE = build_schema(
    trans_id=BIGINT, **_DAY_KEY_TYPES, sales_qty=AMOUNT, sales_amt=AMOUNT
)
STOCK = build_schema(
    **_DAY_KEY_TYPES, inventory_on_hand_qty=AMOUNT, out_of_stock_flg=INT
)
SALES_STOCK_STATE = extend(
    SALE, inventory_on_hand_qty=AMOUNT, out_of_stock_flg=INT, feed=TEXT
)
LOW_STOCK_SALE = extend(SALE, inventory_on_hand_qty=AMOUNT, alert=TEXT)


def flag_low_stock_sales(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Join sales to same-day stock rows that are flagged out of stock or have less on hand than was sold."""
    is_out_of_stock = F.col("out_of_stock_flg") == 1
    on_hand_qty = F.col("inventory_on_hand_qty")
    return (
        sales.join(stock, SALE_DAY_KEY)
        .filter(is_out_of_stock | (on_hand_qty < F.col("sales_qty")))
        .withColumn("alert", F.when(is_out_of_stock, "no_stock").otherwise("low_stock"))
        .select(*LOW_STOCK_SALE.names)
    )


class LowStockTables:
    """The sales and stock join state (``seen``) and the low-stock alerts (``flagged``), stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        cluster_cols = ["store_key", "prod_key", "trans_id"]
        self.seen = AppendTable(
            spark,
            f"{folder}/seen",
            SALES_STOCK_STATE,
            partition_by=["trans_dt"],
            cluster_by=cluster_cols,
        )
        self.flagged = AppendTable(spark, f"{folder}/flagged", LOW_STOCK_SALE)

    def add(self, batch: DataFrame, token: str) -> None:
        """Store a batch of both streams and write alerts for the sale-stock pairs that it completes."""
        self.seen.write(batch, token)
        new_rows = self.seen.read_write(token)
        existing_rows = materialize(
            self.seen.read_matching(new_rows, SALE_DAY_KEY, before=token)
        )
        combined = new_rows.withColumn("is_new", F.lit(True)).union(
            existing_rows.withColumn("is_new", F.lit(False))
        )
        candidates = materialize(_filter_alert_candidates(combined))

        new_rows = candidates.filter("is_new")
        existing_rows = candidates.filter(~F.col("is_new"))
        new_sale_alerts = flag_low_stock_sales(
            _select_sales(new_rows), _select_stock(candidates)
        )
        existing_sale_alerts = flag_low_stock_sales(
            _select_sales(existing_rows), _select_stock(new_rows)
        )
        self.flagged.write(new_sale_alerts.union(existing_sale_alerts), token)


def _filter_alert_candidates(state: DataFrame) -> DataFrame:
    """Keep the rows that could raise an alert, based on daily min/max values, so the rest are never paired."""
    is_out_of_stock = F.col("out_of_stock_flg") == 1
    sales_qty = F.col("sales_qty")
    on_hand_qty = F.col("inventory_on_hand_qty")
    daily_stats = state.groupBy(*SALE_DAY_KEY).agg(
        F.bool_or(is_out_of_stock).alias("any_out"),
        F.max(sales_qty).alias("most_sold"),
        F.min(on_hand_qty).alias("least_on_hand"),
    )
    any_out_of_stock = F.col("any_out")
    max_sales_qty = F.col("most_sold")
    min_on_hand_qty = F.col("least_on_hand")
    candidate_days = materialize(
        daily_stats.filter(any_out_of_stock | (min_on_hand_qty < max_sales_qty))
    )
    is_candidate_sale = (F.col("feed") == "sales") & (
        any_out_of_stock | (min_on_hand_qty < sales_qty)
    )
    is_candidate_stock = is_out_of_stock | (on_hand_qty < max_sales_qty)
    return (
        state.join(candidate_days, SALE_DAY_KEY)
        .filter(is_candidate_sale | is_candidate_stock)
        .select(*state.columns)
    )


def _select_sales(state: DataFrame) -> DataFrame:
    return state.filter(F.col("feed") == "sales").select(*SALE.names)


def _select_stock(state: DataFrame) -> DataFrame:
    return state.filter(F.col("feed") == "inventory").select(*STOCK.names)


def start_low_stock(
    sales: DataFrame, inventory: DataFrame, tables: LowStockTables, run: Run
) -> StreamingQuery:
    """Append each flagged sale-stock pair once, regardless of which side arrives first."""
    sale_rows = sales.select(*SALE.names, F.lit("sales").alias("feed"))
    stock_rows = align_date_column(inventory).select(
        *STOCK.names, F.lit("inventory").alias("feed")
    )
    combined = sale_rows.unionByName(stock_rows, allowMissingColumns=True).dropna(
        subset=SALE_DAY_KEY
    )
    return run.start(combined, "low-stock-sales", tables.add)


def stream_low_stock_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process the sales and inventory streams and return the sales made at low or no stock."""
    folder = folder or scratch_folder(spark, "low-stock")
    tables = LowStockTables(spark, folder)
    sales, inventory = (
        stream_table(spark, data_dir, name)
        for name in ("retail_sales", "retail_inventory")
    )
    start_low_stock(sales, inventory, tables, Run.under(folder)).awaitTermination()
    return tables.flagged.read()
