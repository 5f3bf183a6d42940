"""Curation and dataset jobs: each reads the raw tables of a data folder and
publishes its table.  Every job takes ``(spark, data_dir)`` and returns the
published rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.calendar import month_start, utc_date
from basketflow.operators import baskets, curation, lost_codes, splits, table_upkeep
from basketflow.session import new_output_path, publish_table, stored_once
from basketflow.sources.tables import Tables, table_path
from basketflow.streaming import purchases as purchase_stream
from basketflow.streaming.requests import as_glob


class Datasets:
    """The shared building blocks of the dataset jobs for one data folder.

    Parameters default to the standard scope (market orders of country 3,
    2020-09-01 to 2021-09-30, confirmed) and eligibility (5 items, 2 orders).
    """

    def __init__(self, spark: SparkSession, data_dir: str, scope: curation.OrderScope = curation.DEFAULT_SCOPE,
                 rule: splits.Eligibility = splits.DEFAULT_ELIGIBILITY, as_of: str = curation.DEFAULT_AS_OF):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.scope = scope
        self.rule = rule
        self.as_of = as_of
        self._purchases: DataFrame | None = None
        self._attributes: DataFrame | None = None

    def orders(self) -> DataFrame:
        return curation.curate_orders(self.t.fact_orders, self.scope)

    def lines(self) -> DataFrame:
        return curation.curate_order_lines(self.t.fact_orders, self.t.dim_product, self.scope)

    def attributes(self) -> DataFrame:
        """Product attributes, kept like the purchases."""
        names = ("fact_orders", "dim_product", "catalogue_products", "brands", "categories", "brand_groups")
        if self._attributes is None:
            self._attributes = stored_once(
                self.spark, "sold_product_attributes", [table_path(self.t.data_dir, n) for n in names],
                repr((self.scope, self.as_of)),
                lambda: curation.product_attributes(*[getattr(self.t, n) for n in names], self.scope, self.as_of))
        return self._attributes

    def user_attributes(self) -> DataFrame:
        return curation.user_attributes(self.t.fact_orders, self.t.user_segments, self.scope, self.as_of)

    def purchases(self) -> DataFrame:
        """Valid purchases, written once for each state of the order table and read back by every job since."""
        if self._purchases is None:
            self._purchases = stored_once(
                self.spark, "valid_purchases", [table_path(self.t.data_dir, n) for n in ("fact_orders", "dim_product")],
                repr(self.scope), lambda: splits.valid_purchases(self.t.fact_orders, self.t.dim_product, self.scope))
        return self._purchases

    def items(self) -> DataFrame:
        return splits.user_items(self.purchases())

    def eligible(self, rule: splits.Eligibility | None = None) -> DataFrame:
        return splits.eligible_users(splits.user_activity(self.purchases()), rule or self.rule)

    def train(self) -> DataFrame:
        return splits.train_split(self.items(), self.eligible())

    def holdout(self, max_orders: int | None = None) -> DataFrame:
        rule = self.rule if max_orders is None else splits.Eligibility(
            self.rule.min_items, self.rule.min_orders, max_orders)
        return splits.holdout_split(self.items(), self.eligible(rule))

    def holdout_with_orders(self) -> DataFrame:
        """Holdout pairs with each user's distinct valid order count (for order bands)."""
        e = self.eligible()
        return splits.holdout_split(self.items(), e).join(e.select("user_id", "n_orders"), "user_id")

    def candidates(self) -> DataFrame:
        return splits.candidate_items(self.items(), self.eligible(), self.attributes())

    def context_train(self) -> DataFrame:
        return splits.context_train_split(self.purchases(), self.eligible(), self.attributes())

    def context_queries(self) -> DataFrame:
        return splits.context_holdout_queries(self.purchases(), self.eligible())


def curate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the curated order table with in-scope current orders."""
    return publish_table(Datasets(spark, data_dir).orders(), "curated_orders")


def curate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the curated line table: in-scope lines with item code and store product."""
    return publish_table(Datasets(spark, data_dir).lines(), "curated_order_lines")


def curate_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the product attribute table for item codes sold in scope."""
    return publish_table(Datasets(spark, data_dir).attributes(), "product_attributes")


def curate_user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the user attribute table: modal city and platform, as-of segment."""
    return publish_table(Datasets(spark, data_dir).user_attributes(), "user_attributes")


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with enough distinct items and orders, with their last (greatest) order id."""
    return Datasets(spark, data_dir).eligible()


def train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the training table: eligible users' items outside their last order."""
    return publish_table(Datasets(spark, data_dir).train(), "train_split")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the holdout table: the items of each eligible user's last order."""
    return publish_table(Datasets(spark, data_dir).holdout(), "holdout_split")


def candidate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the candidate table: items eligible users bought, with string features."""
    return publish_table(Datasets(spark, data_dir).candidates(), "candidate_items")


def eligible_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the user feature table: city, platform and segment of eligible users."""
    ds = Datasets(spark, data_dir)
    return publish_table(splits.eligible_user_features(ds.user_attributes(), ds.eligible()),
                         "eligible_user_features")


def context_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with weekday, hour, store, category, brand and age."""
    return Datasets(spark, data_dir).context_train()


def context_holdout_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and hour of each eligible user's last order."""
    return Datasets(spark, data_dir).context_queries()


def bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Replace the suggestion table: the items most typically bought in the same order as each item."""
    return publish_table(baskets.bought_together(Datasets(spark, data_dir).lines(), k), "bought_together")


def line_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, how many order lines reach the training data and what keeps out the others."""
    ds = Datasets(spark, data_dir)
    return baskets.line_losses(ds.lines(), ds.orders(), ds.eligible())


def publish_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all curated and model tables in one run; return each one's rows, users and items."""
    ds = Datasets(spark, data_dir)
    tables = {
        "interactions": ds.orders(), "order_details": ds.lines(), "product_attributes": ds.attributes(),
        "user_attributes": ds.user_attributes(), "train": ds.train(), "test": ds.holdout(), "products": ds.candidates(),
        "users": splits.eligible_user_features(ds.user_attributes(), ds.eligible()),
    }

    def distinct(table: DataFrame, *names: str) -> Column:
        found = [c for c in names if c in table.columns]
        return F.count_distinct(found[0]) if found else F.lit(None).cast("bigint")

    counts = []
    for name, rows in tables.items():
        table = publish_table(rows, name)
        counts.append(table.agg(F.count("*").alias("rows"), distinct(table, "user_id").alias("users"),
                                distinct(table, "gtin", "item_id").alias("items"))
                      .select(F.lit(name).alias("table_name"), "rows", "users", "items"))
    return reduce(DataFrame.unionByName, counts)


def recover_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that lost order lines can take from their product name; publishes the lines with these codes."""
    lines = publish_table(Datasets(spark, data_dir).lines(), "curated_order_lines")
    codes = publish_table(lost_codes.codes_by_name(lines), "codes_by_name")
    publish_table(lost_codes.with_recovered_codes(lines, codes), "recovered_order_lines")
    return codes


def live_purchase_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the purchase history up to date with the order stream and publish it.

    ``folder`` holds the stream's progress and change log; a later run with the same folder reads only
    new order files.  By default a fresh one is used.
    """
    t = Tables(spark, data_dir)
    folder = folder or new_output_path(spark, "purchase_stream")
    orders = purchase_stream.order_stream(spark, as_glob(table_path(data_dir, "fact_orders")), t.fact_orders.schema)
    purchase_stream.start_history(orders, t.dim_product, folder).awaitTermination()
    return publish_table(purchase_stream.purchase_history(spark, folder), "purchase_history")


def refresh_training_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the tables ``train`` and ``test`` up to date with every month of loaded orders; return what each changed.

    A later run with the same ``folder`` only works on order versions it has not seen.  By default a fresh
    one is used.
    """
    t = Tables(spark, data_dir)
    upkeep = table_upkeep.Upkeep(spark, folder or new_output_path(spark, "training_tables"))
    month = month_start(utc_date(F.col("loaded_at"))).alias("month")
    for load in sorted(r["month"] for r in t.fact_orders.select(month).distinct().collect()):
        first = F.unix_date(F.lit(load))
        after = F.unix_date(F.add_months(F.lit(load), 1))
        loaded = t.fact_orders.where((F.col("loaded_at") >= F.timestamp_seconds(first * 86_400))
                                     & (F.col("loaded_at") < F.timestamp_seconds(after * 86_400)))
        if upkeep.add_load(load, loaded, t.dim_product):
            parts = upkeep.current_parts()
            for name in table_upkeep.TABLES:
                upkeep.table(name, parts).createOrReplaceTempView(name)
    return upkeep.log()


def popular_items_table(ds: Datasets, k: int = 100) -> DataFrame:
    from basketflow.operators.baselines import popular_items
    return popular_items(ds.train(), k)


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the popular-item table: the 100 items most training users bought."""
    return publish_table(popular_items_table(Datasets(spark, data_dir), 100), "popular_items")


def evaluate_popular_baseline(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mean hits and reciprocal-rank sums of the popularity list on the holdout, at k = 10."""
    from basketflow.operators.evaluation import evaluate_global_list
    ds = Datasets(spark, data_dir)
    return evaluate_global_list(ds.holdout(), popular_items_table(ds, 100), k)


def sampling_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with each item's share of all training rows."""
    from basketflow.operators.features import sampling_probability as op
    return op(Datasets(spark, data_dir).train())

