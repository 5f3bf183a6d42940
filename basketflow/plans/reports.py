"""Reporting jobs: customer profiles and segments, store loyalty and sales patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import reports
from basketflow.plans.datasets import Datasets
from basketflow.sources.files import export_csv
from basketflow.session import new_output_path
from basketflow.sources.tables import Tables


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.user_order_profile(t.fact_orders, t.dim_user)


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_users(_profile(spark, data_dir))


def user_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user market order profile, exported as CSV with a header for reporting."""
    path = new_output_path(spark, "user_order_profile_csv")
    return export_csv(_profile(spark, data_dir), path, header=True)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One country's market users with cohort, band and activity labels."""
    return _segments(spark, data_dir)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first market-order month: users, acquisitions, activity and order-count shares."""
    return reports.cohort_summary(_segments(spark, data_dir))


def activity_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focus-month activity per capped number of market orders."""
    return reports.activity_by_order_count(_segments(spark, data_dir))


def store_loyalty_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of loyal users' order share at their modal store."""
    return reports.store_loyalty_histogram(_segments(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal stores ranked by loyal users."""
    return reports.top_stores(_segments(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Datasets(spark, data_dir)
    return reports.sales_by_category_time(ds.t.fact_orders, ds.t.dim_product, ds.attributes(), ds.scope)


def sales_by_category_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold lines per category, weekday and hour."""
    return _sales(spark, data_dir)


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold lines per merged category and weekday, Monday first."""
    return reports.sales_by_weekday(_sales(spark, data_dir))


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales of drinks on Tuesday, Friday, Saturday and Sunday."""
    return reports.sales_by_hour(_sales(spark, data_dir))


def product_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of product age in years for item codes sold in scope."""
    return reports.product_age_histogram(Datasets(spark, data_dir).attributes())


def product_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold lines per product name (word-cloud data)."""
    return reports.product_name_counts(Datasets(spark, data_dir).lines())


def top_product_names(spark: SparkSession, data_dir: str, n: int = 150) -> DataFrame:
    """The most frequently sold product names."""
    return reports.top_product_names(reports.product_name_counts(Datasets(spark, data_dir).lines()), n)
