"""The funnel lookup table, maintained as a small CSV seed file alongside the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.schemas import FUNNEL_STEPS
from tillwise.sources.csv_files import load_csv
from tillwise.sources.literals import create_literal_table

# Opt-in defaults for a typical shop, as (step number, step name, URL prefix).
DEFAULT_FUNNEL_STEPS = (
    (1, "home_or_lander", "/"),
    (2, "product_page", "/products"),
    (2, "product_page", "/the-"),
    (3, "cart", "/cart"),
    (4, "shipping", "/shipping"),
    (5, "billing", "/billing"),
    (6, "thank_you", "/thank-you"),
)


def default_funnel_steps(spark: SparkSession) -> DataFrame:
    """Return the default funnel lookup. Only valid for shops that use the conventional URLs."""
    return create_literal_table(spark, DEFAULT_FUNNEL_STEPS, FUNNEL_STEPS.schema)


def load_seed(
    spark: SparkSession, path: str, schema: StructType = FUNNEL_STEPS.schema
) -> DataFrame:
    """Load a manually maintained lookup file with the given schema."""
    return load_csv(spark, path, schema, multiline=True)
