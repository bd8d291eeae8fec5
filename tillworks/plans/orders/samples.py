"""Random samples of orders, reproducible given the same seed, input files and configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.operators.multisets import append
from tillworks.operators.sampling import draw_with_replacement, draw_without_replacement
from tillworks.sources.tables import read_table


def order_sample_with_replacement(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample order rows with replacement (Poisson bootstrap), drawing each `fraction` times on average."""
    return read_table(spark, data_dir, "retail_orders").sample(True, fraction, seed)


def order_sample_without_replacement(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample order rows without replacement, including each with probability `fraction`."""
    return read_table(spark, data_dir, "retail_orders").sample(False, fraction, seed)


def order_fixed_size_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 42
) -> DataFrame:
    """Draw audit samples of exactly `size` orders, without and with replacement; duplicate rows count once."""
    orders = read_table(spark, data_dir, "retail_orders")
    samples = (
        sample_fn(orders, "order_id", size, seed).select(
            lit(with_replacement).alias("with_replacement"), "*"
        )
        for with_replacement, sample_fn in (
            (False, draw_without_replacement),
            (True, draw_with_replacement),
        )
    )
    return append(*samples)
