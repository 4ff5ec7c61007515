"""Read input tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from gradmart.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``{table_name}.parquet``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]
