"""Shared query inputs derived from the recorded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sessionflow.rides.points import get_valid_points
from sessionflow.sources import datasets
from sessionflow.sources.storage import create_scratch_folder
from sessionflow.sources.text_files import write_captures


def read_recorded_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded points that have a ride ID and a parseable timestamp."""
    return get_valid_points(datasets.ride_points(spark, data_dir))


def write_capture_files(lines: DataFrame) -> str:
    """Write captured lines as text files in a scratch folder and return its path."""
    capture_dir = (create_scratch_folder(lines.sparkSession, "captures") / "files").path
    write_captures(lines, capture_dir)
    return capture_dir


def split_by_file_name(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines at the median file name into the first half of the files and the rest."""
    file_names = lines.select("file_name").distinct()
    median_row = file_names.orderBy("file_name").offset(file_names.count() // 2).first()
    in_first_half = col("file_name") < (median_row.file_name if median_row else "")
    return lines.filter(in_first_half), lines.filter(~in_first_half)
