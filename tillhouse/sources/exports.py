"""Readers for a directory of raw Parquet exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import ddl
from tillhouse.session import apply_tuning_defaults, scale_shuffle_partitions
from tillhouse.sources.schemas import EXPORT_SCHEMAS
from tillhouse.storage.files import Location


@dataclass(frozen=True)
class Exports:
    """Reader for a directory storing dataset NAME as `raw_NAME.parquet`, `NAME.parquet` or `NAME`.

    Each export may be a single file or a directory of files.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_tuning_defaults(self.spark)

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset with its declared schema, avoiding a schema inference job."""
        export = self._locate(dataset)
        scale_shuffle_partitions(self.spark, export.size())
        return self.spark.read.schema(ddl(EXPORT_SCHEMAS[dataset])).parquet(export.path)

    def read_all(self, *datasets: str) -> dict[str, DataFrame]:
        """Read datasets into a dict keyed by name, suitable for passing as keyword arguments."""
        return {dataset: self.read(dataset) for dataset in datasets}

    def _locate(self, dataset: str) -> Location:
        export_dir = Location.of(self.spark, self.folder)
        for name in (f"raw_{dataset}.parquet", f"{dataset}.parquet", dataset):
            if (export_dir / name).exists():
                return export_dir / name
        raise FileNotFoundError(f"{self.folder} holds no {dataset} export")


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    dataset: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the dataset's declared schema."""
    reader = spark.readStream.schema(ddl(EXPORT_SCHEMAS[dataset]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
