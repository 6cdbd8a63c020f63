"""Reader for input tables, each stored as a Parquet file or folder named NAME.parquet in the input folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plinth.errors import MissingDataError
from plinth.session import apply_job_defaults
from plinth.sources.files import Folder
from plinth.sources.rules import AmenityRule, CityRules, read_amenity_rules
from plinth.sources.schemas import SCHEMAS
from plinth.sources.snapshots import as_listings


class InputReader:
    """Reads tables from an input folder. City and amenity rules are cached after the first read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_job_defaults(spark)
        self.folder = Folder(spark, folder)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._existing(name).path)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the merged schema of its files, for validation and repair jobs."""
        return self.spark.read.option("mergeSchema", True).parquet(
            self._existing(name).path
        )

    def listings(self) -> DataFrame:
        """Read listings from all snapshots, with the city taken from the folder and no NaN or infinite values."""
        return as_listings(self.read("raw_listings"))

    def location(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"

    def has(self, name: str) -> bool:
        return self.location(name).exists()

    def fingerprint(self, name: str) -> str | None:
        """Return a fingerprint of the table's files for change detection, or None if the table does not exist."""
        return self.location(name).fingerprint()

    @cached_property
    def city_rules(self) -> CityRules:
        return CityRules(self.read("city_rules"))

    @cached_property
    def amenity_rules(self) -> list[AmenityRule]:
        return read_amenity_rules(self.read("amenity_rules"))

    def _existing(self, name: str) -> Folder:
        if not self.has(name):
            raise MissingDataError(
                f"there is no input table {name}.parquet in {self.folder.path}"
            )
        return self.location(name)
