"""Input and output locations shared by the pipeline jobs."""

import datetime
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession

from plinth.models.bundles import BundleStore
from plinth.sources.features import FeatureStore
from plinth.sources.files import Folder
from plinth.sources.inputs import InputReader
from plinth.sources.reports import ReportStore
from plinth.sources.scratch import scratch_folder
from plinth.sources.snapshots import SnapshotStore
from plinth.sources.tables import Table


class Workspace:
    """A read-only folder of input tables and an output folder for everything that jobs write."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: str,
        output: str,
        run_date: datetime.date | None = None,
    ):
        self.spark = spark
        self.inputs = InputReader(spark, inputs)
        self.folder = Folder(spark, output)
        self.cleaned = self.table("cleaned")
        self.features = FeatureStore(self.folder / "features")
        self.bundles = BundleStore(self.folder / "models")
        self.valuation_bundles = BundleStore(self.folder / "valuation_models")
        self.reports = ReportStore(self.folder / "reports", run_date)

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: str) -> "Workspace":
        """Create an empty workspace in the session's shared scratch space."""
        return cls(spark, inputs, scratch_folder(spark).path)

    @cached_property
    def snapshots(self) -> SnapshotStore:
        """The store of ingested snapshots, layered over the `raw_listings` input table if it exists."""
        return SnapshotStore(
            self.folder / "snapshots", self.inputs.location("raw_listings")
        )

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.folder / name, partition_by)
