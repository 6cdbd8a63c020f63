"""Price trends job: track asking price revisions and compute each city's price index by crawl date."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from plinth.functions.sql import is_in
from plinth.operators.price_trends import Trends, price_revisions, repeat_listing_index
from plinth.plans.workspace import Workspace
from plinth.sources.snapshots import as_listings


def write_price_revisions(
    workspace: Workspace,
    cities: Iterable[str] | None = None,
    settings: Trends = Trends(),
) -> DataFrame:
    """Rebuild the `price_revisions` table from all snapshots of the cities and return it."""
    snapshots = workspace.snapshots.read().filter(
        is_in("folder_city", workspace.inputs.city_rules.choose(cities))
    )
    table = workspace.table("price_revisions")
    table.replace(price_revisions(as_listings(snapshots), settings))
    return table.read()


def run_price_trends(
    workspace: Workspace,
    cities: Iterable[str] | None = None,
    settings: Trends = Trends(),
) -> DataFrame:
    """Write the price revisions and publish their repeat-listing index as the `price_index` report."""
    return workspace.reports.publish(
        "price_index",
        repeat_listing_index(write_price_revisions(workspace, cities, settings)),
    )
