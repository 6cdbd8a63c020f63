"""Configuration tables for supported cities and the amenity catalogue.

These tables are maintained manually and do not grow with the data. They are collected once, subject
to a row limit, and compiled into SQL expressions, so applying them does not require a join.
"""

import copy
from collections.abc import Iterable, Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row

from plinth.errors import SettingsError
from plinth.functions.sql import Sql, is_in, translate

MAX_RULES = 5_000


class AmenityRule(NamedTuple):
    flag: str
    weight: float
    keywords: tuple[str, ...]


class CityRules:
    """Price bounds, bounding box, tier and price band for each supported city."""

    def __init__(self, rules_df: DataFrame):
        self._rules = {
            row.city: row.asDict() for row in _collect_rule_rows(rules_df, "city")
        }

    @property
    def cities(self) -> list[str]:
        return list(self._rules)

    def choose(self, cities: Iterable[str] | None) -> list[str]:
        """Return the given cities deduplicated, or all cities if None. Raise `SettingsError` if any is unsupported."""
        if cities is None:
            return self.cities
        selected_cities = list(dict.fromkeys(cities))
        if unknown_cities := [
            city for city in selected_cities if city not in self._rules
        ]:
            raise SettingsError(
                f"unknown cities {unknown_cities}; supported are {sorted(self._rules)}"
            )
        return selected_cities

    def supports(self, city: Sql) -> Sql:
        return is_in(city, self._rules)

    def setting(
        self, name: str, city: Sql = "city", otherwise: float | None = None
    ) -> Sql:
        """Build an expression that looks up a setting by city, falling back to `otherwise` for cities without rules."""
        return translate(
            city,
            {city_name: rule[name] for city_name, rule in self._rules.items()},
            otherwise,
        )

    def with_setting(self, name: str, values_by_city: Mapping[str, float]) -> Self:
        """Return a copy of the rules with one setting overridden for the given cities."""
        updated = copy.copy(self)
        updated._rules = {
            city: rule | {name: values_by_city.get(city, rule[name])}
            for city, rule in self._rules.items()
        }
        return updated


def read_amenity_rules(rules_df: DataFrame) -> list[AmenityRule]:
    return sorted(
        AmenityRule(
            row.flag,
            row.weight,
            tuple(keyword for keyword in row.keywords if keyword is not None),
        )
        for row in _collect_rule_rows(rules_df, "amenity")
    )


def _collect_rule_rows(rules_df: DataFrame, rule_type: str) -> list[Row]:
    rows = rules_df.take(MAX_RULES + 1)
    if not 0 < len(rows) <= MAX_RULES:
        raise SettingsError(
            f"there must be between 1 and {MAX_RULES} {rule_type} rules"
        )
    return rows
