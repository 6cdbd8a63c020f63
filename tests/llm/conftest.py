import pytest

from plinth.llm import linking


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of distinct pairs whose full sets are compared in each `linking.confirmed` call."""
    counts, original_confirmed = [], linking.confirmed

    def spy_confirmed(pairs, *args):
        counts.append(pairs.select("node", "other").distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(linking, "confirmed", spy_confirmed)
    return counts
