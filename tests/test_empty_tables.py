"""Tests every registered job against empty input tables."""

import pytest

from turnout.queries.registry import JOBS


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(result):
    assert result.num_rows == 0 and result.num_columns > 0
