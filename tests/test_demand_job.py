"""Tests for the demand job's settings, using cases small enough to verify by hand (one per corridor)."""

import pytest
from tests.support import rows
from turnwise.operators.sampling import SamplingRules
from turnwise.sinks.demand_xml import DemandWriteOptions


@pytest.mark.parametrize(
    ("settings", "arguments", "complaint"),
    [
        (SamplingRules, {"min_locations": 0}, "at least 1"),
        (DemandWriteOptions, {"named_routes": True, "distribution": "mix"}, "not both"),
        (DemandWriteOptions, {"flows": "steady"}, "flow style"),
        (DemandWriteOptions, {"attributes": {"depart": "0"}}, "extra attribute"),
    ],
)
def test_rejects_invalid_settings(settings, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        settings(**arguments)
