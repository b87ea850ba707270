"""Arguments outside the limits of alerts and moving averages are refused before anything is read."""

from __future__ import annotations

import pytest

from carepulse.plans.alerts import threshold_alerts
from carepulse.plans.moving import admission_moving_average, occupancy_moving_average


@pytest.mark.parametrize(
    "query,arguments",
    [
        (threshold_alerts, {"bed_threshold": 49}), (threshold_alerts, {"icu_threshold": 101}), (threshold_alerts, {"doctor_threshold": 0}),
        (admission_moving_average, {"days": 6}), (admission_moving_average, {"days": 366}),
        (occupancy_moving_average, {"days_lookback": 6}), (occupancy_moving_average, {"days_lookback": 91}),
    ],
)
def test_refused(query, arguments):
    with pytest.raises(ValueError, match="must lie in"):
        query(None, "nowhere", **arguments)
