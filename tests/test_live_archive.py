"""The shared archive, the intake state and the live jobs over several batches, rewrites and restarts.

All bus records are made up for the tests and landed as Parquet files, one per trigger.
"""

from __future__ import annotations

import json
import os

import pytest
from applogkit.streaming import live

DRAIN = {"availableNow": True}
MINUTE, DAY = 60_000, 86_400_000


def test_live_limits_and_configuration():
    assert live.records_per_trigger(1, 5) == 500 and live.records_per_trigger(8, 5) == 4_000
    assert live.records_per_trigger(8, 60, 10) == 4_800
    for sources in ({}, {"landed": "x", "bootstrap_servers": "y"}):
        with pytest.raises(ValueError):
            live.LiveConfig("folder", "topic", **sources)
