"""Consumers that read an archive by record positions."""

from __future__ import annotations

import itertools
import json
import threading

import pytest
from tessera.plans.inputs import table
from tessera.streaming import consumers


def test_kafka_starts_name_every_partition():
    starts = consumers.kafka_starts([("a", 0, 7), ("gone", 0, 3)], {"a": 2, "b": 1})
    assert json.loads(starts) == {"a": {"0": 7, "1": -2}, "b": {"0": -2}}
