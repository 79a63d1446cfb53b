"""Fixtures for the corpus tests."""

import pytest

from gaugelake.llm import exchange


@pytest.fixture
def limit_fan_out(monkeypatch):
    """Return a function that caps the direct shard fan-out, so that even a small corpus needs relays."""
    return lambda max_shards: monkeypatch.setattr(exchange, "MAX_FAN_OUT", max_shards)
