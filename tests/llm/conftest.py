"""Fixtures for the corpus operator tests."""

import pytest

from linemill.session import BROADCAST_KEYS_CONF


@pytest.fixture
def without_broadcasts(as_if_large, configure) -> None:
    """Force the large-data code paths by disabling broadcasts and lowering the hot key threshold."""
    configure(BROADCAST_KEYS_CONF, 0)
