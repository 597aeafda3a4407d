"""Sample corpus fixture."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample_dir(small_dir) -> str:
    """Path to a corpus of about a thousand documents."""
    return str(Path(small_dir).with_name("sf0.01"))
