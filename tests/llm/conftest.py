"""A local session for the corpus operators."""

from __future__ import annotations

import tempfile

import pytest

from matchday.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix="llm-ckpt-"))
    yield session
