import random

import pytest


@pytest.fixture
def rng(request):
    return random.Random(request.node.name)


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins to exercise the join strategies used for a large corpus."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
