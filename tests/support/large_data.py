"""Force small test datasets through the code paths used for large data."""

from contextlib import contextmanager

import pytest

from topicmill.operators import joins, ordered
from topicmill.session import default_settings


@contextmanager
def paths_of_large_data(spark):
    """Temporarily split ordered data into many small blocks and disable broadcast joins."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "OFFSET_BLOCK_BITS", 2)
        patch.setattr(ordered, "SAMPLED_BLOCK_ROWS", 8)
        patch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield
