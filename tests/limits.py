"""Lowers size thresholds so that small tables exercise the large-scale code paths."""

from contextlib import contextmanager

import pytest

from basketloom.operators import (
    cooccurrence,
    copurchase,
    factorization,
    reconciliation,
    relays,
    scoring,
    skew,
)


@contextmanager
def lowered_size_limits(spark):
    """Temporarily disable automatic broadcast joins and lower size thresholds so that a few rows make a key hot."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_TASK", 10)
        patch.setattr(scoring, "MAX_BROADCAST_VECTORS", 3)
        patch.setattr(scoring, "TILE_VECTORS", 12)
        patch.setattr(factorization, "PAIRS_PER_BLOCK", 40)
        patch.setattr(relays, "VALUES_PER_NODE", 4000)
        patch.setattr(relays, "FAN_IN", 2)
        patch.setattr(reconciliation, "TEXTS_PER_TILE", 12)
        patch.setattr(cooccurrence, "MEMBERS_PER_PART", 3)
        patch.setattr(copurchase, "HUB_ITEMS", 12)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
