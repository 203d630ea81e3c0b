import pytest

from tests.support import get_physical_plan


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during a test."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    return plans
