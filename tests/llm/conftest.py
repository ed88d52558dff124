import pytest

from stridemill.llm import steps


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every intermediate table that the test materializes."""
    plans = []
    original_materialize = steps.materialize

    def materialize_spy(df, folder):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, folder)

    monkeypatch.setattr(steps, "materialize", materialize_spy)
    return plans
