"""Every query whose result SQL can state returns exactly that, on realistic and on odd tables."""

import pytest

from bidloom.session import map_concurrently
from tests.comparing import assert_matches_sql, physical_plan
from tests.statements import REFERENCE_SQL

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_statement(spark, sample_dir, odd_dir, written_plans, query):
    def compare(data_dir):
        result = query(spark, data_dir)
        assert_matches_sql(result, REFERENCE_SQL[query], data_dir)
        return physical_plan(result)

    plans = map_concurrently(spark, compare, [sample_dir, odd_dir]) + written_plans
    assert not [step for step in UNSCALABLE_OPERATORS for plan in plans if step in plan]
