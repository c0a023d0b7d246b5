import re
from pathlib import Path

import pytest

from factorloom.llm import queries
from factorloom.sources.location import Location
from tests.comparison import assert_matches_sql, get_physical_plan


@pytest.mark.parametrize(
    "query", [queries.formatted_chats, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_sql(
        query(spark, sample), Path(sample), queries.read_reference_sql(query.__name__)
    )


@pytest.mark.parametrize(
    "query",
    [queries.formatted_chats, queries.personal_data_spans, queries.secret_spans],
)
def test_physical_plans_contain_no_python_udfs(spark, data_root, monkeypatch, query):
    plans, write = [], Location.write_parquet
    monkeypatch.setattr(
        Location,
        "write_parquet",
        lambda self, df: plans.append(get_physical_plan(df)) or write(self, df),
    )
    plans.append(get_physical_plan(query(spark, str(data_root / "sf0.001"))))
    assert len(plans) > 1 and not re.search("Python|Pandas|Arrow", "".join(plans))
