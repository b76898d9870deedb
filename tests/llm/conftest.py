from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame

from spotgauge.session import session_options
from tests.llm.corpus import LARGE_DATA_CONF

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(params=["broadcasting", "shuffling"])
def either_plan(request, spark) -> Iterator[None]:
    with session_options(
        spark, LARGE_DATA_CONF if request.param == "shuffling" else {}
    ):
        yield
