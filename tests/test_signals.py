import pytest

from creditlake.plans import signals
from creditlake.plans.signals_sql import SIGNALS_SQL
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", list(SIGNALS_SQL))
def test_matches_reference_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(signals, name)(spark, folder), duck(SIGNALS_SQL[name], folder))
