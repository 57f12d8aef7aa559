"""Detection jobs against independent reference SQL over the same tables."""

from __future__ import annotations

import pytest

from ledgermend.operators import detect
from ledgermend.plans import detection
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck

CASES = [
    (detection.open_debits, detect.OPEN_DEBITS_SQL),
    (detection.open_debits_null_aware, detect.OPEN_DEBITS_NULL_AWARE_SQL),
    (detection.open_markers, detect.OPEN_MARKERS_SQL),
    (detection.candidate_log_rows, detect.CANDIDATE_LOG_ROWS_SQL),
    (detection.users_per_hand, detect.USERS_PER_HAND_SQL),
    (detection.hand_facts, detect.HAND_FACTS_SQL),
    (detection.plain_candidates, detect.PLAIN_CANDIDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    import os
    from tests.conftest import data_root

    path = os.path.join(data_root(), folder)
    got = job(spark, path)
    expected = duck(path).execute(sql).fetchall()
    assert_same_rows(spark_rows(got), expected, label=f"{job.__name__}@{folder}")
