from __future__ import annotations

from glob import glob

import pytest

from topictrends import session


def shuffle_files(spark) -> set[str]:
    return set(glob(f"{spark.conf.get('spark.local.dir', '/tmp')}/blockmgr-*/*/shuffle_*.data"))


@pytest.mark.parametrize("save", [session.store, session.materialize])
def test_stored_results_leave_no_shuffle_files(spark, save):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting, before = spark.conf.get(name, None), shuffle_files(spark)
    dealt = spark.range(1000).repartition(4, "id")
    kept = save(dealt)
    assert not shuffle_files(spark) - before
    assert sorted(r.id for r in kept.collect()) == list(range(1000)) and spark.conf.get(name, None) == setting
    dealt.count()
    assert dealt.count() == 1000 and save(dealt).count() == 1000
