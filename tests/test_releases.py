"""Published tables change together or not at all. The rows are made up for the tests."""

import pytest

from seasonscope.plans import season_files


def shown(spark, ws):
    return {t: sorted(map(str, spark.table(ws.table(t)).collect())) for t in season_files.PUBLISHED}


def test_ordinary_tables_are_not_replaced(spark, small_dir):
    ws = season_files.new_workspace(spark, "releases-test")
    spark.range(3).write.saveAsTable(ws.table("players"))
    with pytest.raises(RuntimeError, match="players"):
        season_files.publish_all_tables(spark, small_dir, mode="overwrite", workspace=ws)
    assert spark.table(ws.table("players")).count() == 3
