import pytest
from pyspark.errors import PySparkException

from growthledger.llm.stages import stored_stage, version_of
from tests.support import collect_sorted_rows


def test_reruns_failed_stage_and_reuses_completed_stage(spark, tmp_path):
    failing_df = spark.range(3, numPartitions=3).selectExpr(
        "IF(id = 2, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        stored_stage(spark, str(tmp_path), "numbers", lambda: failing_df)
    for compute in (lambda: spark.range(3), pytest.fail):
        assert collect_sorted_rows(
            stored_stage(spark, str(tmp_path), "numbers", compute)
        ) == [(0,), (1,), (2,)]


def test_version_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    versions = [version_of(spark, [str(tmp_path)])]
    for name, content in [("a", "one"), ("b", "two"), ("a", "three")]:
        (tmp_path / "day=1" / name).write_text(content)
        versions.append(version_of(spark, [str(tmp_path)]))
    assert (
        len(set(versions)) == 4 and version_of(spark, [str(tmp_path)]) == versions[-1]
    )
