import pytest

from clickmill import workspace
from clickmill.session import settings
from clickmill.storage import Location

ALLOW_CORE_CONF_SETTINGS = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}


def test_scratch_uses_shared_dir_and_cleans_up_only_its_own_folder(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with settings(spark, ALLOW_CORE_CONF_SETTINGS), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with workspace.scratch(spark, "step") as scratch:
            saved_df, counts = scratch.save_counted(spark.range(10), even="id % 2 = 0")
            assert (saved_df.count(), counts) == (10, {"even": 5})
            assert Location(spark, str(tmp_path)).names() == ["kept", scratch.name]
    assert Location(spark, str(tmp_path)).names() == ["kept"]


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with settings(spark, ALLOW_CORE_CONF_SETTINGS), settings(
        spark, {"spark.checkpoint.dir": ""}
    ):
        with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
            workspace.get_shared_dir(spark)


def test_directory_listing_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a,b c"
    for name in ("n=10", "n=9", "{x,y}"):
        (folder / name).mkdir(parents=True)
    assert Location(spark, str(folder)).names() == ["n=10", "n=9", "{x,y}"]
    assert Location(spark, str(folder)).numbers("n=") == [9, 10]
    assert Location(spark, str(folder / "n=9")).names() == []
