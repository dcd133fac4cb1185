from pyspark.sql.functions import spark_partition_id

from optionbook.sources.folders import PortfolioFolders


def test_listing_scans_each_folder_in_a_separate_task(spark, tmp_path, monkeypatch):
    paths = [
        f"{folder}/{portfolio}/book.csv"
        for folder in ("a", "b", "c")
        for portfolio in (1, 2)
    ]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).touch()
    inputs = []
    original_in_tasks = PortfolioFolders._in_tasks

    def spy_in_tasks(self, df, action):
        inputs.append(df)
        return original_in_tasks(self, df, action)

    monkeypatch.setattr(PortfolioFolders, "_in_tasks", spy_in_tasks)
    assert (
        sorted(
            row.path
            for row in PortfolioFolders(spark, str(tmp_path)).listing().collect()
        )
        == paths
    )
    assert sorted(
        row[0] for row in inputs[0].select(spark_partition_id()).collect()
    ) == [0, 1, 2]


def test_listing_empty_root_returns_no_files(spark, tmp_path):
    assert PortfolioFolders(spark, str(tmp_path)).listing().collect() == []
