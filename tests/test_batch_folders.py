import os

from pyspark.sql.types import LongType, StructField, StructType

from vidpulse.session import work_dir
from vidpulse.sources.batch_folders import BatchFolders, current_folders, read_folders

NUMBERS = StructType([StructField("n", LongType())])


def stored(spark, path):
    return sorted(r.n for r in read_folders(spark, current_folders(spark, path), NUMBERS).collect())


def test_folders_stay_few_and_hold_every_row_once(spark):
    path = work_dir(spark, "merged")
    table = BatchFolders(path, NUMBERS, merge_every=3)
    for number in range(31):
        if number == 14:  # a restarted job knows nothing of what it wrote before
            table = BatchFolders(path, NUMBERS, merge_every=3)
        for _ in range(1 + (number in (9, 12))):  # a batch repeated after a lost commit
            table.write(spark.range(number * 2, number * 2 + 2, 1, 1).toDF("n"), "some-query-1", number)
        assert len(current_folders(spark, path)) <= 3 * 3
        if number % 5 == 0:
            assert stored(spark, path) == list(range(number * 2 + 2))
    assert stored(spark, path) == list(range(62))
    assert len(os.listdir(path)) < 31


def test_an_unfinished_merge_does_not_count(spark):
    path = work_dir(spark, "unfinished")
    for number in range(3):
        BatchFolders(path, NUMBERS, merge_every=3).write(spark.range(number, number + 1).toDF("n"), "q", number)
    spark.range(2).toDF("n").write.parquet(f"{path}/_batch=q-0_2")
    os.remove(f"{path}/_batch=q-0_2/_SUCCESS")
    assert stored(spark, path) == [0, 1, 2]
    BatchFolders(path, NUMBERS, merge_every=3).write(spark.range(3, 4).toDF("n"), "q", 3)
    assert stored(spark, path) == [0, 1, 2, 3] and len(current_folders(spark, path)) == 2
    assert current_folders(spark, f"{path}/none") == [] and stored(spark, f"{path}/none") == []
