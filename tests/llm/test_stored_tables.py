"""What tables on the shared folder leave behind."""

import time

from ledgerloom.llm.tables import stored


def test_a_stored_table_leaves_no_shuffle_files(spark):
    def shuffle_files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before = shuffle_files()
    stored(spark.range(1000).repartition(4, "id"), "test")
    until = time.time() + 20
    while (left := shuffle_files() - before) and time.time() < until:
        time.sleep(0.5)
    assert not left
