from tests.llm.test_queries import JOBS
from tests.support import measured


def drop_alternate_shuffle_outputs(spark):
    """Simulate losing one of two executors: drop every other map output so each stage is partially recomputed."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_statuses = tracker.shuffleStatuses().values().iterator()
    while shuffle_statuses.hasNext():
        shuffle_status = shuffle_statuses.next()
        for map_index in range(0, len(shuffle_status.mapStatuses()), 2):
            shuffle_status.removeMapOutput(map_index, block_manager_id)
    tracker.incrementEpoch()
    spark.catalog.clearCache()


def test_jobs_return_same_rows_after_partial_shuffle_output_loss(
    spark, small_dir, pool, set_conf
):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def collect_sorted(df):
        return sorted(map(repr, df.collect()))

    result_dfs = list(pool.map(lambda job: job(spark, small_dir), JOBS))
    expected = list(pool.map(collect_sorted, result_dfs))
    drop_alternate_shuffle_outputs(spark)
    with measured(spark) as rerun_metrics:
        assert [collect_sorted(df) for df in result_dfs] == expected
    assert all(expected) and rerun_metrics["shuffled"] > 0
