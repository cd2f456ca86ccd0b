"""Test the query plans used for large corpora, where no lookup table is small enough to broadcast."""

import pytest

from hashmark.llm import near_duplicates, queries
from hashmark.llm.filter_audit import compute_filter_metrics
from hashmark.llm.language_id import identify_languages
from hashmark.llm.language_model import fit_language_model
from hashmark.llm.mixing import mix_sources
from hashmark.llm.secret_scan import scan_secrets
from hashmark.llm.url_filter import classify_urls, create_rule_table
from hashmark.toolkit.joins import BROADCAST_SETTING
from tests.support import assert_same_rows

NO_BROADCAST_SETTINGS = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
HOT_RULES = [("block", "hot", "/")]
LABEL_EXPRS = ("id AS doc_id", "1 AS quality", "0 AS toxic")


def test_results_are_unchanged_with_broadcast_disabled(
    spark, small_dir, pool, set_conf
):
    def run_jobs():
        jobs = (
            queries.secret_scan,
            queries.language_id,
            queries.source_mix,
            queries.near_dedup,
        )
        return list(pool.map(lambda job: job(spark, small_dir).toArrow(), jobs))

    baseline = run_jobs()
    set_conf(NO_BROADCAST_SETTINGS)
    for actual, expected in zip(run_jobs(), baseline):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("step", "n_joins"),
    [
        pytest.param(scan_secrets, 1, id="null ids"),
        pytest.param(
            lambda df: identify_languages(df, fit_language_model(df), ["id"]),
            3,
            id="host",
        ),
        pytest.param(mix_sources, 1, id="source"),
        pytest.param(
            lambda df: classify_urls(df, create_rule_table(df.sparkSession, HOT_RULES)),
            1,
            id="url",
        ),
        pytest.param(
            lambda df: near_duplicates._assign_candidate_buckets(
                df.select("id", "payload"), 3, 1
            ),
            1,
            id="signature",
        ),
        pytest.param(
            lambda df: compute_filter_metrics(df, df.selectExpr(*LABEL_EXPRS)),
            1,
            id="text",
        ),
    ],
)
def test_aqe_splits_skewed_join_keys(spark, set_conf, capsys, step, n_joins):
    set_conf(NO_BROADCAST_SETTINGS)
    set_conf(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_key_sql = "if(id % 3 = 0, 'hot', md5(string(id)))"
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "xxhash64(id) AS id",
        "id AS page_id",
        "if(id % 3 = 0, NULL, id * 64) AS doc_id",
        f"'token ' || {skewed_key_sql} AS text",
        "'en' AS lang",
        "string(NULL) AS declared",
        f"'x://' || {skewed_key_sql} || '/' || md5(string(id)) AS url",
        f"binary(md5({skewed_key_sql})) AS payload",
        f"{skewed_key_sql} AS host",
        "if(id % 3 = 1, 'hot', md5(string(id))) AS source",
    )
    (result_df := step(df)).toArrow()
    result_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("skew=true")
        >= n_joins
    )
