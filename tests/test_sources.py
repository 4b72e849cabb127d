"""Table reads: the known schema is reused only while the folder is unchanged."""

from __future__ import annotations

from gondola.sources.tables import read_table


def test_reads_follow_appends_and_new_columns(spark, tmp_out):
    spark.range(3).selectExpr("id AS article_id").write.parquet(f"{tmp_out}/article.parquet")
    first = read_table(spark, tmp_out, "article")
    again = read_table(spark, tmp_out, "article")
    assert again.schema == first.schema
    assert sorted(r.article_id for r in again.collect()) == [0, 1, 2]

    spark.range(3, 5).selectExpr("id AS article_id").write.mode("append").parquet(f"{tmp_out}/article.parquet")
    appended = read_table(spark, tmp_out, "article")
    assert sorted(r.article_id for r in appended.collect()) == [0, 1, 2, 3, 4]

    spark.range(2).selectExpr("id AS article_id", "'x' AS article_code").write.mode("overwrite") \
        .parquet(f"{tmp_out}/article.parquet")
    widened = read_table(spark, tmp_out, "article")
    assert widened.columns == ["article_id", "article_code"]
    assert sorted(tuple(r) for r in widened.collect()) == [(0, "x"), (1, "x")]


def test_recommended_settings_keep_given_values(spark):
    from gondola.session import RECOMMENDED_CONF, apply_recommended_conf

    key = "spark.sql.adaptive.skewJoin.enabled"
    spark.conf.set(key, "false")
    try:
        applied = apply_recommended_conf(spark)
        assert key not in applied
        assert spark.conf.get(key) == "false"
        for k, v in applied.items():
            assert spark.conf.get(k) == v == RECOMMENDED_CONF[k]
    finally:
        spark.conf.unset(key)
