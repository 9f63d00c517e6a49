"""Results do not depend on how many shuffle partitions a session uses."""

import pytest

from danmuflow.plans import activity, catalog, ingest, text


@pytest.mark.parametrize("job", [activity.weekday_hour_matrix, activity.peak_playback_minutes,
                                 catalog.title_activity_ranking, ingest.segments_until_gap,
                                 ingest.store_key_violations, text.top_words],
                         ids=lambda j: j.__name__)
def test_same_result_with_one_or_many_partitions(spark, data_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(repr, job(spark, data_dir).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
