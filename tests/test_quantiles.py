import math
import random
import statistics
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.builders import frame
from tests.support.compare import assert_same_rows
from tractloom.operators.quantiles import Quantile, exact_cuts, exact_median
from tractloom.session import setting

AMOUNTS = st.one_of(
    st.none(),
    st.integers(-5, 5).map(float),
    st.floats(-1e300, 1e300, allow_subnormal=False),
    st.floats(1000, 1000.001),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(
        st.lists(AMOUNTS, min_size=1, max_size=12), min_size=15, max_size=20
    )
)
def test_exact_median_matches_statistics_median(spark, groups):
    df = frame(
        spark,
        "key int, amount double",
        [(key, v) for key, values in enumerate(groups) for v in values],
    )
    non_null_groups = [[v for v in values if v is not None] for values in groups]
    expected = [
        (key, len(values), statistics.median(values) if values else None)
        for key, values in enumerate(non_null_groups)
    ]
    assert_same_rows(exact_median(df, ["key"], "amount"), expected, 1e-15)


def test_exact_median_handles_null_keys_nan_and_extra_counts(spark):
    null_key_rows = [(None, 1000 + i * 1e-9) for i in range(9)]
    df = frame(
        spark,
        "key string, amount double",
        [*null_key_rows, ("a", math.nan), ("a", 1.0), ("b", None)],
    )
    result_df = exact_median(df, ["key"], "amount", counts={"n_rows": "true"})
    assert_same_rows(
        result_df,
        [(None, 9, 9, null_key_rows[4][1]), ("a", 1, 2, 1.0), ("b", 0, 1, None)],
        0,
    )


def test_exact_median_handles_hot_key_with_distinct_values_in_one_bucket(spark):
    df = spark.range(300_001).selectExpr(
        "IF(id % 3 = 0, -1, id % 50) AS key", "1e9 + id / 1048576 AS amount"
    )
    result_df = exact_median(df, ["key"], "amount").filter("key = -1")
    assert_same_rows(result_df, [(-1, 100_001, 1e9 + 150_000 / 1048576)], 0)


def test_weighted_quantiles_without_grouping_keys(spark):
    rng = random.Random(3)
    pairs = sorted(
        (500 + rng.randrange(200) * 1e-6, rng.randint(1, 9) / 2) for _ in range(500)
    )
    cumulative_weights = list(accumulate(weight for _, weight in pairs))
    quantiles = {f"cut_{k}": Quantile(k, 5) for k in range(1, 6)}
    expected = [
        next(
            v
            for (v, _), w in zip(pairs, cumulative_weights)
            if w * 5 >= cumulative_weights[-1] * k
        )
        for k in range(1, 6)
    ]
    result_df = exact_cuts(
        frame(spark, "amount double, mass double", pairs),
        [],
        "amount",
        quantiles,
        weight="mass",
    )
    assert_same_rows(result_df, [(500, cumulative_weights[-1], *expected)], 0)


def test_task_count_scales_with_input_and_session_config_is_unchanged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tractloom.parallel._SCAN_BYTES_PER_TASK", 100_000)
    monkeypatch.setattr("tractloom.parallel._SHUFFLE_BYTES_PER_TASK", 1000)
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    max_task_counts = []
    for n_groups in (5000, 20_000):
        path = f"{tmp_path}/{n_groups}"
        spark.range(3 * n_groups).selectExpr(
            "id DIV 3 AS key", "id AS amount"
        ).write.parquet(path)
        sc.setLocalProperty("spark.jobGroup.id", path)
        try:
            with setting(
                spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
            ):
                result_df = exact_median(spark.read.parquet(path), ["key"], "amount")
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert (
            result_df.filter("n_values = 3 AND median = 3 * key + 1").count()
            == result_df.count()
            == n_groups
        )
        tracker = sc.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(path)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        max_task_counts.append(
            max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        )
    assert max_task_counts[1] >= 3 * max_task_counts[0]
    assert spark.conf.getAll == original_conf
