"""The feature table agrees, event by event, with the separately checked jobs."""

from pyspark.sql import functions as F

from compare import compare, rows_of_spark
from riskframe import schema
from riskframe.plans import jobs


def test_feature_columns_equal_the_standalone_jobs(spark, data_root):
    raw = f"{data_root}/odd"
    feats = jobs.build_train_features(spark, raw)
    keys = [schema.CUSTOMER, schema.EVENT]

    def check(cols, other):
        got = feats.select(*keys, *cols)
        assert compare(rows_of_spark(got), rows_of_spark(other.select(*keys, *cols))) == []

    check(["hour", "weekday", "time_diff", "td_lt_10s", "td_lt_1m", "td_lt_5m", "td_lt_30m", "cnt_1d", "sum_1d", "mean_1d", "cnt_7d", "sum_7d", "mean_7d"],
          jobs.customer_velocity_features(spark, raw))
    check(["fast_ops_ratio"], jobs.burst_ratio_features(spark, raw))
    check(["device_missing", "browser_missing", "timezone_missing", "voip_flag", "rdp_flag", "compromised_flag"], jobs.device_risk_flags(spark, raw))
    check(["mean_amt", "std_amt", "amt_zscore", "log_amt"], jobs.amount_zscore_standard(spark, raw))

    events = jobs.read_events(spark, raw, "train_events").select(*keys, schema.SESSION)
    prof = jobs.customer_amount_profile(spark, raw)
    check(["num_events", "max_amt"], events.join(prof, schema.CUSTOMER))
    cs = jobs.customer_session_profile(spark, raw)
    check(["cust_avg_num_events_per_session", "cust_max_num_events_per_session", "cust_avg_sum_amt_per_session", "cust_max_sum_amt_per_session"],
          events.join(cs, schema.CUSTOMER))
    sp = jobs.session_profile(spark, raw).drop("n_customers")
    with_session = events.join(sp, events[schema.SESSION].eqNullSafe(sp[schema.SESSION])).drop(sp[schema.SESSION])
    check([c for c in sp.columns if c != schema.SESSION], with_session)

    g = jobs.global_gap_statistics(spark, raw).first()
    assert feats.select("mean_time_diff", "median_time_diff", "max_time_diff").distinct().collect() == [
        (g["mean_time_diff"], g["median_time_diff"], g["max_time_diff"])
    ]
    assert feats.count() == events.count()
    assert feats.where(F.col("operaton_amt").isNull()).count() == 0
