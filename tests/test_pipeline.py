"""The feature pipeline: shape of its tables, one row per event, rerun and resume."""

from riskframe import schema
from riskframe.operators.cleaning import clean_events
from riskframe.operators.frequency import FrequencyEncoder, fit_frequencies_long, with_hour
from riskframe.plans import pipeline
from riskframe.sources import store
from riskframe.sources.tables import read_events, read_labels


def test_fresh_run_rerun_and_resume_give_the_same_tables(spark, data_root, scratch):
    raw = f"{data_root}/sf0.001"
    fresh = {r["table_name"]: r["rows"] for r in pipeline.prepare_feature_tables(spark, raw, f"{scratch}/a").collect()}
    rerun = {r["table_name"]: r["rows"] for r in pipeline.prepare_feature_tables(spark, raw, f"{scratch}/a").collect()}
    assert fresh == rerun

    # A run that stopped after cleaning and fitting is resumed by the next one.
    layout = pipeline.Layout(f"{scratch}/b")
    prepared = pipeline.clean_stage(spark, raw, layout)
    pipeline.frequency_stage(spark, prepared, layout)
    resumed = {r["table_name"]: r["rows"] for r in pipeline.prepare_feature_tables(spark, raw, f"{scratch}/b").collect()}
    assert resumed == fresh

    for split in schema.SPLITS:
        assert fresh[f"prepared_{split}"] == read_events(spark, raw, split).count()
    train = read_events(spark, raw, "train_events")
    assert fresh["train_part_features"] == train.count()
    labelled_keys = read_labels(spark, raw).select(*schema.EVENT_KEYS).distinct()
    assert fresh["train_features"] == train.join(labelled_keys, list(schema.EVENT_KEYS), "left_semi").count()
    assert fresh["test_features"] == read_events(spark, raw, "test_events").count()


def test_forced_rerun_adds_attempts_and_keeps_rows(spark, data_root, scratch):
    raw = f"{data_root}/sf0.001"
    out = f"{scratch}/forced"
    first = {r["table_name"]: r["rows"] for r in pipeline.prepare_feature_tables(spark, raw, out).collect()}
    again = {r["table_name"]: r["rows"] for r in pipeline.prepare_feature_tables(spark, raw, out, force=True).collect()}
    assert again == first
    layout = pipeline.Layout(out)
    attempts = [c for c in store.children(spark, layout.train) if c.startswith(store.ATTEMPT_PREFIX)]
    assert len(attempts) == 2
    both = pipeline.load_labelled_rows(spark, [layout.train, layout.train])
    assert both.count() == 2 * first["train_features"]


def test_a_table_older_than_its_input_is_built_again(spark, scratch):
    path = f"{scratch}/table"
    build = lambda rows: store.materialize(spark, path, lambda: spark.range(rows), newer_than=store.written_at(spark, f"{scratch}/input"))
    store.write_table(spark.range(1), f"{scratch}/input")
    assert build(1)[1] and not build(2)[1]
    store.write_table(spark.range(3), f"{scratch}/input")
    table, built = build(3)
    assert built and table.count() == 3


def test_frequency_tables_of_a_stopped_fit_are_replaced(spark, data_root, scratch):
    folder = f"{scratch}/frequency"
    old, new = (clean_events(read_events(spark, f"{data_root}/odd", s)) for s in ("train_events", "test_events"))
    pipeline.fit_frequency_store(spark, old, folder)
    # A second fit ended before it had written any of the named tables.
    store.write_table(fit_frequencies_long(with_hour(new)), f"{folder}/_all_keys")
    resumed = pipeline.fit_frequency_store(spark, new, folder)
    fresh = pipeline.fit_frequency_store(spark, new, f"{scratch}/fresh")
    for name in schema.FREQUENCY_TABLES:
        assert sorted(map(str, resumed[name].collect())) == sorted(map(str, fresh[name].collect())), name
