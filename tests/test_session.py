import pyarrow as pa

from hourlake.session import BATCH_BYTES_CONF, MAX_FIELDS_CONF, OPEN_FILES_CONF, prepare
from hourlake.sources.workspace import CHECKPOINT_DIR_CONF, new_work_dir, shared_dir


def test_work_dirs_live_under_the_sessions_checkpoint_folder(spark):
    base = spark.conf.get(CHECKPOINT_DIR_CONF)
    assert shared_dir(spark) == base.rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/") + "/hourlake/job-")
    assert spark.conf.get(CHECKPOINT_DIR_CONF) == base  # never replaced when set


def test_prepare_only_raises_the_field_limit(spark):
    spark.conf.set(MAX_FIELDS_CONF, "500")
    prepare(spark)
    assert spark.conf.get(MAX_FIELDS_CONF) == "500"
    spark.conf.set(MAX_FIELDS_CONF, "100")
    prepare(spark)
    assert int(spark.conf.get(MAX_FIELDS_CONF)) >= 103


def test_tables_by_hour_are_written_without_sorting(spark):
    """Sorting wide rows before they are written would spill them."""
    spark.conf.set(OPEN_FILES_CONF, "0")
    prepare(spark)
    assert int(spark.conf.get(OPEN_FILES_CONF)) > 24
    spark.conf.set(OPEN_FILES_CONF, "500")
    prepare(spark)
    assert spark.conf.get(OPEN_FILES_CONF) == "500"


def test_long_texts_go_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    spark.conf.unset(BATCH_BYTES_CONF)
    prepare(spark)
    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 40_000_000 and max(found) < 10_000_000
    spark.conf.set(BATCH_BYTES_CONF, "1m")
    prepare(spark)
    assert spark.conf.get(BATCH_BYTES_CONF) == "1m"
    spark.conf.unset(BATCH_BYTES_CONF)
