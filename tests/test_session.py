"""Where checkpoints and written tables go."""

from __future__ import annotations

from tabulon.session import CHECKPOINT_CONF, OUTPUT_CONF, checkpoint_root, output_root, table_path


def test_settings_from_the_session_are_used(spark):
    assert checkpoint_root(spark) == spark.conf.get(CHECKPOINT_CONF)
    assert output_root(spark) == spark.conf.get(OUTPUT_CONF)
    assert table_path(spark, "tables", "x") == f"{spark.conf.get(OUTPUT_CONF)}/tables/x"
    assert spark.sparkContext.getCheckpointDir() is not None


def test_output_defaults_beside_checkpoints(spark):
    saved = spark.conf.get(OUTPUT_CONF)
    spark.conf.unset(OUTPUT_CONF)
    try:
        assert output_root(spark) == f"{spark.conf.get(CHECKPOINT_CONF)}/tabulon"
    finally:
        spark.conf.set(OUTPUT_CONF, saved)
