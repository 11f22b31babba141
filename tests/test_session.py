"""Tests for temporary Spark configuration overrides."""

from contextlib import ExitStack
from millrace.session import CODEGEN_METHOD_LIMIT_CONF, compilable_code, using_settings

((LIMIT, COMPILABLE),) = CODEGEN_METHOD_LIMIT_CONF.items()


def test_overlapping_contexts_restore_config_after_last_exit(spark):
    with using_settings(spark, {LIMIT: "65535"}), ExitStack() as first_context:
        first_context.enter_context(compilable_code(spark))
        with compilable_code(spark):
            first_context.close()
            assert spark.conf.get(LIMIT) == COMPILABLE
        assert spark.conf.get(LIMIT) == "65535"
