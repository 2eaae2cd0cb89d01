"""Tests that jobs on wide tables limit the codegen method size and restore the session config afterwards."""

from fitloom.runtime import with_compiled_stages

HUGE_METHOD_LIMIT_CONF_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_huge_method_limit_is_set_during_job_unless_already_configured(spark):
    session = spark.newSession()
    job = with_compiled_stages(lambda s: s.conf.get(HUGE_METHOD_LIMIT_CONF_KEY))
    assert (
        job(session) == "8000"
        and session.conf.get(HUGE_METHOD_LIMIT_CONF_KEY, None) is None
    )
    session.conf.set(HUGE_METHOD_LIMIT_CONF_KEY, "20000")
    assert job(session) == session.conf.get(HUGE_METHOD_LIMIT_CONF_KEY) == "20000"
