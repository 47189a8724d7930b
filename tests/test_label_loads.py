"""Saved label responses that are broken in part. The bodies are made up."""

import pytest

from clinical_lake.plans.common import TOKEN_KEY_CONF, token_key


def test_no_key_is_an_error(spark):
    configured = spark.conf.get(TOKEN_KEY_CONF)
    spark.conf.unset(TOKEN_KEY_CONF)
    try:
        with pytest.raises(ValueError):
            token_key(spark)
    finally:
        spark.conf.set(TOKEN_KEY_CONF, configured)
