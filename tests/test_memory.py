import platform

import pytest

from tallyrank.memory import trim_native_memory


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc can be trimmed"
)
def test_native_memory_is_trimmed_once_per_interval(spark):
    assert trim_native_memory(spark, min_interval=0)
    assert not trim_native_memory(spark, min_interval=3600)
