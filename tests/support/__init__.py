"""Test table builders, single-machine reference implementations of the jobs, and result comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
