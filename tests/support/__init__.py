"""Shared test data builders and comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
