"""Tests for the scorebook library."""

import pytest

pytest.register_assert_rewrite("tests.support")
