"""Shared fixtures for the text operator tests."""

import pytest

from tickertrail.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()
