"""Helpers for the tests of corpus operators. All texts are made up."""

from __future__ import annotations

import pytest

from odd_texts import ODD_TEXTS


@pytest.fixture
def corpus(spark):
    """Builds a table of documents with an extra column whose name an operator might use itself."""

    def make(rows):
        rows = [(i, t, "s", "en", None) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, `row` string")

    return make


@pytest.fixture
def odd_corpus(corpus):
    return corpus([*enumerate(ODD_TEXTS), (6, "one"), (None, "no id"), (None, None)])
