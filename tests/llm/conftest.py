from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Build documents from (doc_id, text, source) rows."""
    def build(*rows):
        full = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    return build
