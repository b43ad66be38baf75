import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text, source) rows."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "a") for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, "en", s, len(t) if t is not None else None) for i, t, s in rows], SCHEMA
        )

    return build
