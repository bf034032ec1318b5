import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or longer rows; missing columns are null."""

    def build(rows):
        return spark.createDataFrame([(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS)

    return build
