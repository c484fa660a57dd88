import os
from pathlib import Path

import pytest

#: Python workers import the library too, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture()
def documents(spark):
    """Documents from (doc_id, text) rows, with further columns that no operator may trip over."""
    def build(rows):
        return spark.createDataFrame(
            [(i, text, "x", f"src{n % 3}", None) for n, (i, text) in enumerate(rows)],
            "doc_id long, text string, component_id string, source string, n_chars long")
    return build
