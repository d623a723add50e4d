import os
from pathlib import Path

import pytest
from hypothesis import settings

from tests.llm.corpora import EDGE_CASE_TABLES, Corpus

settings.register_profile("steady", deadline=None, derandomize=True, database=None)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def generated_corpus():
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["generated", "odd", "empty"])
def corpus(request, tmp_path_factory):
    """Parametrize tests over generated, handwritten edge-case, and empty input tables."""
    if request.param == "generated":
        return request.getfixturevalue("generated_corpus")
    tables = EDGE_CASE_TABLES if request.param == "odd" else {}
    return Corpus.write(tmp_path_factory.mktemp(request.param), tables)
