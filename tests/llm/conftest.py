from __future__ import annotations

from typing import NamedTuple

import pytest

from tests.llm.samples import build_edge_case_corpus, write_corpus


class Corpus(NamedTuple):
    """Directories of an operator's raw input (``given``) and its cleaned equivalent (``meant``)."""

    given: str
    meant: str


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Corpus:
    """Build an edge-case corpus with conflicting columns, duplicate rows and null or reused IDs."""
    texts, labels, benchmark_items = build_edge_case_corpus()
    rows = list(texts.items())
    invalid_rows = [
        *rows[:5],
        (None, "no id"),
        (None, None),
        (rows[-1][0], " a lesser text"),
    ]
    return Corpus(
        write_corpus(
            tmp_path_factory.mktemp("given"),
            rows + invalid_rows,
            labels * 2,
            benchmark_items * 2,
        ),
        write_corpus(tmp_path_factory.mktemp("meant"), rows, labels, benchmark_items),
    )


@pytest.fixture(scope="session")
def no_documents(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("none"), [], [], [])


@pytest.fixture(params=["exported", "awkward", "empty"])
def corpus(request, exports, awkward, no_documents) -> Corpus:
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
        return awkward
    data_dir = no_documents if request.param == "empty" else f"{exports}/sf0.001"
    return Corpus(data_dir, data_dir)
