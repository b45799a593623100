"""Shared corpus fixtures for the text operator tests."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return corpus.write(
        tmp_path_factory.mktemp("odd-corpus"), corpus.make_edge_case_docs()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
