"""Run edge-case data through the large-input code paths and sample data through the defaults."""

import pytest


@pytest.fixture(autouse=True)
def hard_cases_as_if_large(request):
    callspec = getattr(request.node, "callspec", None)
    if callspec and callspec.params.get("data_dir") == "awkward":
        request.getfixturevalue("as_if_large")
