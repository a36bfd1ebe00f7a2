"""Tests that the documentation stays in sync with the code."""

import inspect
import re
from pathlib import Path

import pytest

from cartlake.catalog import queries

ROOT = Path(__file__).parents[1]
PAGES = [ROOT / "README.md", *sorted(ROOT.glob("docs/*.md"))]


def test_every_query_has_docstring_and_readme_entry():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in queries().items()
        if f"`{name}`" not in readme or not inspect.getdoc(query)
    ] == []


@pytest.mark.parametrize("page", PAGES, ids=lambda page: page.name)
def test_link_targets_exist(page):
    targets = re.findall(r"\]\(([^)#]+)", page.read_text(encoding="utf-8"))
    assert [target for target in targets if not (page.parent / target).exists()] == []
