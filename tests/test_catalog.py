from collections import Counter
from pathlib import Path

import growthledger
from growthledger.catalog import discover_queries

PACKAGE_DIR = Path(growthledger.__file__).parent


def test_readme_documents_every_builtin_query():
    readme = (PACKAGE_DIR.parent / "README.md").read_text(encoding="utf-8")
    names = [
        name
        for name, query in discover_queries().items()
        if query.__module__.endswith(".queries")
    ]
    assert [name for name in names if f"- `{name}`: " not in readme] == []


def test_sql_files_have_unique_names():
    name_counts = Counter(path.stem for path in PACKAGE_DIR.glob("*/sql/*.sql"))
    assert max(name_counts.values()) == 1
