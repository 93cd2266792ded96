import inspect
import re
from pathlib import Path

from riskloom.queries import (
    features,
    ingest,
    monitoring,
    profile,
    scoring,
    serving,
    streams,
    training,
)


def test_readme_query_table_matches_docstrings():
    readme = Path(features.__file__).with_name("README.md").read_text()
    docstrings = {
        name: function.__doc__
        for module in (
            features,
            ingest,
            monitoring,
            profile,
            scoring,
            serving,
            streams,
            training,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", readme, re.MULTILINE)) == docstrings
    )
