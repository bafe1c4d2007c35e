"""Tests that the README examples run as written."""

import re
from pathlib import Path

from tableferry import session


def test_readme_examples_run(spark, data_root, table, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "build_session", lambda: spark)
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    namespace = {"data": data_root / "sf0.001", "work": tmp_path}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)

    assert namespace["result"].counts["inserted"] > 0
    assert table("levels").read().dtypes == [("id", "bigint"), ("level", "double")]
    assert (
        namespace["recent"].count()
        == namespace["by_year"].where("year = 2024").count()
        > 0
    )
