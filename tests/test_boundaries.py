"""The library and its tests stand alone: they import neither the entry module nor _checks."""

import re
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]
FORBIDDEN = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)


def test_no_imports_across_the_boundary():
    offenders = [
        str(p.relative_to(ROOT))
        for folder in ("workforce", "tests")
        for p in (ROOT / folder).rglob("*.py")
        if FORBIDDEN.search(p.read_text())
    ]
    assert offenders == []


def test_library_names_no_data_folder():
    offenders = [str(p.relative_to(ROOT)) for p in (ROOT / "workforce").rglob("*.py") if "testdata" in p.read_text()]
    assert offenders == []
