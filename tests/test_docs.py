"""Every batch job says what it does and is listed in the README."""

from pathlib import Path

from postlens.plans.catalog import JOBS

README = (Path(__file__).resolve().parent.parent / "README.md").read_text(encoding="utf-8")


def test_every_job_is_documented():
    missing_doc = [name for name, fn in JOBS.items() if not (fn.__doc__ or "").strip()]
    missing_readme = [name for name in JOBS if f"`{name}`" not in README]
    assert not missing_doc, missing_doc
    assert not missing_readme, missing_readme
