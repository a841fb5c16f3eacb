"""Analyses that read the clean tables many times clean the extracts only once."""

from __future__ import annotations

import pytest

from basketry.plans import catalog


@pytest.mark.parametrize("name", ["business_insights", "measures_in_selection", "measures_by_slicer"])
def test_extracts_are_cleaned_once(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(catalog, "_written", lambda spark, df, *rest: df)
    files = getattr(catalog, name)(spark, f"{data_dir}/sf0.001").inputFiles()
    assert files and not [f for f in files if "/sf0.001/" in f]
