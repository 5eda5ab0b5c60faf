"""Folders of ZIP files are read member by member."""

import pytest
from cohortlens.sources.zip_folder import zip_folder_lines


def test_folder_without_archives(spark, tmp_path):
    assert zip_folder_lines(spark, str(tmp_path)).collect() == []
