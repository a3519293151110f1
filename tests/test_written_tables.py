"""Report jobs leave their tables below the checkpoint folder, where other jobs read them."""

from __future__ import annotations

import pytest

from cogniframe.plans import etl
from cogniframe.session import checkpoint_dir


@pytest.mark.parametrize("job, lazy", [(etl.current_sheet_versions, "current"), (etl.sheet_rejects, "rejects"), (etl.score_tables, "score_tables")])
def test_result_is_what_was_written(spark, small_dir, job, lazy):
    result = job(spark, small_dir)
    files = result.inputFiles()
    assert files and all(f"{checkpoint_dir(spark)}/{job.__name__}/" in f for f in files)
    expected = getattr(etl.ReportFrames.from_folder(spark, small_dir), lazy)
    assert result.columns == expected.columns
    assert result.exceptAll(expected).isEmpty() and expected.exceptAll(result).isEmpty()
