from __future__ import annotations

import pytest

from farfield.queries import grid
from farfield.queries.__main__ import main
from tests.compare import assert_same_rows


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert (
        f"cell_counts {grid.cell_counts.__doc__}" in help_text
        and "new_folder" not in help_text
    )


def test_cli_writes_or_previews_result(spark, odd_dir, tmp_path, capsys):
    main(["cell_counts", odd_dir, "--out", f"{tmp_path}/cells"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cells"), grid.cell_counts(spark, odd_dir)
    )
    main(["count_points", odd_dir])
    assert "n_points" in capsys.readouterr().out
