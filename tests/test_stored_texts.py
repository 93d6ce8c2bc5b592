"""Wide tables repeat the texts of their postings and are stored small."""

from pathlib import Path

import pyarrow.parquet as pq
from matchwright.plans.jobs import labeled_pairs_by_views


def codecs(folder: str) -> set[str]:
    return {pq.read_metadata(part).row_group(0).column(0).compression for part in Path(folder).glob("*.parquet")}


def test_labeled_pairs_by_views_are_stored_small(spark, data_dir, tmp_path):
    labeled_pairs_by_views(spark, str(data_dir / "sf0.001"), out_root=str(tmp_path))
    assert codecs(f"{tmp_path}/pairs") == {"ZSTD"}
