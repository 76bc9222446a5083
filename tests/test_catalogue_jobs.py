"""Jobs that need only the catalogue work in a folder that holds nothing else."""

import pytest

from marquee.plans import jobs


@pytest.mark.parametrize("name", ["row_count_min_threshold", "no_null_movie_titles", "duplicate_movie_ids",
                                  "resolve_bridge_keys"])
def test_catalogue_is_enough(spark, data_dir, scratch, name):
    spark.read.parquet(f"{data_dir}/sf0.001/movies_metadata.parquet").write.parquet(f"{scratch}/movies_metadata.parquet")
    assert getattr(jobs, name)(spark, scratch).count() > 0
