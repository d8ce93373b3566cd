from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from sparkmart.streaming.poll_ingest import embedded_database_url
from sparkmart.workspace import materialize_and_count, shared_folder


def get_input_dir(df) -> Path:
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df, odd_count = materialize_and_count(
        spark.range(9), F.col("id") % 2 == 1
    )
    assert (materialized_df.count(), odd_count) == (9, 4)
    assert get_input_dir(materialized_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="spark.sparkmart.jdbc.url"):
        embedded_database_url(cluster_session, "database")
