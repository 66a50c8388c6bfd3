"""Pages from one file are read by many tasks."""

import pytest

from quarry.sources.tables import SCHEMAS
from quarry.streaming import ingest


def test_pages_of_one_file(spark, tmp_path):
    # made-up pages
    pages = spark.createDataFrame([(i, "shop", "u", "<p>x") for i in range(40)], SCHEMAS["portal_pages"])
    pages.coalesce(1).write.parquet(f"{tmp_path}/in")
    dealt, read = [], ingest.portal.page_contents
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ingest.portal, "page_contents", lambda df: dealt.append(df.rdd.getNumPartitions()) or read(df))
        ingest.ingest_portal_pages(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/check")
    assert dealt == [spark.sparkContext.defaultParallelism]
    assert spark.read.parquet(f"{tmp_path}/out/pages").count() == 40
