"""Load, streaming and daily jobs return the same rows regardless of the raw tables' directory layout."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import discover_jobs
from tallyhouse.feeds import FEEDS, FILE_NAME, LOADED_AT
from tests.support import assert_same_rows

_LOAD_DAY_SCHEMA = pa.schema({"load_day": pa.date32()})
LAYOUTS = {
    "flat folder": {"max_rows_per_file": 100, "max_rows_per_group": 100},
    "partitioned": {"partitioning": ds.partitioning(_LOAD_DAY_SCHEMA, flavor="hive")},
    "nested": {"partitioning": ds.partitioning(_LOAD_DAY_SCHEMA)},
    "by-a-column": {"partitioning": [FILE_NAME], "partitioning_flavor": "hive"},
}


@pytest.fixture(scope="module")
def laid_out(messy, tmp_path_factory) -> list[str]:
    folders = []
    for name, write_options in LAYOUTS.items():
        folder = tmp_path_factory.mktemp(name)
        shutil.copy(f"{messy}/delivery_lines.parquet", folder)
        for feed in FEEDS:
            table = pq.read_table(f"{messy}/{feed.raw_table}.parquet")
            table = table.append_column("load_day", table[LOADED_AT].cast(pa.date32()))
            ds.write_dataset(
                table,
                folder / f"{feed.raw_table}.parquet",
                format="parquet",
                **write_options,
            )
        folders.append(str(folder))
    return folders


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in discover_jobs()
        if name.startswith(("load_", "stream_", "warehouse_daily"))
    ],
)
def test_job_output_is_independent_of_input_layout(spark, messy, laid_out, name):
    with ThreadPoolExecutor(5) as pool:
        single_file_result, *layout_results = pool.map(
            lambda folder: discover_jobs()[name](spark, folder).toArrow(),
            [messy, *laid_out],
        )
    for actual in layout_results:
        assert_same_rows(actual, single_file_result)
