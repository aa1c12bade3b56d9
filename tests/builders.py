"""Builders for small test inputs. All adverts, companies and addresses are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hireloom.settings import BROADCAST_BYTES, EDGES_PER_TASK, ROWS_PER_SHARD
from hireloom.sources import datasets

DATASETS = (
    datasets.SEARCH_RUNS,
    datasets.API_REPLIES,
    datasets.LANDING_FILES,
    datasets.RAW_POSTINGS,
    datasets.MIRROR_POSTINGS,
    datasets.POSTING_FEED,
)

# Force large-scale query plans on small inputs: no broadcasts, salted keys, many partitions.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.key: "-1",
    ROWS_PER_SHARD.key: "20",
    EDGES_PER_TASK.key: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(day, hour=0, minute=0, second=0, microsecond=0):
    """Return a timestamp in October 2026."""
    return datetime(2026, 10, day, hour, minute, second, microsecond)


def make_posting(advert_id, **fields):
    return {"id": str(advert_id), "load_date": at(5), **fields}


def make_feed_record(record_id, advert_id, load_date, **fields):
    return {"record_id": record_id, "id": advert_id, "load_date": load_date, **fields}


def make_salary_fields(amount):
    return {"salary_min": float(amount), "salary_max": float(amount)}


def reply(request_id, page, count=1, results=(), **fields):
    body = json.dumps({"count": count, "results": list(results)})
    defaults = {
        "run_id": 1,
        "country": "gb",
        "job_title": "baker",
        "requested_at": at(1),
        "status_code": 200,
    }
    return {"request_id": request_id, "page": page, "body": body, **defaults, **fields}


def make_landing_file(file_path, jobs=(), role="baker", country="gb", **fields):
    run_id, _, file_name = file_path.partition("/")
    content = json.dumps(
        {"job_title_short": role, "country": country, "jobs": list(jobs)}, indent=2
    )
    defaults = {
        "run_id": int(run_id),
        "file_name": file_name,
        "landed_at": at(1),
        "content": content,
    }
    return {"file_path": file_path, **defaults, **fields}


def make_arrow_table(dataset, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(dataset.schema))


def make_dataframe(spark, dataset, rows):
    """Build a DataFrame from dicts using the dataset's schema. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(dataset, rows), dataset.schema)


def add_parquet_file(data_dir, dataset, rows):
    """Write ``rows`` to a new Parquet file in the dataset's folder."""
    folder = Path(dataset.path(str(data_dir)))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(dataset, rows),
        folder / f"part-{len(list(folder.iterdir())):03d}.parquet",
    )


def write_tables(data_dir, files=1, **rows_by_table):
    """Write every dataset to ``data_dir``. Tables that aren't specified are written empty."""
    for dataset in DATASETS:
        rows = rows_by_table.get(dataset.name, [])
        for index in range(files):
            add_parquet_file(data_dir, dataset, rows[index::files])
    return str(data_dir)
