"""A survey of the keys and value types in raw JSON files, to read before loading them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.session import ensure_checkpoint_dir
from playmart.sources import json_load, tables

PROFILE_RAW_JSON_SQL = """
WITH texts AS (SELECT 'log' AS dataset, line AS record FROM log_lines UNION ALL SELECT 'songs', body FROM song_files),
records AS (SELECT row_number() OVER () AS id, * FROM texts WHERE json_valid(record) AND CASE WHEN json_valid(record) THEN json_type(record) END = 'OBJECT'),
totals AS (SELECT dataset, count(*) AS n_all FROM records GROUP BY dataset),
expected AS (SELECT 'log' AS dataset, regexp_extract(json_path, '''(.*)''', 1) AS json_key FROM log_jsonpaths
             UNION ALL SELECT 'songs', unnest(['num_songs', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location',
                                               'artist_name', 'song_id', 'title', 'duration', 'year'])),
fields AS (SELECT dataset, f.key AS json_key, CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type,
                  CASE WHEN f.type = 'VARCHAR' THEN strlen(json_extract_string(f.value, '$')) END AS bytes
           FROM records, json_each(record) AS f),
found AS (SELECT dataset, json_key, value_type, count(*) AS n_records, max(bytes) AS max_bytes FROM fields GROUP BY ALL),
keys AS (SELECT dataset, json_key FROM found UNION SELECT * FROM expected),
present AS (SELECT dataset, json_key, coalesce(sum(n_records), 0) AS n FROM keys LEFT JOIN found USING (dataset, json_key) GROUP BY ALL)
SELECT f.*, (dataset, json_key) IN (SELECT (dataset, json_key) FROM expected) AS expected FROM (
  SELECT * FROM found UNION ALL
  SELECT dataset, json_key, 'missing', CAST(n_all - n AS BIGINT), NULL FROM present JOIN totals USING (dataset) WHERE n_all > n) AS f"""

_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _fields(text: str) -> dict | None:
    """The keys and values of a text that is exactly one JSON object; of a repeated key, the last value."""
    try:
        record = json.loads(text, parse_int=float, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    return record if isinstance(record, dict) else None


def _count_fields(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch, dataset, key and value type: records and the longest text.  A NULL key counts the records themselves."""
    for batch in batches:
        found: dict[tuple, list] = {}
        for dataset, text in zip(batch["dataset"], batch["record"]):
            fields = _fields(text)
            if fields is None:
                continue
            found.setdefault((dataset, None, None), [0, None])[0] += 1
            for key, value in fields.items():
                # Half of a surrogate pair can be escaped in JSON but is no text.
                entry = found.setdefault((dataset, key.encode("utf-8", "replace").decode(), _TYPES[type(value)]), [0, None])
                entry[0] += 1
                if isinstance(value, str):
                    entry[1] = max(entry[1] or 0, len(value.encode("utf-8", "replace")))
        yield pd.DataFrame([(*where, *counts) for where, counts in found.items()],
                           columns=["dataset", "json_key", "value_type", "n_records", "max_bytes"]).astype({"max_bytes": "Int64"})


def top_level_key(path: str) -> str:
    """The key of the record that a JSON path such as ``$['a']`` or ``$.a.b`` starts from."""
    match = re.match(r"""\$(?:\[(['"])(?P<quoted>.*?)\1\]|\.(?P<plain>[^.\[]+))""", path)
    if not match:
        raise ValueError(f"{path} names no key")
    return match["quoted"] if match["plain"] is None else match["plain"]


def profile_raw_json(records: DataFrame, expected: dict[str, Sequence[str]]) -> DataFrame:
    """Per dataset, key and value type: how many records have it, and the longest text in UTF-8 bytes.

    ``records`` is (dataset, record); texts that are not exactly one JSON object are skipped.
    ``expected`` gives the keys that a dataset's load reads.  Records without a key count as
    ``missing``.  Spark's own JSON functions reject objects that repeat a key, so records are
    read in Python, which sends on only the counts of each batch.
    """
    counted = (records.filter("record is not null").mapInPandas(
        _count_fields, "dataset string, json_key string, value_type string, n_records bigint, max_bytes bigint")
        .groupBy("dataset", "json_key", "value_type").agg(F.sum("n_records").alias("n_records"), F.max("max_bytes").alias("max_bytes")))
    # Both steps below read the counts, a row for each key and type; the records are read once.
    ensure_checkpoint_dir(records.sparkSession)
    counted = counted.checkpoint()
    found = counted.filter("json_key is not null")
    totals = counted.filter("json_key is null").select("dataset", F.col("n_records").alias("n_all"))
    wanted = records.sparkSession.createDataFrame([(d, k, True) for d, keys in expected.items() for k in dict.fromkeys(keys)],
                                                  "dataset string, json_key string, expected boolean")
    present = found.groupBy("dataset", "json_key").agg(F.sum("n_records").alias("n"))
    missing = (present.join(wanted, ["dataset", "json_key"], "full").join(totals, "dataset")
               .select("dataset", "json_key", F.lit("missing").alias("value_type"), (F.col("n_all") - F.coalesce("n", F.lit(0))).alias("n_records"),
                       F.lit(None).cast("bigint").alias("max_bytes")).filter("n_records > 0"))
    return found.unionByName(missing).join(wanted, ["dataset", "json_key"], "left").withColumn("expected", F.coalesce("expected", F.lit(False)))


def run_profile_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, data_dir).select(F.lit("log").alias("dataset"), F.col("line").alias("record"))
    files = tables.song_files(spark, data_dir).select(F.lit("songs").alias("dataset"), F.col("body").alias("record"))
    paths = json_load.mapping_paths(tables.log_jsonpaths(spark, data_dir))
    return profile_raw_json(lines.unionByName(files), {"log": [top_level_key(p) for p in paths], "songs": schemas.STAGING_SONGS.columns})
