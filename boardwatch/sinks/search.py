"""Search-index sink: one document per row, one index per result set and date.

With ``hosts`` the Elasticsearch Spark connector is used (it must be on the
classpath; the index is created on first write, and no document id is set, so
a rerun adds documents again).  Without hosts, the documents are written as
JSON lines under ``<fallback_dir>/<index>/``, one file set per index, Korean
text unescaped, ready for a bulk loader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONNECTOR = "org.elasticsearch.spark.sql"


def documents(df: DataFrame) -> DataFrame:
    """Rows as documents: dates become yyyy-MM-dd text, other fields keep their names."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "date":
            cols.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_index(
    df: DataFrame,
    index: str,
    hosts: str | None = None,
    options: dict | None = None,
    fallback_dir: str | None = None,
    mode: str = "append",
) -> None:
    docs = documents(df)
    if hosts:
        opts = {"es.nodes": hosts, "es.resource": index, "es.index.auto.create": "true"}
        opts.update(options or {})
        docs.write.format(CONNECTOR).options(**opts).mode(mode).save()
        return
    if not fallback_dir:
        raise ValueError("either hosts or fallback_dir is needed")
    docs.write.mode(mode).option("ignoreNullFields", "false").json(os.path.join(fallback_dir, index))
