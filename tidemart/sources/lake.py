"""Published tables: Parquet folders under a root, made visible together.

A stage writes each of its tables to a fresh folder ``<root>/<layer>/<table>/run=<id>`` and only
then appends one commit record. A commit may cover several layers. Readers follow each layer's
latest commit, so they see either all of a stage's new tables or none of them; a stage that stops
half-way leaves only unreferenced folders, and a rerun writes new ones. The commit log is itself a
Parquet table written by Spark's commit protocol, one file for each commit, so a commit appears
atomically.

A table may consist of many parts, each a folder of its own with a label, such as a delivery or a
month. A job that adds or changes some rows writes only their parts and commits these with the
folders of all the others.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.sources.tables import read_if_written


class PublishError(RuntimeError):
    """A job refused to publish: the message lists the offending keys, columns or counts."""


_COMMIT_SCHEMA = "sequence bigint, run_id string, layer string, tables array<struct<name: string, schema: string, parts: map<string, string>>>"
WHOLE = ""  # the only part of a table that isn't divided
CODEC = "zstd"  # tables are mostly ids, which the default codec leaves at their full length


@dataclass(frozen=True)
class Published:
    """A table as of one commit: its schema and the folder of each part."""

    schema: str
    parts: dict[str, str]


class Lake:
    """A root folder of published tables grouped in layers (staging, core, mart, reports)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[tuple[str, str], str] = {}  # of the tables that this object wrote last

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def new_run(self) -> str:
        return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"

    def write(self, layer: str, name: str, df: DataFrame, run_id: str, **options: str) -> str:
        """Writes one table of a pending commit; returns its folder. Not visible until committed."""
        path = f"{self.root}/{layer}/{name}/run={run_id}"
        writer = df.write.mode("overwrite").option("compression", CODEC)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.parquet(path)
        self._schemas[layer, name] = df.schema.json()
        return path

    def write_parts(self, layer: str, name: str, df: DataFrame, run_id: str, by: str, dealt: bool = False) -> dict[str, str]:
        """Writes rows to the parts that the text column ``by`` names; returns the folder of every part with rows.

        ``by`` itself isn't stored. Rows are dealt out by part, and large parts are split over several tasks; ``dealt``
        rows, as ``written_parts`` returns them, lie together by part already.
        """
        path = f"{self.root}/{layer}/{name}/run={run_id}"
        rows = df if dealt else df.hint("rebalance", by)
        rows.write.mode("overwrite").option("compression", CODEC).partitionBy(by).parquet(path)
        self._schemas[layer, name] = df.drop(by).schema.json()
        written = self.written_parts(layer, name, run_id, by)
        folders = {unquote(file.rsplit("/", 2)[1]) for file in written.inputFiles()}  # listed without reading them
        return {unquote(f.split("=", 1)[1]): f"{path}/{f}" for f in folders if f.startswith(f"{by}=")}

    def written_parts(self, layer: str, name: str, run_id: str, by: str) -> DataFrame:
        """The rows that this object's ``write_parts`` wrote last, with the column ``by``."""
        schema = T.StructType.fromJson(json.loads(self._schemas[layer, name]))
        return self.spark.read.schema(schema.add(by, T.StringType())).parquet(f"{self.root}/{layer}/{name}/run={run_id}")

    def commit(self, layer: str, paths: Mapping[str, str | dict[str, str]], run_id: str) -> None:
        """``publish`` for one layer."""
        self.publish({layer: paths}, run_id)

    def publish(self, changes: Mapping[str, Mapping[str, str | dict[str, str]]], run_id: str) -> None:
        """Makes the given tables current, all layers at once. Other tables of these layers stay.

        ``changes`` maps layer and table to a folder, or to the folders of all parts.
        """
        rows, sequence = [], time.time_ns()
        for layer, tables in changes.items():
            current = self.current(layer)
            for name, parts in tables.items():
                parts = {WHOLE: parts} if isinstance(parts, str) else dict(parts)
                before = current.get(name)
                if before and set(parts.values()) <= set(before.parts.values()):
                    schema = before.schema
                else:
                    schema = self._schemas.get((layer, name)) or self.spark.read.parquet(*parts.values()).schema.json()
                current[name] = Published(schema, parts)
            rows.append((sequence, run_id, layer, [(n, t.schema, t.parts) for n, t in sorted(current.items())]))
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._commits)

    def current(self, layer: str) -> dict[str, Published]:
        """The layer's tables as of its latest commit (empty if never committed)."""
        log = read_if_written(self.spark.read.schema(_COMMIT_SCHEMA), self._commits)
        if log is None:
            return {}
        latest = log.where(F.col("layer") == layer).agg(F.max_by("tables", "sequence").alias("tables")).first()["tables"]
        return {t["name"]: Published(t["schema"], t["parts"]) for t in latest or []}

    def current_paths(self, layer: str) -> dict[str, dict[str, str]]:
        """The folders of the layer's tables, by table and part."""
        return {name: table.parts for name, table in self.current(layer).items()}

    def read(self, table: Published, parts: set[str] | None = None) -> DataFrame:
        """A table, or only some of its parts; labels that it doesn't have are passed over."""
        paths = [p for label, p in sorted(table.parts.items()) if parts is None or label in parts]
        schema = T.StructType.fromJson(json.loads(table.schema))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def tables(self, layer: str) -> dict[str, DataFrame]:
        """All tables of a layer, from one and the same commit."""
        return {name: self.read(table) for name, table in self.current(layer).items()}

    def table(self, layer: str, name: str) -> DataFrame:
        table = self.current(layer).get(name)
        if table is None:
            raise KeyError(f"no published table {layer}.{name} under {self.root}")
        return self.read(table)

    def has(self, layer: str, name: str) -> bool:
        return name in self.current(layer)
