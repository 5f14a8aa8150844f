"""Versioned model storage, the model_versions table and command channels.

Layout under a store root (a folder every executor can reach):

    models/<name>/v=<version>/users, items, id_map   factor models
    models/<name>/v=<version>/layers, classes         networks
    model_versions/                                    one row per complete version
    messages/                                          announcements on named channels

A version's files are written first and its `model_versions` row last, so a reader that only
trusts rows never sees a half-written model. The row also says when the version was published, on
how many rows it was trained and with which parameters. Older versions are kept; their folders stay
valid for readers that loaded them lazily.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.operators.factors import FactorModel
from fitserve.operators.longest_first import by_length
from fitserve.operators.network import Network

VERSIONS_SCHEMA = "name string, version bigint, kind string, path string, created_at timestamp, training_rows bigint, parameters string"
MESSAGES_SCHEMA = "channel string, data string, sent_at timestamp"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


@dataclass
class ModelStore:
    spark: SparkSession
    root: str

    @property
    def versions_path(self) -> str:
        return os.path.join(self.root, "model_versions")

    @property
    def messages_path(self) -> str:
        return os.path.join(self.root, "messages")

    def version_dir(self, name: str, version: int) -> str:
        return os.path.join(self.root, "models", name, f"v={version}")

    # --- model_versions -------------------------------------------------------------------

    def versions(self, name: str | None = None) -> DataFrame:
        if path_exists(self.spark, self.versions_path):
            df = self.spark.read.schema(VERSIONS_SCHEMA).parquet(self.versions_path)
        else:
            df = self.spark.createDataFrame([], VERSIONS_SCHEMA)
        return df if name is None else df.where(F.col("name") == name)

    def latest_version(self, name: str) -> int | None:
        row = self.versions(name).agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def has_version(self, name: str, version: int) -> bool:
        return self.versions(name).where(F.col("version") == version).limit(1).count() > 0

    def next_version(self, name: str) -> int:
        latest = self.latest_version(name)
        return 0 if latest is None else latest + 1

    def record(
        self, name: str, version: int, kind: str, training_rows: int | None = None, parameters: dict | None = None,
        published_at: dt.datetime | None = None,
    ) -> None:
        """Publish a version whose folder is complete; everything in that folder appears at once."""
        stated = None if parameters is None else json.dumps(parameters, sort_keys=True)
        row = [(name, int(version), kind, self.version_dir(name, version), published_at or dt.datetime.now(dt.timezone.utc), training_rows, stated)]
        self.spark.createDataFrame(row, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(self.versions_path)

    def _resolve(self, name: str, version: int | None) -> int:
        if version is None:
            version = self.latest_version(name)
            if version is None:
                raise FileNotFoundError(f"no complete version of model {name!r} in {self.root}")
        elif not self.has_version(name, version):
            raise FileNotFoundError(f"version {version} of model {name!r} is not complete")
        return version

    # --- factor models --------------------------------------------------------------------

    def save_factors(
        self, name: str, model: FactorModel, version: int | None = None, id_map: DataFrame | None = None,
        training_rows: int | None = None, parameters: dict | None = None,
    ) -> int:
        """Write both factor tables (and the id map) into a new version folder, then record it."""
        version = self.next_version(name) if version is None else version
        if self.has_version(name, version):
            return version
        self.write_factors(self.version_dir(name, version), model, id_map)
        self.record(name, version, "factors", training_rows, parameters)
        return version

    def write_factors(self, folder: str, model: FactorModel, id_map: DataFrame | None = None) -> FactorModel:
        """Write both factor tables (and the id map) without publishing them; returns the model as written."""
        model.users.select("id", F.col("features").cast("array<double>")).write.mode("overwrite").parquet(os.path.join(folder, "users"))
        by_length(model.items).write.mode("overwrite").parquet(os.path.join(folder, "items"))
        if id_map is not None:
            id_map.write.mode("overwrite").parquet(os.path.join(folder, "id_map"))
        return self._read_factors(folder)

    def _read_factors(self, folder: str, version: int | None = None) -> FactorModel:
        users = self.spark.read.parquet(os.path.join(folder, "users"))
        items = self.spark.read.parquet(os.path.join(folder, "items")).select("id", "features")
        return FactorModel(users, items, version)

    def load_factors(self, name: str, version: int | None = None) -> FactorModel:
        version = self._resolve(name, version)
        return self._read_factors(self.version_dir(name, version), version)

    def load_items_by_length(self, name: str, version: int | None = None) -> DataFrame:
        """The stored items with their vectors' lengths, for `operators.longest_first`."""
        return self.spark.read.parquet(os.path.join(self.version_dir(name, self._resolve(name, version)), "items"))

    def save_id_map(self, name: str, id_map: DataFrame) -> int:
        """Publish a new version with this id map and the factors of the version before it.

        Factors are stored under the original ids, so a new map doesn't touch them. Before the first
        training there are none.
        """
        latest = self.latest_version(name)
        nothing = self.spark.createDataFrame([], "id bigint, features array<double>")
        model = FactorModel(nothing, nothing) if latest is None else self.load_factors(name, latest)
        return self.save_factors(name, model, id_map=id_map)

    def load_id_map(self, name: str, version: int | None = None) -> DataFrame:
        version = self._resolve(name, version)
        return self.spark.read.parquet(os.path.join(self.version_dir(name, version), "id_map"))

    # --- networks -------------------------------------------------------------------------

    def save_classifier(
        self, name: str, net: Network, version: int | None = None, training_rows: int | None = None, published_at: dt.datetime | None = None
    ) -> int:
        """Write layer parameters and the class dictionary into a new version folder, then record it."""
        version = self.next_version(name) if version is None else version
        if self.has_version(name, version):
            return version
        folder = self.version_dir(name, version)
        net.to_long(self.spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "layers"))
        classes = [(i, c) for i, c in enumerate(net.classes)]
        self.spark.createDataFrame(classes, "class_index int, label string").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "classes")
        )
        self.record(name, version, "network", training_rows, published_at=published_at)
        return version

    def load_classifier(self, name: str, version: int | None = None) -> Network:
        version = self._resolve(name, version)
        folder = self.version_dir(name, version)
        rows = self.spark.read.parquet(os.path.join(folder, "layers")).collect()
        classes = [r["label"] for r in self.spark.read.parquet(os.path.join(folder, "classes")).orderBy("class_index").collect()]
        acts: dict[int, str] = {}
        for r in rows:
            acts[r["layer"]] = r["activation"]
        net = Network.from_rows([(r["layer"], r["src"], r["dst"], r["w"]) for r in rows], classes, [acts[i] for i in sorted(acts)])
        net.extra["version"] = version
        return net

    def load_layers(self, name: str, version: int | None = None) -> DataFrame:
        version = self._resolve(name, version)
        return self.spark.read.parquet(os.path.join(self.version_dir(name, version), "layers"))

    # --- channels -------------------------------------------------------------------------

    def announce(self, channel: str, data: str) -> None:
        """Append a message to a channel, as a builder does after publishing a version."""
        row = [(channel, data, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(self.messages_path)

    def messages(self) -> DataFrame:
        if path_exists(self.spark, self.messages_path):
            return self.spark.read.schema(MESSAGES_SCHEMA).parquet(self.messages_path)
        return self.spark.createDataFrame([], MESSAGES_SCHEMA)
