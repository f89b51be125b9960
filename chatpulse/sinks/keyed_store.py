"""A keyed table in hash buckets, where an upsert rewrites only the buckets that it touches.

A row's bucket follows from its key. A manifest names, for each bucket, the folder with its present
files. An upsert writes the touched buckets into a new folder and then a new manifest; all other
files stay as they are. Readers take the newest manifest, so they see all of an upsert or nothing,
and a failed one leaves the store as it was. Of two upserts at once the second to finish fails, where
the file system never renames a file onto another, and may be repeated. Files that no manifest names
any more stay on disk for readers that began earlier; a retention job of the storage may delete them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatpulse.sinks.paths import filesystem

BUCKET = "__bucket"


class StoreChanged(RuntimeError):
    """Another writer finished first."""


def _manifests(spark: SparkSession, root: str) -> list[int]:
    fs, path = filesystem(spark, f"{root}/manifests")
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    """version, keys, buckets (their number), schema, and folders (bucket: folder); null before the
    first upsert."""
    versions = _manifests(spark, root)
    if not versions:
        return None
    text = spark.read.text(f"{root}/manifests/{versions[-1]}.json", wholetext=True).first()[0]
    return {**json.loads(text), "version": versions[-1]}


def _write_manifest(spark: SparkSession, root: str, manifest: dict) -> None:
    """Write the whole file under another name, then give it its own unless that is taken."""
    fs, target = filesystem(spark, f"{root}/manifests/{manifest['version']}.json")
    _, draft = filesystem(spark, f"{root}/manifests/draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(manifest).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise StoreChanged(f"{root} has a newer version than the one this upsert started from")


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, root: str, manifest: dict, buckets: list[int] | None = None) -> DataFrame:
    schema = StructType.fromJson(manifest["schema"])
    folders = [f"{root}/data/{folder}/{BUCKET}={b}" for b, folder in manifest["folders"].items() if buckets is None or int(b) in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _touched(rows: DataFrame, manifest: dict) -> list[int]:
    return [r[0] for r in rows.select(_bucket(manifest["keys"], manifest["buckets"])).distinct().collect()]


def read_store(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame | None:
    """The store's rows, or None before the first upsert. With `keys` (the key columns), only the rows
    that have one of these, read from their buckets alone."""
    manifest = read_manifest(spark, root)
    if manifest is None or keys is None:
        return manifest and _read(spark, root, manifest)
    return _read(spark, root, manifest, _touched(keys, manifest)).join(keys.select(*manifest["keys"]).distinct(), manifest["keys"], "left_semi")


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: list[str], buckets: int = 64) -> DataFrame:
    """Replace the rows whose key is in `updates`, add the others, and return the store.

    `updates` must be unique on `keys`, have no null in them and the store's columns. It is read more
    than once, so persist what is expensive. The number of `buckets` is fixed by the first upsert; some
    hundred megabytes each are a good size. An upsert without rows changes nothing but creates the
    store."""
    manifest = read_manifest(spark, root) or {"version": 0, "keys": keys, "buckets": buckets, "folders": {}, "schema": updates.schema.jsonValue()}
    if manifest["keys"] != keys:
        raise ValueError(f"{root} is keyed by {manifest['keys']}, not {keys}")
    columns = [f["name"] for f in manifest["schema"]["fields"]]
    rows, touched = updates.select(*columns), []
    if manifest["folders"]:
        touched = _touched(rows, manifest)
        if not touched:
            return _read(spark, root, manifest)
        rows = _read(spark, root, manifest, touched).join(rows.select(*keys), keys, "left_anti").select(*columns).unionByName(rows)
    return _rewrite(spark, root, manifest, touched, rows)


def remove(spark: SparkSession, root: str, gone: DataFrame) -> DataFrame | None:
    """Remove the rows whose key is in `gone` and return the store; only their buckets are rewritten."""
    manifest = read_manifest(spark, root)
    touched = _touched(gone, manifest) if manifest else []
    if not touched:
        return manifest and _read(spark, root, manifest)
    return _rewrite(spark, root, manifest, touched, _read(spark, root, manifest, touched).join(gone.select(*manifest["keys"]), manifest["keys"], "left_anti"))


def _rewrite(spark: SparkSession, root: str, manifest: dict, touched: list[int], rows: DataFrame) -> DataFrame:
    """Write `rows` as all that the touched buckets hold, then the manifest that says so."""
    folder = uuid.uuid4().hex
    # The hint gathers each bucket into few files of even size.
    (rows.withColumn(BUCKET, _bucket(manifest["keys"], manifest["buckets"])).hint("rebalance", BUCKET)
     .write.partitionBy(BUCKET).parquet(f"{root}/data/{folder}"))
    fs, path = filesystem(spark, f"{root}/data/{folder}")
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    new = {n.removeprefix(f"{BUCKET}="): folder for n in names if n.startswith(f"{BUCKET}=")}
    kept = {b: f for b, f in manifest["folders"].items() if int(b) not in touched}
    manifest = {**manifest, "version": manifest["version"] + 1, "folders": {**kept, **new}}
    _write_manifest(spark, root, manifest)
    return _read(spark, root, manifest)
