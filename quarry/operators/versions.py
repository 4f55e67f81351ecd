"""Tables that change by whole versions, on plain Parquet in any store that Spark reaches.

A version is a small file that names the folders in which the table's parts lie.  Data is
first written to folders of its own, and the file is put in place last, by renaming it.
So readers see all of a version or nothing of it, and a job that stops before that leaves
the former version as it was.  Parts that a version does not touch stay where they are.

One job at a time may change a table.  Old versions are removed only if this process made
them; those of earlier runs stay until someone deletes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

#: Former versions that stay readable by default.
KEPT = 10

_made: set[str] = set()


@dataclass(frozen=True)
class Version:
    """A version's number, 0 before the first, and the folder of each part, relative to the table."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)


def _store(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the class of its paths."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, in order; none if it does not exist."""
    files, to_path = _store(spark, path)
    if not files.exists(to_path(path)):
        return []
    return sorted(status.getPath().getName() for status in files.listStatus(to_path(path)))


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    """The published versions of the table at ``path``, oldest first."""
    names = folder_names(spark, f"{path}/versions")
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json") and name[0] != ".")


def read_version(spark: SparkSession, path: str, number: int | None = None) -> Version:
    """A published version, the newest unless ``number`` says otherwise."""
    if number is None:
        number = max(version_numbers(spark, path), default=0)
    if number == 0:
        return Version()
    pointer = f"{path}/versions/{number}.json"
    files, to_path = _store(spark, pointer)
    stream = files.open(to_path(pointer))
    try:
        return Version(number, json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def new_folder() -> str:
    """A folder, relative to the table, that no version has used."""
    name = f"data/{uuid.uuid4().hex}"
    _made.add(name)
    return name


def publish(spark: SparkSession, path: str, parts: dict[str, str], keep: int | None = KEPT) -> Version:
    """Make ``parts`` the newest version and drop those before the last ``keep`` former ones (None: keep all)."""
    before = version_numbers(spark, path)
    number = max(before, default=0) + 1
    files, to_path = _store(spark, path)
    draft, pointer = f"{path}/versions/.{uuid.uuid4().hex}", f"{path}/versions/{number}.json"
    stream = files.create(to_path(draft), False)
    stream.write(json.dumps(parts).encode())
    stream.close()
    if not files.rename(to_path(draft), to_path(pointer)):
        raise RuntimeError(f"{pointer} exists: another job has changed the table")
    _made.add(pointer)
    if keep is not None:
        _drop(spark, path, before[:-keep] if keep else before, before[-keep:] if keep else [])
    return Version(number, parts)


def _drop(spark: SparkSession, path: str, old: list[int], kept: list[int]) -> None:
    old = [number for number in old if f"{path}/versions/{number}.json" in _made]
    if not old:
        return
    used = {folder for number in [*kept, None] for folder in read_version(spark, path, number).parts.values()}
    used |= {"/".join(folder.split("/")[:2]) for folder in used}
    files, to_path = _store(spark, path)
    for number in old:
        for folder in read_version(spark, path, number).parts.values():
            whole = "/".join(folder.split("/")[:2])
            if folder not in used and whole in _made:
                files.delete(to_path(f"{path}/{folder if whole in used else whole}"), True)
        files.delete(to_path(f"{path}/versions/{number}.json"), False)


def read_parts(spark: SparkSession, path: str, folders: list[str]) -> DataFrame | None:
    """The rows of some of a version's folders together; None for no folder."""
    return spark.read.parquet(*[f"{path}/{folder}" for folder in folders]) if folders else None


def write_snapshot(df: DataFrame, path: str, keep: int | None = KEPT) -> None:
    """Publish ``df`` as the whole table."""
    folder = new_folder()
    df.write.parquet(f"{path}/{folder}")
    publish(df.sparkSession, path, {"all": folder}, keep)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """What ``write_snapshot`` published last; None before the first time."""
    return read_parts(spark, path, list(read_version(spark, path).parts.values()))
