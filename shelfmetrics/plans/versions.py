"""Published versions: all outputs of a run switch at once, and earlier ones stay readable.

Below one root lie

``<output>/run=<id>/``    rows as written by one run, never changed afterwards
``versions/<n>.json``     a complete version: its label, and the folders of each output
``switches/<n>.json``     the version that readers see from then on; the last one counts

A version is complete once its file exists, and current once a switch names it. Both
are single small files that appear whole, so a run that stops at any step leaves
readers where they were. A reader asks once for the current version and then reads
every output from it, never a mixture. A version can keep most of an output's
partitions from the version before, which is how a few weeks of a fact are replaced.
The list of versions also tells which batches have been published.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfmetrics.plans import weekly_job
from shelfmetrics.sources import fs
from shelfmetrics.sources.parquet import exact_values, stored_schema, write_partitioned


@dataclass(frozen=True)
class Output:
    """Rows of one output: the folders that hold them, and the partition column, if any."""

    schema: T.StructType
    by: str | None
    folders: tuple[str, ...]


@dataclass(frozen=True)
class Version:
    number: int
    label: str
    outputs: dict[str, Output]


def new_run() -> str:
    return f"run={uuid.uuid4().hex[:12]}"


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    if not fs.exists(spark, folder):
        return []
    names = (path.rsplit("/", 1)[1] for path, _, _ in fs.list_files(spark, folder))
    return sorted(int(name[:-5]) for name in names if name.endswith(".json") and not name.startswith("."))


def _append(spark: SparkSession, folder: str, content: dict) -> int:
    """Write the next numbered file; when another run takes the number first, the one after it."""
    fs.mkdirs(spark, folder)
    number = max(_numbers(spark, folder), default=0) + 1
    while True:
        try:
            fs.write_new(spark, f"{folder}/{number:08d}.json", json.dumps(content))
            return number
        except FileExistsError:
            number += 1


def _load(spark: SparkSession, folder: str, number: int) -> dict:
    return json.loads(fs.read_text(spark, f"{folder}/{number:08d}.json"))


def commit(spark: SparkSession, root: str, label: str, outputs: dict[str, Output]) -> Version:
    """Record a complete version; readers do not see it before :func:`switch`."""
    stated = {name: {"schema": o.schema.jsonValue(), "by": o.by, "folders": list(o.folders)} for name, o in outputs.items()}
    return Version(_append(spark, f"{root}/versions", {"label": label, "outputs": stated}), label, outputs)


def version(spark: SparkSession, root: str, number: int) -> Version:
    stated = _load(spark, f"{root}/versions", number)
    outputs = {name: Output(T.StructType.fromJson(o["schema"]), o["by"], tuple(o["folders"])) for name, o in stated["outputs"].items()}
    return Version(number, stated["label"], outputs)


def versions(spark: SparkSession, root: str) -> list[Version]:
    """All complete versions, oldest first."""
    return [version(spark, root, n) for n in _numbers(spark, f"{root}/versions")]


def switch(spark: SparkSession, root: str, number: int, withdrawn: int | None = None) -> None:
    """From now on readers see this version; ``withdrawn`` is one that they must not return to."""
    _append(spark, f"{root}/switches", {"version": number, "withdrawn": withdrawn})


def current(spark: SparkSession, root: str) -> Version | None:
    """The version that readers see, or None before the first."""
    switches = _numbers(spark, f"{root}/switches")
    return version(spark, root, _load(spark, f"{root}/switches", switches[-1])["version"]) if switches else None


def withdrawn_versions(spark: SparkSession, root: str) -> set[int]:
    return {n for s in _numbers(spark, f"{root}/switches") if (n := _load(spark, f"{root}/switches", s)["withdrawn"]) is not None}


def roll_back(spark: SparkSession, root: str) -> Version | None:
    """Declare the current version bad and return to the one before; without one, nothing changes."""
    now = current(spark, root)
    if now is None:
        return None
    earlier = [n for n in _numbers(spark, f"{root}/versions") if n < now.number and n not in withdrawn_versions(spark, root)]
    if not earlier:
        return now
    switch(spark, root, earlier[-1], withdrawn=now.number)
    return version(spark, root, earlier[-1])


def read(spark: SparkSession, root: str, of: Version, name: str) -> DataFrame:
    """One output's rows in one version."""
    output = of.outputs[name]
    if not output.folders:
        return spark.createDataFrame([], output.schema)
    paths = [f"{root}/{name}/{folder}" for folder in output.folders]
    if output.by is None:
        return spark.read.schema(output.schema).parquet(*paths)
    schema = T.StructType([*stored_schema(output.schema, output.by).fields, T.StructField("run", T.StringType())])
    return exact_values(spark.read.option("basePath", f"{root}/{name}").schema(schema).parquet(*paths), output.schema, output.by)


def write_output(root: str, name: str, df: DataFrame, by: str | None) -> Output:
    """Write the rows of one output for a version yet to be committed."""
    run = new_run()
    if by is None:
        df.write.parquet(f"{root}/{name}/{run}")
    else:
        write_partitioned(df, f"{root}/{name}/{run}", by)
    return Output(df.schema, by, (run,))


def replace_partitions(spark: SparkSession, root: str, name: str, before: Output, rows: DataFrame, values: Iterable[object]) -> Output:
    """``before`` with its partitions of the given values replaced by ``rows``; others are not rewritten."""

    def partitions(folder: str) -> list[str]:
        return [folder] if "/" in folder else [f"{folder}/{p}" for p in fs.list_folders(spark, f"{root}/{name}/{folder}") if "=" in p]

    replaced = {f"{before.by}={value}" for value in values}
    kept = [p for folder in before.folders for p in partitions(folder) if p.split("/")[1] not in replaced]
    (run,) = write_output(root, name, rows, before.by).folders
    return Output(before.schema, before.by, (*kept, *partitions(run)))


def publish_batch(spark: SparkSession, root: str, label: str, tables: dict[str, DataFrame]) -> Version:
    """Run the weekly job on one batch and let readers see its four outputs, exactly once.

    Labels are dates as text. A batch that already has a version is not run again, so a
    repeated call only makes up for a switch that a stopped one missed. A batch older than
    the current one becomes a version, but readers stay where they are; nor do they return
    to a withdrawn version. A refused batch raises ``UnfitSnapshot`` and leaves no version.
    """
    found = next((v for v in versions(spark, root) if v.label == label), None)
    if found is None:
        run = new_run()
        folders = {name: f"{root}/{name}/{run}" for name in weekly_job.OUTPUTS}
        published = weekly_job.publish_outputs(spark, tables, folders, {}, report=f"{root}/left_out_rows/{run}")
        outputs = {name: Output(published.schemas[name], published.partition_columns[name], (run,)) for name in weekly_job.OUTPUTS}
        found = commit(spark, root, label, outputs)
    now = current(spark, root)
    if (now is None or now.label < label) and found.number not in withdrawn_versions(spark, root):
        switch(spark, root, found.number)
    return found
