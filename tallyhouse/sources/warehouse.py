"""Versioned table storage with atomic multi-table commits."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from hashlib import sha256
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.layout import TableLayout
from tallyhouse.sources.merge import Merge
from tallyhouse.sources.scratch import materialize, new_folder
from tallyhouse.sources.snapshot import Snapshot, get_latest_release, get_release_file


class StagedAppend(NamedTuple):
    """A written but unpublished append: the staged `rows` and the table's manifest `entry` that includes them."""

    rows: DataFrame
    entry: dict
    after_release: int


class Warehouse(Snapshot):
    """The tables of an input directory, overlaid with the tables published to an output directory.

    Data is never overwritten or deleted. `publish` writes plain Parquet to new directories and then
    commits a release manifest that lists them, so a job that fails before the commit has no visible
    effect on readers. Each output directory supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.input_dir = input_dir
        self.output_dir = Location(
            spark, output_dir or new_folder(spark, "output")
        ).absolute()
        self._number = get_latest_release(spark, self.output_dir)
        super().__init__(spark, self.output_dir if self._number else input_dir)
        if not self._number:
            # Batch IDs are tied to streaming checkpoints, and a new output directory has none.
            self._release["batches"] = {}
        self._open_batch = {}

    def done(self, step: str) -> bool:
        """Return whether a release has been published for this step."""
        return step in self._release["steps"]

    def returned(self, step: str) -> DataFrame:
        """Read the rows a step published as `returning`. Later releases do not affect them."""
        return self.read(_get_step_result_name(step))

    @contextmanager
    def stream_batch(self, stream_name: str, batch_id: int) -> Iterator[bool]:
        """Yield whether a micro-batch is new, and record its ID in any release published within the context."""
        self._open_batch = {stream_name: batch_id}
        try:
            yield batch_id > self._release["batches"].get(stream_name, -1)
        finally:
            self._open_batch = {}

    def new_folder(self, name: str) -> str:
        """Return a unique path for the next version of a table or model."""
        return f"{self.output_dir}/{name}/{self._number + 1:08d}-{uuid4().hex[:12]}"

    def stage(self, name: str, rows: DataFrame) -> StagedAppend:
        """Stage an append for the next `publish`, so that other tables in the release can be derived from it."""
        entry = self._append(name, rows)
        staged_df = self.layout(name).read(
            self.spark, StructType.fromJson(entry["schema"]), entry["folders"][-1:]
        )
        return StagedAppend(staged_df, entry, self._number)

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame | StagedAppend] | None = None,
        merge: Mapping[str, Merge] | None = None,
        *,
        step: str | None = None,
        returning: DataFrame | None = None,
        layouts: Mapping[str, TableLayout] | None = None,
        last_ids: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically commit table replacements, appends and merges as a single release.

        An append only adds files. A merge also rewrites existing files, but only those with matching
        keys. Both accept decimal columns wider than the stored ones. `step` is an idempotency key: the
        step and its `returning` rows are published once and repeats are no-ops, so the name must encode
        everything the step depends on. `last_ids` records each table's new maximum key.
        """
        if step and self.done(step):
            return
        layouts = layouts or {}
        last_ids = last_ids or {}
        replace = dict(replace or {}) | (
            {} if returning is None else {_get_step_result_name(step): returning}
        )
        write_tasks = {
            **{
                name: partial(self._replace, name, rows, layouts.get(name))
                for name, rows in replace.items()
            },
            **{
                name: partial(self._append, name, rows)
                for name, rows in (append or {}).items()
            },
            **{
                name: partial(self._merge, name, changes)
                for name, changes in (merge or {}).items()
            },
        }
        write_results = zip(
            write_tasks, run_concurrently(self.spark, write_tasks.values()), strict=True
        )
        entries = {
            name: entry | {"last_id": last_ids.get(name)}
            for name, entry in write_results
        }
        release = {
            "base": self._release["base"],
            "steps": (
                [*self._release["steps"], step] if step else self._release["steps"]
            ),
            "batches": self._release["batches"] | self._open_batch,
            "tables": self._release["tables"] | entries,
        }
        get_release_file(self.spark, self.output_dir, self._number + 1).create(
            json.dumps(release)
        )
        self._number += 1
        self._release = release

    def compact(self, name: str, layout: TableLayout | None = None) -> None:
        """Rewrite a table into a single directory and publish it, keeping its current layout by default."""
        self.publish(
            {name: self.read(name)},
            layouts={name: layout},
            last_ids={name: self._entry(name).get("last_id")},
        )

    def _replace(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout | None = None,
        beside: Sequence[str] = (),
    ) -> dict:
        """Write rows to a new directory and return a manifest entry listing it and the existing paths in `beside`."""
        layout = layout or self.layout(name)
        version_dir = self.new_folder(name)
        layout.write(rows, version_dir)
        return {
            "schema": rows.schema.toNullable().jsonValue(),
            "layout": asdict(layout),
            "folders": [*beside, version_dir],
        }

    def _append(self, name: str, rows: DataFrame | StagedAppend) -> dict:
        if isinstance(rows, StagedAppend):
            if rows.after_release != self._number:
                raise ValueError(
                    f"the rows for {name} were staged before another release"
                )
            return rows.entry
        if not self.has(name):
            return self._replace(name, rows)
        return self._replace(
            name, self.read(name).limit(0).unionByName(rows), beside=self.paths(name)
        )

    def _merge(self, name: str, changes: Merge) -> dict:
        if not self.has(name):
            return self._replace(name, changes.live_rows())
        target_df = self.read(name)
        layout = self.layout(name)
        if layout.bucket_by or len(target_df.inputFiles()) < 2:
            # Full rewrite: there are no files to prune, or Spark needs whole directories to read the buckets.
            return self._replace(name, changes.into(target_df))
        changes = changes._replace(rows=materialize(changes.rows))
        candidates_df = (
            target_df if changes.among is None else target_df.filter(changes.among)
        )
        matched_df = changes.replaced_in(
            candidates_df.select(*changes.keys, input_file_name().alias("_file"))
        )
        file_rows = matched_df.select("_file").distinct().collect()
        affected_files = sorted(
            Location(self.spark, unquote(file_uri)).absolute()
            for (file_uri,) in file_rows
        )
        affected_df = (
            layout.read(self.spark, target_df.schema, affected_files)
            if affected_files
            else target_df.limit(0)
        )
        return self._replace(
            name,
            changes.into(affected_df),
            beside=self._without(self.paths(name), affected_files),
        )

    def _without(
        self, paths: Sequence[str], excluded_files: Sequence[str]
    ) -> list[str]:
        """Return `paths` minus `excluded_files`, expanding only the directories that contain an excluded file."""
        excluded = set(excluded_files)
        excluded_prefixes = {
            path
            for file in excluded_files
            for path in accumulate(file.split("/"), "{}/{}".format)
        }

        def iter_retained_paths(path: str) -> Iterator[str]:
            if path not in excluded_prefixes:
                yield path
            elif path not in excluded:
                for name in Location(self.spark, path).data_names():
                    yield from iter_retained_paths(f"{path}/{name}")

        return [
            retained_path
            for path in paths
            for retained_path in iter_retained_paths(path)
        ]


def _get_step_result_name(step: str) -> str:
    return f"returned_{sha256(step.encode()).hexdigest()[:16]}"
