"""Publish results to stable paths as plain files that any tool can read.

Each run stages its tables in its own folder under ``PATH.history``, writes a manifest of their files, and only then
swaps them in. The manifest is moved in first and out last, so ``PATH`` never contains a file missing from its
manifest. A later process can therefore identify the job's files and resume an interrupted swap.

Published data is never deleted. Superseded results are moved back to their original run folder and remain there
until the user deletes them; ``superseded`` lists those folders. Concurrent writers to one path are not supported.
"""

import json
import logging
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from basketmine.sources import files

log = logging.getLogger(__name__)

DEFAULT_RESULTS = "results"

_SUCCESS_MARKER = "_SUCCESS"
_PUBLISHED_MANIFEST = "_published.json"
_RETIRED_MANIFEST = "_retired.json"


def publish(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    format: str = "parquet",
) -> None:
    """Replace the contents of ``path`` with ``tables``, one subfolder per name; ``""`` writes to ``path`` itself.

    If a run fails or is killed during staging, the previous results are unchanged. The ``_SUCCESS`` marker is
    absent during the swap. Raises ``FileExistsError`` if ``path`` contains files this function did not publish.
    """
    require_only_published_files(spark, path)
    run_id = (
        f"run-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )
    finish_publishing(spark, path)
    staging_dir = files.ManagedFolder(spark, f"{_history_path(spark, path)}/{run_id}")
    try:
        for name, df in tables.items():
            writer = df.write.format(format).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer.save(f"{staging_dir.path}/{name}", mode="append")
        manifest = {
            "run": run_id,
            "entries": files.list_names(spark, staging_dir.path, "[!._]*"),
        }
        files.write_text_atomic(spark, f"{staging_dir.path}/{_SUCCESS_MARKER}", "")
        manifest["sizes"] = files.get_file_sizes(spark, staging_dir.path)
        require_only_published_files(spark, path)
        files.write_text_atomic(
            spark, f"{staging_dir.path}/{_PUBLISHED_MANIFEST}", json.dumps(manifest)
        )
    except BaseException:
        staging_dir.remove()
        raise
    finish_publishing(spark, path)


def finish_publishing(spark: SparkSession, path: str) -> None:
    """Swap in fully staged results, resuming an interrupted swap if needed. No-op if nothing is pending."""
    history_dir = _history_path(spark, path)
    pending_manifests = files.find(spark, f"{history_dir}/run-*/{_PUBLISHED_MANIFEST}")
    if pending_manifests:
        require_only_published_files(spark, path)
        if manifest := _read_manifest(spark, path):
            archive_dir = f"{history_dir}/{manifest['run']}"
            _move_all(spark, [_SUCCESS_MARKER, *manifest["entries"]], path, archive_dir)
            files.move(
                spark,
                f"{path}/{_PUBLISHED_MANIFEST}",
                f"{archive_dir}/{_RETIRED_MANIFEST}",
            )
        files.move(spark, pending_manifests[0], f"{path}/{_PUBLISHED_MANIFEST}")
    if (manifest := _read_manifest(spark, path)) and not files.exists(
        spark, f"{path}/{_SUCCESS_MARKER}"
    ):
        _move_all(
            spark,
            [*manifest["entries"], _SUCCESS_MARKER],
            f"{history_dir}/{manifest['run']}",
            path,
        )
        log.info("Published %s at %s", manifest["run"], path)


def require_only_published_files(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if a file in ``path`` is not in the manifest or has changed size."""
    manifest = _read_manifest(spark, path)
    expected_sizes = manifest["sizes"] if manifest else {}
    unexpected = [
        name
        for name, size in files.get_file_sizes(spark, path).items()
        if expected_sizes.get(name) != size
    ]
    if unexpected := set(unexpected) - {_PUBLISHED_MANIFEST}:
        raise FileExistsError(
            f"{path} holds {min(unexpected) or 'a file'}, which was not published there"
        )


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List folders with superseded results or incomplete output from killed runs, which the user may delete."""
    history_dir = _history_path(spark, path)
    manifest = _read_manifest(spark, path) or {}
    run_dirs = [
        f"{history_dir}/{run_id}"
        for run_id in files.list_names(spark, history_dir, "run-*")
        if run_id != manifest.get("run")
    ]
    return sorted(
        run_dir
        for run_dir in run_dirs
        if not files.exists(spark, f"{run_dir}/{_PUBLISHED_MANIFEST}")
    )


def _history_path(spark: SparkSession, path: str) -> str:
    return f"{files.qualify_path(spark, path)}.history"


def _read_manifest(spark: SparkSession, path: str) -> dict | None:
    if not files.exists(spark, f"{path}/{_PUBLISHED_MANIFEST}"):
        return None
    manifest = json.loads(files.read_text(spark, f"{path}/{_PUBLISHED_MANIFEST}"))
    if any(
        "/" in name or name[:1] in "."
        for name in (manifest["run"], *manifest["entries"])
    ):
        raise ValueError(
            f"{path}/{_PUBLISHED_MANIFEST} names something outside its folder"
        )
    return manifest


def _move_all(spark: SparkSession, names: list[str], source: str, target: str) -> None:
    """Move entries in the given order, skipping any that are no longer in ``source``."""
    existing_names = set(files.list_names(spark, source))
    for name in filter(existing_names.__contains__, names):
        files.move(spark, f"{source}/{name}", f"{target}/{name}")
