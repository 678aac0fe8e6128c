"""File listing and partition planning for WARC files on any file system that Arrow supports."""

import os
import posixpath
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from pyarrow import fs

SUFFIXES = ".warc", ".warc.gz"
# A sidecar file with this suffix lists offsets at which records start. Record boundaries
# cannot be found by searching, because a payload may itself contain an archive.
SPLITS_SUFFIX = ".splits"
# Estimated cost of opening a file, expressed in bytes read.
OPEN_COST_BYTES = 1 << 20


class Range(NamedTuple):
    """A byte range `[start, end)` of a file, aligned to record boundaries."""

    path: str
    start: int
    end: int


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    if re.match(r"(?!file:)\w+://", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))
    return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", path))


def plan_partitions(path: str, partition_bytes: int) -> list[list[Range]]:
    """Split large files at their listed offsets and combine small ones into balanced partitions."""
    partitions = [[]]
    remaining_bytes = partition_bytes
    for file_range in _iter_file_ranges(*resolve_filesystem(path), partition_bytes):
        if partitions[-1] and file_range.end - file_range.start > remaining_bytes:
            partitions.append([])
            remaining_bytes = partition_bytes
        remaining_bytes -= file_range.end - file_range.start
        if partitions[-1] and partitions[-1][-1].path == file_range.path:
            partitions[-1][-1] = partitions[-1][-1]._replace(end=file_range.end)
        else:
            partitions[-1].append(file_range)
            remaining_bytes -= OPEN_COST_BYTES
    return partitions


def _iter_file_ranges(
    filesystem: fs.FileSystem, root: str, partition_bytes: int
) -> Iterator[Range]:
    sizes = _list_visible_files(filesystem, root)
    for path in sorted(path for path in sizes if path.endswith(SUFFIXES)):
        splits = []
        if sizes[path] > partition_bytes and path + SPLITS_SUFFIX in sizes:
            with filesystem.open_input_file(path + SPLITS_SUFFIX) as splits_file:
                splits = list(map(int, splits_file.read().split()))
        yield from (
            Range(path, *bounds) for bounds in pairwise([0, *splits, sizes[path]])
        )


def _list_visible_files(filesystem: fs.FileSystem, root: str) -> dict[str, int]:
    """Return file sizes by path. As in Spark, names that start with _ or . are hidden."""
    if filesystem.get_file_info(root).is_file:
        infos = filesystem.get_file_info([root, root + SPLITS_SUFFIX])
    else:
        all_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        is_hidden = re.compile(r"(^|/)[_.]").search
        infos = [
            info
            for info in all_infos
            if not is_hidden(posixpath.relpath(info.path, root))
        ]
    return {info.path: info.size for info in infos if info.is_file}
