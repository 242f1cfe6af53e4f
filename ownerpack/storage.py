"""Open the storage behind a path, from the driver or inside a task."""

from __future__ import annotations

import filecmp
import os
import shutil
import uuid


def filesystem(root: str):
    """A pyarrow filesystem and the base path for a local path or a URI.

    Hadoop-style local URIs (``file:/x``) and ``s3a://`` paths, as Spark
    reports them, are accepted as well.
    """
    import pyarrow.fs as pafs
    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    elif root.startswith("s3a://"):
        root = "s3://" + root[len("s3a://"):]
    elif "://" not in root:  # a plain path may hold characters that mean something in a URI
        return pafs.LocalFileSystem(), os.path.abspath(root)
    return pafs.FileSystem.from_uri(root)


def share_file(fs, source: str, target: str) -> None:
    """Give the file ``source`` a second path without storing it twice, where the storage can do so.

    On local and mounted folders ``target`` becomes a hard link; elsewhere, or where a file has
    no more links to give, it is a copy. A ``target`` that exists is complete and stays.
    """
    import pyarrow.fs as pafs
    if not isinstance(fs, pafs.LocalFileSystem):
        fs.copy_file(source, target)
        return
    try:
        os.link(source, target)
    except FileExistsError:
        pass
    except FileNotFoundError:
        raise
    except OSError:
        copy = f"{os.path.dirname(target)}/.{uuid.uuid4().hex}"
        shutil.copyfile(source, copy)
        os.replace(copy, target)


def known_equal(fs, one: str, other: str) -> bool:
    """Whether two files hold the same bytes; only local and mounted folders are read to find out."""
    import pyarrow.fs as pafs
    return isinstance(fs, pafs.LocalFileSystem) and filecmp.cmp(one, other, shallow=False)
