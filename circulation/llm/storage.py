"""Binary files on the shared storage, written and read inside tasks.

Files are written under a temporary name of their own and moved to their final
name once complete. A task that runs twice writes the same bytes to the same
name, and readers open only the files that a manifest names, so lost executors
and repeated tasks leave no wrong or half-written file behind.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager

from pyarrow import fs

MANIFEST = "manifest.json"


def open_store(folder: str):
    """The file system of a folder given as a URI or local path, and its path there."""
    if "://" in folder or folder.startswith("file:"):
        if folder.startswith("file:") and not folder.startswith("file://"):
            folder = "file://" + folder[len("file:"):]
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


@contextmanager
def new_file(store, path: str):
    """An output stream whose content appears at ``path`` only when complete."""
    temporary = f"{path}.{uuid.uuid4().hex}.tmp"
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(temporary, compression=None) as out:
        yield out
    store.move(temporary, path)


def write_manifest(folder: str, content: dict) -> None:
    """Commit a folder: what the manifest names is complete."""
    store, root = open_store(folder)
    with new_file(store, f"{root}/{MANIFEST}") as out:
        out.write(json.dumps(content, sort_keys=True).encode())


def read_manifest(folder: str) -> dict:
    store, root = open_store(folder)
    with store.open_input_stream(f"{root}/{MANIFEST}", compression=None) as file:
        return json.loads(file.read())
