"""Small versioned JSON documents, updated atomically by adding a higher-numbered file."""

import json
import uuid

from tallyworks.errors import ConcurrentWriteError
from tallyworks.filesystem import HadoopPath


def read_latest_version(directory: HadoopPath) -> tuple[int, dict | None]:
    """Return the latest version number and document, or ``(0, None)`` if none is published."""
    filename = directory.last_name("[0-9]*.json")
    if filename is None:
        return 0, None
    return int(filename.removesuffix(".json")), json.loads(
        (directory / filename).read_bytes()
    )


def publish_version(directory: HadoopPath, version: int, document: dict) -> None:
    """Commit ``document`` with an atomic rename; fail if ``version`` already exists."""
    staging_path = directory / f"_draft-{uuid.uuid4().hex}"
    staging_path.write_new(json.dumps(document, indent=1).encode())
    if not staging_path.move_to(directory / f"{version:012d}.json"):
        raise ConcurrentWriteError(
            f"Version {version} in {directory} was published by another writer"
        )
