"""Test doubles. FileHash is a made-up stand-in for a Redis client, used only
by tests: every HSET call is saved as a small JSON file in a folder, so calls
made from Spark's Python worker processes can be read back by the test."""

from __future__ import annotations

import json
import os
import time
import uuid


class FileHash:
    def __init__(self, folder: str):
        self.folder = folder

    def hset(self, name, mapping):
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"{time.time_ns():020d}-{uuid.uuid4().hex}.json")
        with open(path, "w") as f:
            json.dump({"name": name, "mapping": mapping}, f)

    def close(self):
        pass


def read_hash(folder: str, name: str) -> dict[str, str]:
    """Contents of hash ``name`` after replaying every saved HSET in order."""
    contents: dict[str, str] = {}
    if not os.path.isdir(folder):
        return contents
    for file in sorted(os.listdir(folder)):
        with open(os.path.join(folder, file)) as f:
            call = json.load(f)
        if call["name"] == name:
            contents.update(call["mapping"])
    return contents
