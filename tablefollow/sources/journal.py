"""A commit log of numbered JSON files in a folder. Adding an entry commits a change."""

import json
from collections.abc import Iterator
from datetime import datetime

from tablefollow.sources.files import Folder

ENTRY_PATTERN = "[0-9]*.json"


class Journal:
    """An append-only log of immutable entries numbered from 1. Each number can be written only once."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._seen = 0

    def last_number(self, at_least: int = 0) -> int:
        """Return the latest entry number, or 0. The folder is listed only if no number is known yet."""
        number = max(self._seen, at_least)
        if not number:
            file_name = self.folder.last_name(ENTRY_PATTERN)
            number = int(file_name.removesuffix(".json")) if file_name else 0
        while self.folder.exists(_entry_file_name(number + 1)):
            number += 1
        self._seen = number
        return number

    def read(self, number: int) -> dict:
        """Read the entry with the given number."""
        return json.loads(self.folder.read_text(_entry_file_name(number)))

    def after(self, number: int) -> Iterator[dict]:
        """Yield the entries after the given number without listing the folder."""
        while self.folder.exists(_entry_file_name(number := number + 1)):
            yield self.read(number)

    def add(self, number: int, entry: dict) -> None:
        """Add an entry. Raise ``FileExistsError`` if another writer already committed that number."""
        self.folder.create_text(
            _entry_file_name(number), json.dumps(entry, default=datetime.isoformat)
        )
        self._seen = number


def _entry_file_name(number: int) -> str:
    return f"{number:012d}.json"
