"""JSON file format definitions, shared by all jobs that read a feed."""

import json
from dataclasses import dataclass
from pathlib import Path

from scorebook.functions.json_values import NULL_TOKENS


@dataclass(frozen=True)
class FileFormat:
    """JSON parsing options: exact strings to treat as null, and whether to split a root array into documents."""

    name: str
    null_tokens: tuple[str, ...] = NULL_TOKENS
    split_root_array: bool = True

    def __post_init__(self):
        object.__setattr__(self, "null_tokens", tuple(self.null_tokens))


STANDARD = FileFormat("standard")
CUSTOM = FileFormat("custom", ("N/A", "n/a", "TBC", "unknown"), split_root_array=False)
FORMATS = (STANDARD, CUSTOM)


def find_format(name: str) -> FileFormat:
    """Return the built-in format called ``name``, or load a format from the JSON file at that path."""
    built_in = {file_format.name: file_format for file_format in FORMATS}
    return built_in.get(name) or FileFormat(
        **json.loads(Path(name).read_text(encoding="utf-8"))
    )
